"""Tests that skew-resistant operators match their built-in equivalents and reduce partition skew."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from starsift.plans import ordering, scratch
from starsift.plans.skew import HotKeys, skew_join, tiled_join
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df


@pytest.fixture(scope="module")
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def facts(wide_spark):
    """Return a skewed fact table in which a third of the rows have key 0 and a few have a null key."""
    return wide_spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key", "id"
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(collect_rows(df.select(F.spark_partition_id()))).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(facts, how):
    dim_df = facts.sparkSession.range(1000).selectExpr("id % 500 AS key", "id AS extra")
    assert_same_rows(
        skew_join(facts, dim_df, "key", how), facts.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(facts):
    dim_df = facts.sparkSession.range(1000).toDF("key")
    assert largest_partition_fraction(facts.join(dim_df, "key")) > 0.33
    assert largest_partition_fraction(skew_join(facts, dim_df, "key")) < 0.2


def test_salted_join_distributes_duplicate_rows_across_partitions(wide_spark):
    duplicates_df = wide_spark.range(40_000, numPartitions=40).selectExpr(
        "id div 40000 AS key"
    )
    assert (
        largest_partition_fraction(
            skew_join(duplicates_df, wide_spark.range(1).toDF("key"), "key")
        )
        < 0.33
    )


def test_salted_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="full"):
        HotKeys({}).join(facts, facts, "key", "full")


def test_tiled_join_matches_regular_join_and_reduces_skew(facts):
    left_df = facts.filter("id < 900")
    right_df = facts.filter("id < 300").toDF("key", "other")
    assert_same_rows(
        tiled_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )
    assert largest_partition_fraction(left_df.join(right_df, "key")) > 0.99
    assert largest_partition_fraction(tiled_join(left_df, right_df, "key")) < 0.7


def test_row_numbers_and_top_k_match_window_functions(facts):
    df = facts.dropna()
    expected_global = df.selectExpr("*", "row_number() OVER (ORDER BY key DESC, id)")
    assert_same_rows(
        ordering.with_row_number(df, [F.desc("key"), "id"]), expected_global
    )
    expected_grouped = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS place",
        "count(*) OVER (PARTITION BY key) AS n",
    )
    assert_same_rows(
        ordering.with_group_row_number(df, "key", [F.desc("id")]), expected_grouped
    )
    for k in (3, 1500):
        assert_same_rows(
            ordering.top_k_per_group(df, "key", [F.desc("id")], k),
            expected_grouped.filter(f"place <= {k}").drop("n"),
        )


def test_prefix_sums_match_window_functions(facts):
    df = facts.dropna()
    for group_by, partition_clause in [("key", "PARTITION BY key"), ([], "")]:
        expected = df.selectExpr(
            "*",
            f"sum(id) OVER ({partition_clause} ORDER BY id) - id",
            f"sum(id) OVER ({partition_clause})",
        )
        assert_same_rows(
            ordering.with_prefix_sums(df, group_by, "id", ["id"]), expected
        )


def test_top_n_ignores_floating_point_error_and_supports_large_n(spark):
    df = make_df(
        spark,
        [("b", 0.1 + 0.2), ("a", 0.3), ("c", 1e300), ("d", 2e300)],
        "key STRING, value DOUBLE",
    )
    for n in (4, 2**31 - 1):
        assert [row.key for row in ordering.top_n(df, "value", "key", n).collect()] == [
            "d",
            "c",
            "a",
            "b",
        ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        file = Path(
            unquote(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_broadcast_requires_measured_size_within_threshold(spark, spread_spark):
    assert scratch.materialize_with_size(spark.range(10)).fits_broadcast
    assert not scratch.materialize_with_size(spread_spark.range(10)).fits_broadcast
    assert not scratch.materialize_with_size(
        spark.range(70_000).selectExpr("space(1000) AS text")
    ).fits_broadcast
