import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from starsift.jobs import revisions
from starsift.jobs.archive import YearlyArchive
from starsift.jobs.ingest import get_review_table
from starsift.operators.ranking import product_totals
from starsift.queries.inputs import load_valid_reviews
from starsift.sources.tables import read_table
from starsift.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, collect_rows
from tests.samples import SAMPLE_REVIEWS, Review, make_df

KEY_VALUE_SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"], compact_after=2
    )


def pairs(table, *rows):
    return make_df(table.spark, rows, KEY_VALUE_SCHEMA)


def test_new_table_is_empty(table):
    assert (table.version, table.read().columns, table.read().count()) == (
        -1,
        ["key", "value"],
        0,
    )


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(table):
    table.replace(
        pairs(table, ("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("d", 4))
    )
    initial_df = table.read()
    table.upsert(pairs(table, ("a", 5)), cleared=pairs(table, ("a", 0), ("b", 0)))
    table.append(pairs(table, ("a", 6)))
    table.upsert(pairs(table, ("b", 7)))
    retained_rows = [("a", 5), ("a", 6), ("b", 7), ("d", 4), ("d", 4)]
    assert_same_rows(table.read(), [*retained_rows, ("c", 3)])
    assert_same_rows(VersionedTable.open(table.spark, table.path).read(), table.read())
    assert len(table.obsolete_folders()) == 2

    table.upsert(pairs(table, ("e", 8)), cleared=pairs(table, ("c", 0)))
    assert_same_rows(table.read(), [*retained_rows, ("e", 8)])
    assert not any("snapshot" in directory for directory in table.obsolete_folders())
    assert initial_df.count() == 6


def test_repeated_appends_trigger_compaction(table):
    for value in range(4):
        table.append(pairs(table, ("a", value)))
    assert_same_rows(table.read(), [("a", value) for value in range(4)])
    assert len(table.obsolete_folders()) == 2


def test_compaction_handles_mixed_writes_with_low_write_amplification(table):
    rng, expected = random.Random(0), [("a", -1), ("b", -1), ("c", -1)]
    table.replace(pairs(table, *expected))
    for value in range(11):
        key, deleted_key = rng.choice("abcd"), rng.choice("abcde")
        if value % 3 == 1:
            table.upsert(
                pairs(table, (key, value)), cleared=pairs(table, (deleted_key, 0))
            )
            expected = [row for row in expected if row[0] not in (key, deleted_key)]
        else:
            table.append(pairs(table, (key, value)))
        expected.append((key, value))
    assert_same_rows(table.read(), expected)
    assert len(list(Path(table.path).iterdir())) - len(table.obsolete_folders()) == 4


def test_storage_grows_linearly_with_appends(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", "id BIGINT")
    stored_row_counts = []
    for _ in range(2):
        for _ in range(20):
            table.append(spark.range(10, numPartitions=1))
        stored_row_counts.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in tmp_path.rglob("part-*.parquet")
            )
        )
    assert stored_row_counts == [360, 720]
    assert table.read().count() == 400


def test_write_to_committed_version_is_ignored(table):
    table.append(pairs(table, ("a", 1)), version=3)
    table.append(pairs(table, ("a", 2)), version=3)
    assert (table.version, collect_rows(table.read())) == (3, [("a", 1)])


def test_failed_write_preserves_previous_version(table):
    table.replace(pairs(table, ("a", 1)))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            table.spark.range(4).selectExpr(
                "'a' AS key", "int(if(id < 3, id, raise_error('stopped'))) AS value"
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.append(pairs(table, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_merge_and_refresh_are_idempotent(spark, odd_data, tmp_path):
    reviews = get_review_table(spark, f"{tmp_path}/r")
    totals = revisions.get_totals_table(spark, f"{tmp_path}/t")
    reviews.replace(load_valid_reviews(spark, odd_data))
    totals.replace(product_totals(reviews.read()))
    snapshots = []
    for _ in range(2):
        changed_df = revisions.merge_changes(
            reviews, read_table(spark, odd_data, "review_changes"), f"{tmp_path}/q"
        )
        revisions.refresh_totals(totals, reviews.read(), changed_df)
        assert_same_rows(totals.read(), product_totals(reviews.read()))
        snapshots.append(reviews.read())
    assert_same_rows(*snapshots)

    rewritten_df = spark.read.parquet(str(max(Path(totals.path).iterdir()))).select(
        "product_id"
    )
    assert_same_rows(
        rewritten_df.distinct(), changed_df.select("product_id").distinct()
    )
    reasons = {
        row.reason
        for row in VersionedTable.open(spark, f"{tmp_path}/q").read().collect()
    }
    assert reasons == {"null_identity", "bad_change_type", "bad_score", "bad_votes"}


def test_backfill_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def list_partition_files(year):
        return {
            (file, file.stat().st_mtime_ns)
            for file in (tmp_path / "reviews" / f"review_year={year}").rglob("*")
        }

    archive = YearlyArchive(spark, str(tmp_path))
    archive.store(make_df(spark, SAMPLE_REVIEWS), "initial")
    files_before = list_partition_files(2009)
    late_review = Review("gil", "P1", 3.0)
    invalid_reviews = [Review(None, "P1", 3.0), Review("gil", "P1", 3.0, 1300000000000)]
    for _ in range(2):
        archive.store(make_df(spark, [late_review, *invalid_reviews]), "backfill")

    assert files_before and list_partition_files(2009) == files_before
    assert_same_rows(archive.read().drop("review_year"), [*SAMPLE_REVIEWS, late_review])
    assert_same_rows(
        spark.read.parquet(archive.quarantine_path).select("reason"),
        [["null_field"], ["bad_time"]],
    )
