"""Test that large cliques and heavy users give exact results without enumerating all pairs."""

import random

import numpy as np
import pytest

from starsift.operators import baskets, lookalikes, sampling
from tests.compare import assert_same_rows, collect_rows
from tests.samples import Review, make_df, random_reviews

CONSTANT_COLUMN_EXPRS = ["5D AS score", "0L AS review_time", "0 AS helpfulness"]


def check_ring_of_50_000_accounts(spark):
    """Each account also reviews a unique product. Two extra users match one member each; a third is a near miss."""
    ring_df = spark.range(50_000).selectExpr(
        "format_string('u%05d', id) AS user_id",
        "explode(array('a', 'b', 'c', string(id))) AS product_id",
        *CONSTANT_COLUMN_EXPRS,
    )
    extra_users = {"x": ["a", "b", "7"], "y": ["b", "c", "8"], "z": ["a", "b"]}
    extra_df = make_df(
        spark,
        [
            Review(user, product, 5.0, 0)
            for user, products in extra_users.items()
            for product in products
        ],
    )
    rings = lookalikes.find_lockstep_rings(ring_df.union(extra_df))
    assert collect_rows(rings.groupBy("ring_id", "ring_size").count()) == [
        ("u00000", 50_002, 50_002)
    ]


def check_two_groups_of_25_000_variants(spark):
    reviews = spark.range(50_000).selectExpr(
        "explode(array('ann', 'bob', string(id % 2))) AS user_id",
        "format_string('p%05d', id) AS product_id",
        *CONSTANT_COLUMN_EXPRS,
    )
    groups = lookalikes.assign_variant_group_ids(reviews).groupBy("group_id").count()
    assert_same_rows(groups, [("p00000", 25_000), ("p00001", 25_000)])


def make_two_users_with_50_000_products(spark):
    return spark.range(100_000).selectExpr(
        "string(id % 2) AS user_id",
        "format_string('p%05d', id div 2) AS product_id",
        "double(1 + if(id % 2 = 0, id div 2, id div 10) % 5) AS score",
    )


def check_frequent_itemsets_with_heavy_user(spark):
    """Each pair of ``first`` and another product is reviewed by nine users, plus one who reviews every product."""
    pairs = spark.range(9 * 300).selectExpr(
        "string(id) AS user_id", "explode(array('first', string(id div 9)))"
    )
    heavy_user_df = pairs.selectExpr("'all'", "col").distinct()
    itemsets = baskets.frequent_product_sets(
        pairs.union(heavy_user_df).toDF("user_id", "product_id")
    )
    assert collect_rows(itemsets.groupBy("set_size", "user_count").count()) == [
        (2, 10, 300)
    ]


def check_sampling_duplicates_is_partition_independent(spark):
    reviews = make_df(
        spark, [*random_reviews(0, 3000, 500, 5), *[Review("bot", "spam", 1.0)] * 1000]
    )
    first, second = (
        collect_rows(sampling.sampled_product_means(reviews.repartition(n)))
        for n in (1, 7)
    )
    assert_same_rows(first, second)
    assert len(first) == 6 and ("spam", 250, 1.0) in first


@pytest.mark.parametrize(
    "check",
    [check for name, check in list(globals().items()) if name.startswith("check_")],
)
def test_large_groups(check, request, side_by_side, spark):
    side_by_side(request, lambda check: check(spark))
