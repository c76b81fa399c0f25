"""Frequent itemset mining over the products that each user reviewed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.ordering import join_on_surrogate_key, assign_surrogate_keys
from starsift.plans.overlaps import HUGE_CROWD, overlapping_pairs
from starsift.plans.scratch import (
    SizedTable,
    materialize,
    materialize_with_size,
    release_materialized,
)
from starsift.plans.skew import expanding_join, lookup_join, skew_join


def frequent_product_sets(reviews: DataFrame, min_users: int = 10) -> DataFrame:
    """Find every set of two or more products that at least ``min_users`` users all reviewed.

    Products are numbered by ascending support, and itemsets grow one product at a time by projection
    (Agarwal, Aggarwal and Prasad, 2001). An itemset is stored as a prefix (``head``) and its ``last``
    product. The prefix is a comma-separated string because scalar join keys are much faster than arrays.
    For each user with a prefix, only the suffix (``tail``) of products that extend it is kept, and
    identical suffixes are merged into one row with a ``users`` count. The largest baskets are only
    probed through joins, never collected or expanded into pairs.

    Returns:
        Sorted ``product_ids``, ``set_size``, ``user_count`` and the ``lift`` over independence.
    """
    baskets = materialize(
        reviews.selectExpr("product_id", "user_id AS item").distinct()
    )
    total_users = baskets.select("item").distinct().count()
    frequent_products = (
        baskets.groupBy("product_id").count().filter(f"count >= {min_users:d}")
    )
    products = assign_surrogate_keys(frequent_products, ["count", "product_id"])
    memberships = materialize(
        lookup_join(baskets, products, "product_id").selectExpr(
            "number AS owner", "item"
        )
    )
    release_materialized(baskets)
    pairs = materialize(
        overlapping_pairs(memberships, min_users, min_users - 1, small_crowd=HUGE_CROWD)
    )

    itemset_dfs = [
        pairs.selectExpr(
            "string(owner_a) AS head", "owner_b AS last", "shared AS user_count"
        )
    ]
    suffixes = _build_initial_suffixes(memberships, pairs)
    projected = memberships
    while True:
        previous = projected
        projected = materialize(_extend_itemsets(suffixes))
        release_materialized(previous)
        support = projected.selectExpr(
            "head", "explode(tail) AS last", "users"
        ).groupBy("head", "last")
        support = support.agg(F.expr("sum(users) AS user_count"))
        frequent = materialize_with_size(support.filter(f"user_count >= {min_users:d}"))
        itemset_dfs.append(frequent.rows)
        if frequent.size < 2:
            break
        extensions = frequent.rows.groupBy("head").agg(
            F.expr("collect_list(last) AS extensions")
        )
        suffixes = skew_join(projected.filter("size(tail) > 1"), extensions, "head")
        suffixes = suffixes.selectExpr(
            "head", "array_intersect(tail, extensions) AS tail", "users"
        )
    return _summarize_itemsets(
        reduce(DataFrame.union, itemset_dfs), products, total_users
    )


def _build_initial_suffixes(memberships: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each product and user, list the user's higher-numbered products that form a frequent pair with it."""
    heavy_users = materialize_with_size(
        memberships.groupBy("item").count().filter(f"count > {HUGE_CROWD}")
    )
    extensions = pairs.groupBy("owner_a").agg(
        F.expr("collect_list(owner_b) AS extensions")
    )
    suffixes = (
        lookup_join(memberships, heavy_users, "item", "anti")
        .repartition("item")
        .groupBy("item")
        .agg(F.expr("sort_array(collect_list(owner)) AS basket"))
        .selectExpr("basket", "posexplode(basket) AS (pos, owner_a)")
        .filter("pos + 2 < size(basket)")
        .selectExpr("owner_a", "slice(basket, pos + 2, size(basket)) AS tail")
        .join(extensions.filter("size(extensions) > 1"), "owner_a")
        .selectExpr("owner_a", "array_intersect(tail, extensions) AS tail")
    )
    if heavy_users.size:
        heavy = materialize_with_size(
            lookup_join(memberships, heavy_users, "item", "semi").select(
                "owner", "item"
            )
        )
        heavy_a, heavy_b = (
            heavy.view(heavy.rows.toDF(owner_col, "item"))
            for owner_col in ("owner_a", "owner_b")
        )
        matched = expanding_join(pairs, heavy_a, "owner_a", then_by="owner_a")
        matched = matched.join(heavy_b.hinted(), ["owner_b", "item"], "semi").groupBy(
            "owner_a", "item"
        )
        suffixes = suffixes.union(
            matched.agg(F.sort_array(F.collect_list("owner_b"))).drop("item")
        )
    return suffixes.selectExpr("string(owner_a) AS head", "tail", "1L AS users")


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each prefix by each product in its suffix, keeping the products after it as the new suffix."""
    return (
        suffixes.selectExpr("*", "posexplode(tail) AS (pos, last)")
        .filter("pos + 1 < size(tail)")
        .selectExpr(
            "concat(head, ',', string(last)) AS head",
            "slice(tail, pos + 2, size(tail)) AS tail",
            "users",
        )
        .groupBy("head", "tail")
        .agg(F.expr("sum(users) AS users"))
    )


def _summarize_itemsets(
    itemsets: DataFrame, products: SizedTable, total_users: int
) -> DataFrame:
    explode_keys = "explode(array_append(cast(split(head, ',') AS ARRAY<BIGINT>), bigint(last))) AS number"
    scale_by_support = f"(users, member) -> users * member.count / {total_users}"
    expected_users = f"aggregate(slice(members, 2, size(members)), double(members[0].count), {scale_by_support})"
    return (
        join_on_surrogate_key(itemsets.selectExpr("*", explode_keys), products)
        .groupBy(*itemsets.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number, product_id, count))) AS members"
            )
        )
        .selectExpr(
            "sort_array(members.product_id) AS product_ids",
            "array_size(members) AS set_size",
            "user_count",
            f"user_count / {expected_users} AS lift",
        )
    )
