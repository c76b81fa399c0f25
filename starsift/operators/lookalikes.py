"""Detect lockstep accounts, similar users and product variants from overlapping reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import SECONDS_PER_DAY, floor_div
from starsift.operators.graph.overlap_groups import find_overlap_groups
from starsift.plans.overlaps import overlapping_pairs
from starsift.plans.scratch import materialize
from starsift.plans.skew import HotKeys, skew_join
from starsift.schemas import REVIEW_FIELDS

# Composite key of all review fields except the product id. Adding zero normalizes a score of -0.0 to 0.0.
_ENTRY_KEY_EXPR = "concat_ws(' ', string(review_time), string(score + 0D), string(helpfulness), user_id)"

_LOCKSTEP_MATCH_KEYS = ["score", "day"]
_ORDERED_USER_PAIR_EXPRS = [
    "least(owner_a, owner_b) AS user_a",
    "greatest(owner_a, owner_b) AS user_b",
]


def _get_rating_events(reviews: DataFrame) -> DataFrame:
    with_day = reviews.withColumn("day", floor_div("review_time", SECONDS_PER_DAY))
    return materialize(
        with_day.selectExpr(
            "user_id AS owner", "product_id AS item", *_LOCKSTEP_MATCH_KEYS
        ).distinct()
    )


def find_lockstep_pairs(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Find pairs of users who gave at least ``min_products`` products the same score on the same day."""
    pairs = overlapping_pairs(
        _get_rating_events(reviews),
        min_products,
        set_aside=min_products - 1,
        match_on=_LOCKSTEP_MATCH_KEYS,
    )
    return pairs.selectExpr(
        *_ORDERED_USER_PAIR_EXPRS,
        "shared AS matched_products",
        "if(owner_a < owner_b, size_a, size_b) AS products_a",
        "if(owner_a < owner_b, size_b, size_a) AS products_b",
    )


def find_lockstep_rings(reviews: DataFrame, min_products: int = 3) -> DataFrame:
    """Assign every account in a lockstep pair to its ring, a connected component of such pairs.

    ``ring_id`` is the lowest user id in the ring and ``ring_size`` is its number of accounts.
    """
    rings = find_overlap_groups(
        _get_rating_events(reviews),
        min_products,
        set_aside=min_products - 1,
        match_on=_LOCKSTEP_MATCH_KEYS,
    )
    members = materialize(rings.toDF("user_id", "ring_id"))
    ring_sizes = members.groupBy("ring_id").agg(F.expr("count(*) AS ring_size"))
    return skew_join(members, ring_sizes, "ring_id").select(
        "user_id", "ring_id", "ring_size"
    )


def find_similar_user_pairs(
    reviews: DataFrame, min_jaccard: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find all pairs of users whose product sets have a Jaccard similarity of at least ``min_jaccard``.

    Only users with at least ``min_products`` products are compared. The search is exact. MinHash
    would miss some pairs and still put all reviewers of a popular product into one bucket whenever
    that product has a low hash value.
    """
    user_products = reviews.selectExpr("user_id AS owner", "product_id AS item").filter(
        "owner IS NOT NULL"
    )
    hot_keys = HotKeys.of(user_products, "owner")
    with_set_sizes = hot_keys.with_sums(
        hot_keys.gathered(user_products, "owner").distinct(), "owner", size="1"
    )

    def min_overlap_expr(size_sum_expr: str) -> str:
        return f"ceil(({size_sum_expr}) * {min_jaccard / (1 + min_jaccard)}D - 1e-6)"

    pairs = overlapping_pairs(
        materialize(with_set_sizes.filter(f"size >= {min_products:d}").drop("size")),
        min_shared=min_overlap_expr("size_a + size_b"),
        set_aside=f"{min_overlap_expr('2 * size')} - 1",
    )
    return pairs.selectExpr(
        *_ORDERED_USER_PAIR_EXPRS,
        "shared AS shared_products",
        "shared / (size_a + size_b - shared) AS jaccard",
    ).filter(F.col("jaccard") >= min_jaccard)


def assign_variant_group_ids(
    reviews: DataFrame, min_entries: int = 3, min_overlap_ratio: float = 0.25
) -> DataFrame:
    """Assign each product a ``group_id``, the lowest product id in its variant group.

    An entry is a review without its product id. Two products are linked if they share at least
    ``min_entries`` entries and these make up at least ``min_overlap_ratio`` of the smaller product's
    entries. Variant groups are the connected components of these links.
    """
    entries = materialize(
        reviews.selectExpr(
            "product_id AS owner", f"{_ENTRY_KEY_EXPR} AS item"
        ).distinct()
    )
    components = find_overlap_groups(
        entries,
        min_shared=f"greatest({min_entries:d}, size_a * {min_overlap_ratio}D)",
        set_aside=f"greatest({min_entries:d}, ceil(size * {min_overlap_ratio}D)) - 1",
    )
    products = entries.select("owner").distinct().join(components, "owner", "left")
    return materialize(
        products.selectExpr("owner AS product_id", "coalesce(group, owner) AS group_id")
    )


def deduplicate_variant_reviews(reviews: DataFrame, group_ids: DataFrame) -> DataFrame:
    """Deduplicate reviews within each variant group, replacing ``product_id`` with the ``group_id``."""
    remapped_reviews = skew_join(reviews, group_ids, "product_id").withColumn(
        "product_id", F.col("group_id")
    )
    return remapped_reviews.select(*REVIEW_FIELDS).distinct()


def product_variant_groups(
    reviews: DataFrame, min_entries: int = 3, min_overlap_ratio: float = 0.25
) -> DataFrame:
    """Return each product's variant group (e.g. pack sizes) with the group's size and distinct review count."""
    group_ids = assign_variant_group_ids(reviews, min_entries, min_overlap_ratio)
    group_sizes = group_ids.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    entry_counts = (
        deduplicate_variant_reviews(reviews, group_ids)
        .groupBy("product_id")
        .count()
        .toDF("group_id", "group_entries")
    )
    return skew_join(
        group_ids, group_sizes.join(entry_counts, "group_id"), "group_id"
    ).select("product_id", "group_id", "group_size", "group_entries")
