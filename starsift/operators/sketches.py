"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.helpfulness import user_helpfulness
from starsift.operators.trends import with_review_period


def build_user_sketches(reviews: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Compute ``review_count`` and a HyperLogLog ``user_sketch`` per product and year.

    The default size has a standard error of 0.8%. IDs are hashed first because the sketch would
    ignore an empty string.
    """
    return (
        with_review_period(reviews)
        .groupBy("product_id", "review_year")
        .agg(
            F.expr("count(*) AS review_count"),
            F.hll_sketch_agg(F.xxhash64("user_id"), log2_buckets).alias("user_sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per product and year, per product, per year and overall."""
    grain_expr = "element_at(array('product_year', 'product', 'year', 'all'), int(grouping_id()) + 1)"
    merged = sketches.cube("product_id", "review_year").agg(
        F.expr(f"{grain_expr} AS grain"),
        F.expr("sum(review_count) AS review_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(user_sketch)) AS user_estimate"),
    )
    return merged.fillna({"product_id": "", "review_year": 0}).select(
        "grain", "product_id", "review_year", "review_count", "user_estimate"
    )


def helpfulness_percentiles(reviews: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles 1-99 of user helpfulness, with a rank error of at most ``1 / accuracy``."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    summary = user_helpfulness(reviews).selectExpr(
        f"percentile_approx(user_helpfulness, array({quantiles_sql}), {accuracy:d}) AS thresholds",
        "count(*) AS user_count",
    )
    return summary.selectExpr("posexplode(thresholds)", "user_count").selectExpr(
        "pos + 1 AS percent_point", "col AS threshold", "user_count"
    )


def find_heavy_hitter_products(
    reviews: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every product with at least ``min_share`` of a year's reviews, and none below half of that.

    A frequent-items sketch of ``n`` items has an error below ``3.5 / n`` of the year's reviews. It is
    sized for an error of a quarter of ``min_share``, and the cutoff lies midway between the two bounds.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    yearly_top_products = (
        with_review_period(reviews)
        .groupBy("review_year")
        .agg(
            F.expr(
                f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS leaders"
            ),
            F.expr("count(*) AS year_reviews"),
        )
    )
    return yearly_top_products.selectExpr(
        "review_year",
        "inline(leaders) AS (product_id, review_estimate)",
        "year_reviews",
    ).filter(F.col("review_estimate") >= F.col("year_reviews") * (0.75 * min_share))
