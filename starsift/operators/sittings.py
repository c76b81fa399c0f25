"""Sessionize reviews to detect bursts posted by one user in quick succession."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import floor_div
from starsift.plans.scratch import materialize_with_size
from starsift.plans.skew import lookup_join

# Maximum gap between consecutive reviews in a session, in seconds.
MAX_SESSION_GAP_SECONDS = 1800


def find_review_bursts(
    reviews: DataFrame, min_products: int = 3, max_gap: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Find sessions with at least ``min_products`` products. A gap over ``max_gap`` seconds starts a new session.

    Reviews are grouped into time buckets of ``max_gap`` seconds, so a bucket never spans two sessions.
    The window functions sort only a user's non-empty buckets, which keeps high-volume users such as
    bots from putting all their reviews in one window partition. Distinct products are counted only
    for the few sessions that have enough reviews.
    """
    bucket_keys = ["user_id", "slot"]
    bucketed_reviews = reviews.withColumn("slot", floor_div("review_time", max_gap))
    user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
    is_same_session = f"try_subtract(opened, lag(closed) {user_window}) <= {max_gap:d}"
    candidate_sessions = (
        bucketed_reviews.groupBy(*bucket_keys)
        .agg(
            F.expr("min(review_time) AS opened"),
            F.expr("max(review_time) AS closed"),
            F.expr("count(*) AS n"),
        )
        .selectExpr(
            *bucket_keys, "n", f"if({is_same_session}, NULL, opened) AS new_start"
        )
        .selectExpr(*bucket_keys, "n", f"max(new_start) {user_window} AS first_time")
        .selectExpr(
            *bucket_keys,
            "first_time",
            "sum(n) OVER (PARTITION BY user_id, first_time) AS length",
        )
        .filter(f"length >= {min_products:d}")
    )
    return (
        lookup_join(
            bucketed_reviews, materialize_with_size(candidate_sessions), bucket_keys
        )
        .groupBy("user_id", "first_time")
        .agg(
            F.expr("max(review_time) AS last_time"),
            F.expr("count(*) AS review_count"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            F.expr("avg(score) AS avg_score"),
        )
        .filter(f"product_count >= {min_products:d}")
    )
