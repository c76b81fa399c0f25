"""Summary statistics per user and per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.ordering import with_prefix_sums
from starsift.plans.skew import skew_join

STARS = range(1, 6)


def user_activity(reviews: DataFrame) -> DataFrame:
    """Compute ``review_count``, ``mean_score`` and ``mean_helpfulness`` per user."""
    return reviews.groupBy("user_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(helpfulness) AS mean_helpfulness"),
    )


def user_rating_profiles(reviews: DataFrame) -> DataFrame:
    """Summarize each user's reviews. A ``mean_score`` below ``crowd_score`` indicates a harsh rater."""
    product_means = reviews.groupBy("product_id").agg(
        F.expr("avg(score) AS product_mean")
    )
    return (
        skew_join(reviews, product_means, "product_id")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            F.expr("avg(score) AS mean_score"),
            F.expr("avg(helpfulness) AS mean_helpfulness"),
            F.expr("avg(product_mean) AS crowd_score"),
            F.expr("min(review_time) AS first_time"),
            F.expr("max(review_time) AS last_time"),
        )
    )


def product_scorecards(reviews: DataFrame) -> DataFrame:
    """Compute each product's star distribution, median score, reviewer count and mean helpfulness.

    The exact median is derived from a cumulative histogram, which avoids collecting all of a
    product's scores in one task.
    """
    histogram = reviews.groupBy("product_id", "score").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(helpfulness) AS helpfulness_sum"),
        F.expr("max(review_time) AS latest"),
    )
    histogram = with_prefix_sums(histogram, "product_id", "score", ["n"])
    bucket_conditions = {
        **{f"stars_{stars}": f"score = {stars}" for stars in STARS},
        "other_scores": f"score NOT IN {tuple(STARS)}",
    }
    score_stats = histogram.groupBy("product_id").agg(
        *[
            F.expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in bucket_conditions.items()
        ],
        F.expr(
            "avg(score) FILTER (WHERE all_n / 2 BETWEEN earlier_n AND earlier_n + n) AS median_score"
        ),
        F.expr("sum(helpfulness_sum) / sum(n) AS mean_helpfulness"),
        F.expr("max(latest) AS last_time"),
    )
    product_counts = reviews.groupBy("product_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr("count(DISTINCT user_id) AS user_count"),
    )
    return product_counts.join(score_stats, "product_id")
