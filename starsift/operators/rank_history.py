"""Historical and point-in-time Bayesian product rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import bayesian_mean
from starsift.operators.ranking import product_totals
from starsift.operators.trends import with_review_period
from starsift.plans.ordering import (
    ranking_order,
    top_k_per_group,
    with_prefix_sums,
    with_group_row_number,
)
from starsift.plans.scratch import materialize
from starsift.plans.skew import HotKeys


def _compute_yearly_means(totals: DataFrame) -> DataFrame:
    """Compute the prior mean per year. The result has at most 9999 rows, so it is broadcast."""
    year_mean = F.expr("sum(score_sum) / sum(review_count) AS year_mean")
    return F.broadcast(totals.groupBy("review_year").agg(year_mean))


def _compute_yearly_scores(totals: DataFrame) -> DataFrame:
    score = bayesian_mean("score_sum", "review_count", F.col("year_mean"))
    return totals.join(_compute_yearly_means(totals), "review_year").select(
        "review_year", "product_id", "review_count", score.alias("score")
    )


def yearly_leaderboards(reviews: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products for each year, using only that year's reviews."""
    scores = _compute_yearly_scores(
        product_totals(with_review_period(reviews), "review_year")
    )
    return top_k_per_group(
        scores, "review_year", ranking_order("score", "product_id"), limit
    )


def year_end_rank_changes(reviews: DataFrame) -> DataFrame:
    """Compute the cumulative ranking at the end of each year with reviews, including the previous rank."""
    yearly_totals = materialize(
        product_totals(with_review_period(reviews), "review_year")
    )
    years = yearly_totals.selectExpr("collect_set(review_year)").scalar()
    product_window = "OVER (PARTITION BY product_id ORDER BY review_year)"
    running_totals = yearly_totals.selectExpr(
        "product_id",
        f"sum(review_count) {product_window} AS review_count",
        f"sum(score_sum) {product_window} AS score_sum",
        "review_year AS since",
        f"lead(review_year) {product_window} AS until",
    )
    # Forward-fill each product's totals until the next year in which it is reviewed.
    effective_years_sql = "explode(filter(years, year -> year >= since AND (until IS NULL OR year < until)))"
    totals = running_totals.withColumn("years", years).withColumn(
        "review_year", F.expr(effective_years_sql)
    )
    ranked = with_group_row_number(
        _compute_yearly_scores(totals),
        "review_year",
        ranking_order("score", "product_id"),
    )
    return ranked.drop("group_size").selectExpr(
        "*", f"lag(place) {product_window} AS previous_place"
    )


def with_score_before_review(reviews: DataFrame) -> DataFrame:
    """Add the product's Bayesian score just before each review; null for the earliest reviews overall.

    Reviews with the same timestamp are excluded from each other's score.
    """
    product_time_keys = ["product_id", "review_time"]
    sum_columns = ["review_count", "score_sum"]
    product_running_totals = with_prefix_sums(
        product_totals(reviews, "review_time"), "product_id", "review_time", sum_columns
    )
    per_second_totals = reviews.groupBy("review_time").agg(
        F.expr("count(*) AS review_count"), F.expr("sum(score) AS score_sum")
    )
    priors = with_prefix_sums(
        per_second_totals, [], "review_time", sum_columns
    ).selectExpr(
        "review_time", "try_divide(earlier_score_sum, earlier_review_count) AS prior"
    )

    hot_keys = HotKeys.of(reviews, "review_time", product_time_keys)
    scores = hot_keys.join(product_running_totals, priors, "review_time").select(
        *product_time_keys,
        F.col("earlier_review_count").alias("earlier_count"),
        bayesian_mean(
            "earlier_score_sum", "earlier_review_count", F.col("prior")
        ).alias("score_before"),
    )
    review_columns = ["user_id", *product_time_keys, "score"]
    return hot_keys.join(
        reviews.select(*review_columns), scores, product_time_keys
    ).select(*review_columns, "earlier_count", "score_before")
