"""Cohort analysis of users, grouped by the year of their first review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.trends import with_review_period


def user_cohorts(reviews: DataFrame) -> DataFrame:
    """Return active user counts and review statistics per cohort and year.

    Both windows run on pre-aggregated data, with one row per calendar year in each window partition.
    """
    user_years = (
        with_review_period(reviews)
        .groupBy("user_id", "review_year")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("sum(score) AS score_sum"),
            F.expr("sum(helpfulness) AS helpfulness_sum"),
        )
    )
    cohort_years = (
        user_years.selectExpr(
            "*", "min(review_year) OVER (PARTITION BY user_id) AS cohort_year"
        )
        .groupBy("cohort_year", "review_year")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("sum(reviews) AS review_count"),
            F.expr("sum(score_sum) / sum(reviews) AS avg_score"),
            F.expr("sum(helpfulness_sum) / sum(reviews) AS avg_helpfulness"),
        )
    )
    return cohort_years.selectExpr(
        "cohort_year",
        "review_year",
        # Every user is active in the cohort's first year, so the maximum is the cohort size.
        "max(active_users) OVER (PARTITION BY cohort_year) AS cohort_users",
        "* EXCEPT (cohort_year, review_year)",
    )
