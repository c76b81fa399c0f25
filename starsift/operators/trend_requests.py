"""Batch computation of rating trends for a table of requests.

A request has a ``request_id``, a ``grain`` of ``year`` or ``month``, inclusive bounds ``year_from``
and ``year_to`` that are null when unbounded, and ``product_ids``. A monthly request specifies its
year in ``year_from``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.trends import month_and_year_means
from starsift.plans.skew import skew_join


def _explode_product_ids(requests: DataFrame, *columns: str) -> DataFrame:
    return requests.selectExpr(
        *columns, "explode(array_distinct(product_ids)) AS product_id"
    )


def validate_trend_requests(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each request's validation error, or null if it is valid."""
    known_products = reviews.select("product_id").distinct()
    requested_products = _explode_product_ids(requests, "request_id").filter(
        "product_id IS NOT NULL"
    )
    unmatched = skew_join(
        requested_products, known_products, "product_id", "anti"
    ).selectExpr("request_id", "true AS spoiled")
    reason_expr = """CASE
        WHEN grain IS NULL OR grain NOT IN ('year', 'month') THEN 'bad_grain'
        WHEN grain = 'month' AND year_from IS NULL THEN 'missing_year'
        WHEN coalesce(array_size(product_ids), 0) = 0 THEN 'no_products'
        WHEN exists(product_ids, id -> id IS NULL) THEN 'null_product'
        WHEN spoiled THEN 'unknown_product'
    END AS reason"""
    flagged = requests.join(unmatched.distinct(), "request_id", "left")
    return flagged.selectExpr(*requests.columns, reason_expr)


def compute_requested_trends(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the mean score per valid request, product and period.

    ``review_month`` is 0 for yearly rows. The means are computed once and shared by all requests.
    """
    # All yearly means of a product form series 0; its monthly means form one series per year.
    means = month_and_year_means(reviews).selectExpr(
        "*", "if(review_month = 0, 0, review_year) AS series"
    )
    requested_series = _explode_product_ids(
        requests.filter("grain = 'year' OR year_from > 0"),
        "request_id",
        "if(grain = 'year', 0, year_from) AS series",
        "year_from",
        "if(grain = 'year', year_to, year_from) AS year_to",
    )
    return (
        skew_join(requested_series, means, ["product_id", "series"])
        .filter(
            "review_year BETWEEN coalesce(year_from, review_year) AND coalesce(year_to, review_year)"
        )
        .select("request_id", "product_id", "review_year", "review_month", "avg_score")
    )


def observed_year_spans(reviews: DataFrame, requests: DataFrame) -> DataFrame:
    """Fill the null bounds of valid yearly requests with their products' first and last review years."""
    observed_years = (
        compute_requested_trends(reviews, requests)
        .groupBy("request_id")
        .agg(F.collect_set("review_year").alias("years"))
    )
    return requests.join(observed_years, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(year_from, array_min(years)) AS first_year",
        "coalesce(year_to, array_max(years)) AS last_year",
        "coalesce(array_size(years), 0) AS year_count",
    )
