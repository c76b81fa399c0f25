"""Rating trends by calendar period. Reviews outside the years 1-9999 are excluded.

Reviews are first aggregated per product and period. Each product then has at most one row per
month, so window partitions stay small even for popular products.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InvalidRequest
from starsift.functions.periods import (
    SECONDS_PER_DAY,
    MIN_YEAR,
    MAX_YEAR,
    UTC,
    to_local_date,
    year_start_epoch,
)
from starsift.functions.scores import COMPARISON_DECIMALS, round_for_comparison
from starsift.operators.lookup import require_ids

YEAR_COLUMNS = ["review_year"]
MONTH_COLUMNS = ["review_year", "review_month"]

_MONTH_INDEX_EXPR = "review_year * 12 + review_month - 1 AS month_no"
_YEAR_MONTH_FROM_INDEX_EXPRS = [
    "int(month_no div 12) AS review_year",
    "month_no % 12 + 1 AS review_month",
]
_PRODUCT_MONTH_WINDOW = "PARTITION BY product_id ORDER BY month_no"


def with_review_period(
    reviews: DataFrame,
    zone: str = UTC,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Add ``review_year`` and ``review_month`` in ``zone`` and filter to an inclusive year range.

    The filter is applied to the raw ``review_time`` column to enable predicate pushdown.
    """
    first_year = (
        MIN_YEAR if year_from is None else min(max(year_from, MIN_YEAR), MAX_YEAR + 1)
    )
    last_year = (
        MAX_YEAR if year_to is None else max(min(year_to, MAX_YEAR), MIN_YEAR - 1)
    )
    tz_margin = 0 if zone == UTC else SECONDS_PER_DAY
    review_date = to_local_date("review_time", zone)
    period_reviews = reviews.filter(
        f"review_time >= {year_start_epoch(first_year) - tz_margin} AND review_time < {year_start_epoch(last_year + 1) + tz_margin}"
    ).withColumns(
        {"review_year": F.year(review_date), "review_month": F.month(review_date)}
    )
    return (
        period_reviews.filter(f"review_year BETWEEN {first_year} AND {last_year}")
        if tz_margin
        else period_reviews
    )


def filter_reviews_by_products(
    reviews: DataFrame, products: Sequence[str]
) -> DataFrame:
    """Filter reviews to the given products, each of which must have at least one review."""
    if not products:
        raise InvalidRequest("at least one product is needed")
    require_ids(reviews, products, "product_id")
    return reviews.filter(F.col("product_id").isin(list(products)))


def period_mean_scores(
    period_reviews: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Compute ``review_count`` and ``avg_score`` per product and period, omitting empty periods."""
    return period_reviews.groupBy("product_id", *period_columns).agg(
        F.expr("count(*) AS review_count"), F.expr("avg(score) AS avg_score")
    )


def yearly_rating_trend(
    reviews: DataFrame,
    products: Sequence[str],
    year_from: int | None = None,
    year_to: int | None = None,
    zone: str = UTC,
) -> DataFrame:
    """Compute the yearly mean score of each given product. Both year bounds are optional."""
    period_reviews = with_review_period(
        filter_reviews_by_products(reviews, products), zone, year_from, year_to
    )
    return period_mean_scores(period_reviews, YEAR_COLUMNS).drop("review_count")


def monthly_rating_trend(
    reviews: DataFrame, products: Sequence[str], year: int, zone: str = UTC
) -> DataFrame:
    """Compute the monthly mean score of each given product in ``year``."""
    if year is None:
        raise InvalidRequest("a monthly trend needs a year")
    period_reviews = with_review_period(
        filter_reviews_by_products(reviews, products), zone, year, year
    )
    return period_mean_scores(period_reviews, ["review_month"]).drop("review_count")


def observed_year_span(trend: DataFrame) -> DataFrame:
    """Return one row with the ``first_year`` and ``last_year`` of a yearly trend; nulls if it is empty."""
    return trend.selectExpr(
        "min(review_year) AS first_year", "max(review_year) AS last_year"
    )


def monthly_totals(reviews: DataFrame, zone: str = UTC) -> DataFrame:
    """Compute ``review_count`` and ``score_sum`` per product and month, with a ``month_no`` index."""
    return (
        with_review_period(reviews, zone)
        .groupBy("product_id", *MONTH_COLUMNS)
        .agg(F.expr("count(*) AS review_count"), F.expr("sum(score) AS score_sum"))
        .selectExpr("*", _MONTH_INDEX_EXPR)
    )


def month_and_year_means(reviews: DataFrame, zone: str = UTC) -> DataFrame:
    """Compute count and mean score per product and month, with yearly rollups as ``review_month`` 0."""
    return (
        monthly_totals(reviews, zone)
        .withColumn("review_month", F.expr("explode(array(review_month, 0))"))
        .groupBy("product_id", *MONTH_COLUMNS)
        .agg(
            F.expr("sum(review_count) AS review_count"),
            F.expr("sum(score_sum) / sum(review_count) AS avg_score"),
        )
    )


def rolling_rating_trend(reviews: DataFrame, months: int = 12) -> DataFrame:
    """Build a gap-filled monthly series per product, with a rolling count and mean over ``months``."""
    month_ranges = monthly_totals(reviews).selectExpr(
        "product_id",
        "review_count",
        "score_sum",
        "month_no AS reviewed",
        f"coalesce(lead(month_no) OVER ({_PRODUCT_MONTH_WINDOW}) - 1, month_no) AS quiet_until",
    )
    series = month_ranges.selectExpr(
        "*", "explode(sequence(reviewed, quiet_until)) AS month_no"
    ).selectExpr(
        "product_id",
        "month_no",
        "if(month_no = reviewed, review_count, 0) AS review_count",
        "if(month_no = reviewed, score_sum, 0) AS score_sum",
    )
    rolling_window = f"OVER ({_PRODUCT_MONTH_WINDOW} ROWS {months - 1} PRECEDING)"
    return series.selectExpr(
        "product_id",
        *_YEAR_MONTH_FROM_INDEX_EXPRS,
        "review_count",
        "try_divide(score_sum, review_count) AS avg_score",
        f"sum(review_count) {rolling_window} AS rolling_count",
        f"try_divide(sum(score_sum) {rolling_window}, sum(review_count) {rolling_window}) AS rolling_score",
    )


def rating_trend_slopes(reviews: DataFrame, min_months: int = 3) -> DataFrame:
    """Compute the least-squares slope of each product's scores, in stars per year."""
    # Center on the product's mean month to avoid catastrophic cancellation in the sums of squares.
    product_window = "OVER (PARTITION BY product_id)"
    centered = monthly_totals(reviews).selectExpr(
        "*",
        f"(month_no - sum(month_no * review_count) {product_window} / sum(review_count) {product_window}) / 12 AS x",
        f"score_sum - review_count * sum(score_sum) {product_window} / sum(review_count) {product_window} AS y",
    )
    slope_expr = "try_divide(sum(x * y), sum(x * x * review_count))"
    return (
        centered.groupBy("product_id")
        .agg(
            F.expr("sum(review_count) AS review_count"),
            F.expr("int(count(*)) AS month_count"),
            F.expr(f"round({slope_expr}, {COMPARISON_DECIMALS}) AS yearly_slope"),
        )
        .filter(f"month_count >= {min_months:d}")
    )


def rating_shift_alerts(
    reviews: DataFrame,
    min_reviews: int = 5,
    min_baseline: int = 10,
    min_shift: float = 1.0,
) -> DataFrame:
    """Find months where a product's mean is at least ``min_shift`` from its prior 12-month baseline."""
    baseline_window = (
        f"OVER ({_PRODUCT_MONTH_WINDOW} RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)"
    )
    with_baseline = monthly_totals(reviews).selectExpr(
        "product_id",
        *MONTH_COLUMNS,
        "review_count",
        "score_sum / review_count AS avg_score",
        f"sum(review_count) {baseline_window} AS baseline_count",
        f"sum(score_sum) {baseline_window} / sum(review_count) {baseline_window} AS baseline_score",
    )
    return (
        with_baseline.filter(
            f"review_count >= {min_reviews:d} AND baseline_count >= {min_baseline:d}"
        )
        .filter(round_for_comparison("abs(avg_score - baseline_score)") >= min_shift)
        .selectExpr("*", "if(avg_score > baseline_score, 'up', 'down') AS direction")
    )


def late_review_restatements(reviews: DataFrame, publication_day: int = 8) -> DataFrame:
    """Return the published and current means for months with late-arriving reviews.

    A month is published at the start of ``publication_day`` of the following month. ``reviews`` must
    have ``loaded_at``, a timezone-naive UTC timestamp.
    """
    publication_date = F.date_add(
        F.last_day(to_local_date("review_time")), publication_day
    )
    return (
        with_review_period(reviews)
        .withColumn("in_time", F.col("loaded_at").cast("date") < publication_date)
        .groupBy("product_id", *MONTH_COLUMNS)
        .agg(
            F.expr("count_if(in_time) AS published_count"),
            F.expr("avg(score) FILTER (WHERE in_time) AS published_mean"),
            F.expr("count(*) AS final_count"),
            F.expr("avg(score) AS final_mean"),
        )
        .filter("published_count < final_count")
    )
