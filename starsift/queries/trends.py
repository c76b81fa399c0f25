"""Time series queries for product ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.requests import serve_trend_requests
from starsift.operators import trend_requests, trends
from starsift.plans.scratch import materialize, create_scratch_dir
from starsift.queries.inputs import load_valid_reviews
from starsift.sources.tables import read_table


def zoned_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly mean ratings per product in the America/New_York time zone."""
    return trends.month_and_year_means(
        load_valid_reviews(spark, data_dir), "America/New_York"
    )


def batch_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all yearly and monthly trend requests in a single batch."""
    requests = read_table(spark, data_dir, "trend_requests")
    return serve_trend_requests(
        load_valid_reviews(spark, data_dir),
        requests,
        create_scratch_dir(spark, "trends"),
    )


def observed_year_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year range observed in the data for each valid yearly request."""
    reviews = load_valid_reviews(spark, data_dir)
    yearly_requests = read_table(spark, data_dir, "trend_requests").filter(
        "grain = 'year'"
    )
    valid_requests = trend_requests.validate_trend_requests(
        reviews, yearly_requests
    ).filter("reason IS NULL")
    return trend_requests.observed_year_spans(reviews, materialize(valid_requests))


def rolling_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per product with a twelve-month rolling mean rating."""
    return trends.rolling_rating_trend(load_valid_reviews(spark, data_dir))


def rating_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each product's rating trend in stars per year."""
    return trends.rating_trend_slopes(load_valid_reviews(spark, data_dir))


def rating_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a product's rating rises or falls by at least one star."""
    return trends.rating_shift_alerts(load_valid_reviews(spark, data_dir))


def late_review_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published monthly means that are stale because of late-arriving reviews."""
    return trends.late_review_restatements(
        load_valid_reviews(spark, data_dir, "loaded_at")
    )
