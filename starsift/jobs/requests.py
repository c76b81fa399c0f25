"""Process tables of requests in bulk and report invalid requests separately."""

from pyspark.sql import DataFrame

from starsift.operators.recommend.lists import (
    recommend_for_users,
    unanswerable_requests,
)
from starsift.operators.recommend.matrix import RatingMatrix
from starsift.operators.trend_requests import (
    compute_requested_trends,
    validate_trend_requests,
)
from starsift.plans.scratch import materialize
from starsift.sources.reports import read_report, write_report


def serve_recommend_requests(
    reviews: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``recommendations.csv`` and ``unknown_users.csv`` to ``output_dir`` and return the recommendations."""
    matrix = RatingMatrix(reviews)
    write_report(
        unanswerable_requests(matrix, requests),
        f"{output_dir}/unknown_users.csv",
        files=None,
    )
    return _write_and_read_report(
        recommend_for_users(matrix, requests), f"{output_dir}/recommendations.csv"
    )


def serve_trend_requests(
    reviews: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Save ``trends.csv`` and ``invalid_requests.csv`` in ``folder``; return the former."""
    validated_df = materialize(validate_trend_requests(reviews, requests))
    invalid_df = validated_df.filter("reason IS NOT NULL").select(
        "request_id", "reason"
    )
    write_report(invalid_df, f"{output_dir}/invalid_requests.csv", files=None)
    return _write_and_read_report(
        compute_requested_trends(reviews, validated_df.filter("reason IS NULL")),
        f"{output_dir}/trends.csv",
    )


def _write_and_read_report(df: DataFrame, path: str) -> DataFrame:
    write_report(df, path, files=None)
    return read_report(df.sparkSession, path, df.schema)
