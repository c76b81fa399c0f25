"""Check that requested user and product ids exist in the review table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import UnknownId


def flag_known_ids(reviews: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Add an ``is_known`` flag to ``ids``, which has one row per id in ``id_column``."""
    known_ids = reviews.selectExpr(id_column, "true AS is_known").distinct()
    return ids.join(known_ids, id_column, "left").fillna(False, ["is_known"])


def require_ids(reviews: DataFrame, ids: Sequence[str], id_column: str) -> None:
    """Raise :class:`UnknownId` if any of ``ids`` has no review. Intended for short id lists."""
    matched_rows = (
        reviews.filter(F.col(id_column).isin(list(ids)))
        .select(id_column)
        .distinct()
        .collect()
    )
    if unknown_ids := set(ids) - {row[id_column] for row in matched_rows}:
        raise UnknownId(id_column, sorted(unknown_ids))


def get_most_reviewed_ids(reviews: DataFrame, id_column: str, n: int) -> list[str]:
    """Return the ``n`` user or product ids with the most reviews, breaking ties by lower id."""
    sorted_counts = (
        reviews.groupBy(id_column).count().orderBy(F.desc("count"), id_column)
    )
    return [row[id_column] for row in sorted_counts.take(n)]


def check_requested_ids(
    reviews: DataFrame, recommend_requests: DataFrame, trend_requests: DataFrame
) -> DataFrame:
    """Return every requested user and product id with its request count and ``is_known`` flag."""

    def summarize_ids(requested_ids: DataFrame, id_kind: str) -> DataFrame:
        id_column = f"{id_kind}_id"
        request_counts = (
            requested_ids.dropna()
            .groupBy(id_column)
            .agg(F.count("*").alias("request_count"))
        )
        return flag_known_ids(reviews, request_counts, id_column).selectExpr(
            f"'{id_kind}' AS id_kind",
            f"{id_column} AS requested_id",
            "request_count",
            "is_known",
        )

    product_ids = trend_requests.selectExpr(
        "explode(array_distinct(product_ids)) AS product_id"
    )
    return summarize_ids(recommend_requests.select("user_id"), "user").union(
        summarize_ids(product_ids, "product")
    )
