"""Derive inserts, upserts and deletes for the stored review table from new dumps and the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import helpfulness_percent, is_finite
from starsift.schemas import REVIEW_FIELDS, REVIEW_KEY_COLUMNS


def select_new_reviews(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one review per key not yet in ``existing``, preferring the highest helpfulness, then score."""
    deduplicated = incoming.groupBy(*REVIEW_KEY_COLUMNS).agg(
        F.expr("max(struct(helpfulness, score)) AS best")
    )
    new_reviews = deduplicated.join(
        existing.select(*REVIEW_KEY_COLUMNS).distinct(), REVIEW_KEY_COLUMNS, "anti"
    )
    return new_reviews.select("*", "best.*").select(*REVIEW_FIELDS)


def _change_rejection_reason() -> Column:
    has_null_key = " OR ".join(f"{field} IS NULL" for field in REVIEW_KEY_COLUMNS)
    return (
        F.when(F.expr(has_null_key), "null_identity")
        .when(F.expr("change_type = 'delete'"), None)
        .when(F.expr("change_type IS DISTINCT FROM 'upsert'"), "bad_change_type")
        .when(F.isnull("score") | ~is_finite("score"), "bad_score")
        .when(
            F.expr("(helpful_votes >= 0 AND total_votes >= 0) IS NOT TRUE"), "bad_votes"
        )
    )


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, each with its rejection ``reason``."""
    return changes.withColumn("reason", _change_rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per review by ``changed_at``, breaking ties by highest ``change_id``.

    The result has the five review columns after the change, ``last_change_id`` and an
    ``is_deleted`` flag. This is a plain aggregation, so it also runs on a streaming DataFrame.
    """
    change_record = F.struct(
        "changed_at",
        F.expr("change_id AS last_change_id"),
        F.expr("change_type = 'delete' AS is_deleted"),
        "score",
        helpfulness_percent(F.col("helpful_votes"), F.col("total_votes")).alias(
            "helpfulness"
        ),
    )
    return (
        changes.filter(_change_rejection_reason().isNull())
        .groupBy(*REVIEW_KEY_COLUMNS)
        .agg(F.max(change_record).alias("latest"))
        .select("*", "latest.*")
        .select(*REVIEW_FIELDS, "last_change_id", "is_deleted")
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered ``file_id`` per ``file_name``, breaking ties by highest id."""
    latest_file_id = F.expr("max(struct(delivered_at, file_id)).file_id AS file_id")
    return deliveries.groupBy("file_name").agg(latest_file_id)
