"""Streaming jobs that ingest data into the reviews table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.revisions import apply_changes
from starsift.operators.changes import find_invalid_changes, get_latest_changes
from starsift.operators.cleaning import usable_reviews
from starsift.operators.parsing import (
    select_accepted_reviews,
    validate_fragments,
    select_rejected_records,
    merge_boundary_fragments,
)
from starsift.schemas import (
    INPUT_TABLE_SCHEMAS,
    REVIEW_SCHEMA,
    REVIEW_FIELDS,
    REVIEW_KEY_COLUMNS,
)
from starsift.streaming.base import START_VERSION, QuarantiningStreamJob, StreamJob


class DumpIngestJob(StreamJob):
    """Loads ``sources.dumps.stream_records`` into ``reviews`` and writes rejected records to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reviews = self._sink("reviews", f"dump_name STRING, {REVIEW_SCHEMA}")
        self.quarantine = self._sink(
            "quarantine",
            "dump_name STRING, reason STRING, missing_keys STRING, record_text STRING",
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return validate_fragments(stream)

    def store(self, batch: DataFrame, version: int) -> None:
        validated_df = merge_boundary_fragments(batch)
        self.reviews.append(select_accepted_reviews(validated_df, "dump_name"), version)
        self.quarantine.append(
            select_rejected_records(validated_df, "dump_name"), version
        )


class ReviewDeduplicationJob(StreamJob):
    """Appends deduplicated reviews to ``reviews``, no matter how late a duplicate arrives.

    ``dropDuplicates`` would shuffle every duplicate of a review to one task. An aggregation combines
    duplicates before the shuffle instead, and tracks the batch in which each review first appeared.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reviews = self._sink("reviews", REVIEW_SCHEMA)

    def updates(self, stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        derived_columns = {
            "batch": F.current_timestamp(),
            "score": F.expr("score + 0D"),
        }
        return (
            usable_reviews(stream)
            .withColumns(derived_columns)
            .groupBy(*REVIEW_FIELDS)
            .agg(F.expr("min(batch) = max(batch) AS is_new"))
            .filter("is_new")
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.reviews.append(batch, version)


class ReviewUpsertJob(QuarantiningStreamJob):
    """Merges a change feed into ``reviews``, handling late, out-of-order and duplicate changes.

    The state holds the latest change for each review, including deletes, so a stale change never
    overwrites a newer one. Invalid changes are quarantined in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, f"{INPUT_TABLE_SCHEMAS['review_changes']}, reason STRING"
        )
        self.reviews = self._table(
            "reviews", f"{REVIEW_SCHEMA}, last_change_id BIGINT", REVIEW_KEY_COLUMNS
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Write ``reviews`` as the initial snapshot, unless the table is already initialized."""
        self.reviews.replace(
            reviews.selectExpr("*", "bigint(NULL) AS last_change_id"), START_VERSION
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream)

    def rejects(self, stream: DataFrame) -> DataFrame:
        return find_invalid_changes(stream)

    def store(self, batch: DataFrame, version: int) -> None:
        apply_changes(self.reviews, batch, version)
