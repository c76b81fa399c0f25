"""Base classes for streaming jobs: output tables, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.scratch import create_scratch_dir, scratch_scope
from starsift.sources.versioned import VersionedTable

# Version of a table's initial snapshot. Micro-batches write the subsequent versions.
START_VERSION = 0


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints under ``folder``.

    Every table write is tagged with its micro-batch's version, which makes it idempotent. When Spark
    replays a batch after a restart, committed writes are skipped and only the missing ones run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Apply one non-empty micro-batch of :meth:`updates` to the tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``trigger_interval``, or with ``availableNow`` if it is omitted."""
        return [
            self._start_query(
                "main", self.updates(stream), self.store, trigger_interval
            )
        ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(
        self, name: str, schema: str, key: Sequence[str] = (), **table_kwargs: Any
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, **table_kwargs
        )

    def _sink(self, name: str, schema: str) -> VersionedTable:
        """Return an append-only output table. Compaction is disabled because the job never reads it."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, compact_after=None
        )

    def _start_query(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Staging the batch evaluates it exactly once, which commits its streaming state even on a replay.
            with scratch_scope(self.spark):
                staging_path = create_scratch_dir(self.spark, "batch")
                batch.write.mode("append").parquet(staging_path)
                # Read it back with the job's session, which can use AQE, unlike the stream's own session.
                staged_df = self.spark.read.schema(batch.schema).parquet(staging_path)
                if not staged_df.isEmpty():
                    write_batch(staged_df, START_VERSION + 1 + batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


class QuarantiningStreamJob(StreamJob):
    """A stateful job with a second query that quarantines rejected rows in the ``set_aside`` table."""

    def __init__(
        self, spark: SparkSession, folder: str, quarantine_schema: str
    ) -> None:
        super().__init__(spark, folder)
        self.set_aside = self._sink("set_aside", quarantine_schema)

    @abstractmethod
    def rejects(self, stream: DataFrame) -> DataFrame:
        """Return the rows of ``stream`` to quarantine, with a ``reason`` column."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        quarantine_query = self._start_query(
            "set_aside", self.rejects(stream), self.set_aside.append, trigger_interval
        )
        return [*super().start(stream, trigger_interval), quarantine_query]
