"""Load dumps into the review table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.changes import get_latest_deliveries, select_new_reviews
from starsift.operators.parsing import (
    select_accepted_reviews,
    validate_fragments,
    validate_records,
    parse_reviews,
    select_rejected_records,
    split_blocks,
    merge_boundary_fragments,
)
from starsift.plans.scratch import materialize, materialize_with_size
from starsift.plans.skew import lookup_join
from starsift.schemas import REVIEW_SCHEMA, REVIEW_KEY_COLUMNS
from starsift.sources.dumps import (
    DumpFormat,
    read_compressed_records,
    read_record_fragments,
)
from starsift.sources.staging import compressed_dump_path
from starsift.sources.versioned import VersionedTable, overwrite_table

log = logging.getLogger(__name__)

# Maximum number of deliveries per write, because their paths are collected on the driver.
DELIVERIES_PER_WRITE = 10_000


def get_review_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the review table at ``path``, which supports upserts and deletes by review key."""
    return VersionedTable(spark, path, REVIEW_SCHEMA, REVIEW_KEY_COLUMNS)


def read_dump(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    dump_format: DumpFormat = DumpFormat(),
) -> DataFrame:
    """Parse reviews from the dump file or directory of dumps at ``path``."""
    fragments_df = read_record_fragments(spark, path, dump_format)
    if "edge" in fragments_df.columns:
        return select_accepted_reviews(
            merge_boundary_fragments(materialize(validate_fragments(fragments_df))),
            strict=strict,
        )
    return parse_reviews(fragments_df.select("record"), strict=strict)


def load_dump(
    spark: SparkSession,
    dump_path: str,
    table_path: str,
    strict: bool = False,
    dump_format: DumpFormat = DumpFormat(),
    once: bool = False,
) -> DataFrame:
    """Overwrite the review table with the reviews in a dump and return its contents.

    If ``once`` is set and the table has a committed version, return it without reading the dump.
    """
    table = get_review_table(spark, table_path)
    if once and table.version >= 0:
        log.info("Reusing the review table at %s", table_path)
    else:
        table.replace(read_dump(spark, dump_path, strict, dump_format))
    return table.read()


def ingest_compressed_dumps(
    spark: SparkSession, dump_folder: str, table_path: str
) -> DataFrame:
    """Load a directory of ``.gz`` dumps unless a committed table already exists, and return the table."""
    return load_dump(spark, dump_folder, table_path, once=True)


def quarantine_records(blocks: DataFrame, path: str) -> DataFrame:
    """Write the rejected records in ``blocks`` to ``path``, with their position and rejection reason."""
    validated_df = validate_records(
        split_blocks(blocks.select("block_id", "block_text"))
    )
    return overwrite_table(
        select_rejected_records(validated_df, "block_id", "record_no"), path
    )


def get_append_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a review table with an ``origin`` column, for use with :func:`append_dump`."""
    return VersionedTable(spark, path, f"{REVIEW_SCHEMA}, origin STRING")


def append_dump(
    table: VersionedTable,
    dump_path: str,
    origin: str = "dump",
    dump_format: DumpFormat = DumpFormat(),
) -> None:
    """Append the reviews in a dump that are not already in the table. This operation is idempotent."""
    new_reviews_df = select_new_reviews(
        read_dump(table.spark, dump_path, dump_format=dump_format), table.read()
    )
    table.append(new_reviews_df.withColumn("origin", F.lit(origin)))


class DeliveryLoader:
    """Incrementally syncs ``reviews`` with a directory where corrected dumps supersede earlier ones.

    ``ledger`` tracks processed deliveries. It is written after the reviews, so if a run fails between
    the two writes, the retry safely upserts the same files again.
    """

    def __init__(
        self, spark: SparkSession, dump_folder: str, table_folder: str
    ) -> None:
        self.spark = spark
        self.dump_folder = dump_folder
        self.reviews = VersionedTable(
            spark,
            f"{table_folder}/reviews",
            f"file_name STRING, file_id BIGINT, {REVIEW_SCHEMA}",
            ["file_name"],
        )
        self.ledger = VersionedTable(
            spark,
            f"{table_folder}/ledger",
            "file_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ",
        )

    def load(self, deliveries: DataFrame) -> None:
        """Process the ``deliveries`` that are not yet in the ledger. They may arrive out of order.

        A delivery is decompressed and loaded only if it is the latest for its file name.
        """
        processed_df = self.ledger.read()
        new_deliveries = materialize_with_size(
            deliveries.select(*processed_df.columns).join(
                processed_df, "file_id", "anti"
            )
        )
        if not new_deliveries.size:
            return
        latest_df = get_latest_deliveries(processed_df.unionByName(new_deliveries.rows))
        to_load = materialize_with_size(
            latest_df.join(new_deliveries.rows, "file_id", "semi")
        )
        pending_df = to_load.rows
        for _ in range(0, to_load.size, DELIVERIES_PER_WRITE):
            file_ids = [
                row.file_id
                for row in pending_df.select("file_id")
                .orderBy("file_id")
                .take(DELIVERIES_PER_WRITE)
            ]
            paths = [
                compressed_dump_path(self.dump_folder, file_id) for file_id in file_ids
            ]
            reviews = parse_reviews(
                read_compressed_records(self.spark, paths), "source_file"
            )
            reviews = reviews.selectExpr(
                "*", "bigint(substring_index(source_file, '.', 1)) AS file_id"
            )
            batch_df = pending_df.filter(F.col("file_id") <= file_ids[-1])
            self.reviews.upsert(
                lookup_join(reviews, to_load.view(batch_df), "file_id"),
                cleared=batch_df,
            )
            pending_df = to_load.rows.filter(F.col("file_id") > file_ids[-1])
        self.ledger.append(new_deliveries.rows)
        log.info(
            "Loaded %d of %d new deliveries; the rest were superseded",
            to_load.size,
            new_deliveries.size,
        )
