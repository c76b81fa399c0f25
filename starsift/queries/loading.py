"""Queries that load dumps and change feeds into persisted review tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import archive, ingest, revisions
from starsift.jobs.scripts import log_review_count
from starsift.operators import lookup, quality, ranking, sampling
from starsift.queries.inputs import (
    load_valid_reviews,
    stage_compressed_dumps,
    get_output_dir,
    stage_text_dumps,
)
from starsift.sources.staging import STAGED_DUMP_FORMAT
from starsift.sources.tables import read_table


def load_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text dumps and persist them as a typed review table."""
    table_path = get_output_dir(spark, "load_review_dump")
    return ingest.load_dump(
        spark,
        stage_text_dumps(spark, data_dir),
        table_path,
        dump_format=STAGED_DUMP_FORMAT,
    )


def ingest_compressed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every gzipped Latin-1 dump into a persisted review table."""
    dumps_dir = stage_compressed_dumps(spark, data_dir)
    return ingest.ingest_compressed_dumps(
        spark, dumps_dir, get_output_dir(spark, "ingest_compressed_dump")
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid dump records with their rejection reasons so they can be repaired."""
    blocks = read_table(spark, data_dir, "review_blocks")
    return ingest.quarantine_records(
        blocks, get_output_dir(spark, "quarantine_bad_records")
    )


def dump_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and duplicate records per dump to detect bad deliveries."""
    return quality.dump_quality(read_table(spark, data_dir, "review_blocks"))


def append_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append reviews from the text dumps that are not already in the review table."""
    table = ingest.get_append_table(spark, get_output_dir(spark, "append_new_reviews"))
    table.replace(
        load_valid_reviews(spark, data_dir).withColumn("origin", F.lit("stored"))
    )
    ingest.append_dump(
        table, stage_text_dumps(spark, data_dir), dump_format=STAGED_DUMP_FORMAT
    )
    return table.read()


def reload_redelivered_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier half of the deliveries, then all of them, keeping the latest per file name."""
    deliveries = read_table(spark, data_dir, "dump_files").drop("file_bytes")
    output_dir = get_output_dir(spark, "reload_redelivered_dumps")
    loader = ingest.DeliveryLoader(
        spark, stage_compressed_dumps(spark, data_dir), output_dir
    )
    median_delivered_at = deliveries.selectExpr(
        "percentile_approx(delivered_at, 0.5)"
    ).scalar()
    loader.load(deliveries.filter(F.col("delivered_at") <= median_delivered_at))
    loader.load(deliveries)
    return loader.reviews.read()


def merge_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the review table."""
    output_dir = get_output_dir(spark, "merge_review_changes")
    table = ingest.get_review_table(spark, f"{output_dir}/reviews")
    table.replace(load_valid_reviews(spark, data_dir))
    revisions.merge_changes(
        table, read_table(spark, data_dir, "review_changes"), f"{output_dir}/quarantine"
    )
    return table.read()


def incremental_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's score before and after the change feed, reaggregating only changed products."""
    output_dir = get_output_dir(spark, "incremental_rank_refresh")
    reviews_table = ingest.get_review_table(spark, f"{output_dir}/reviews")
    totals_table = revisions.get_totals_table(spark, f"{output_dir}/totals")
    reviews_table.replace(load_valid_reviews(spark, data_dir))
    totals_table.replace(ranking.product_totals(reviews_table.read()))
    previous_totals = totals_table.read()

    changes = read_table(spark, data_dir, "review_changes")
    changed_products = revisions.merge_changes(
        reviews_table, changes, f"{output_dir}/quarantine"
    )
    revisions.refresh_totals(totals_table, reviews_table.read(), changed_products)
    return ranking.score_changes(previous_totals, totals_table.read())


def partition_reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition reviews by year, backfill those loaded from July 2013 onward, and summarise each year."""
    reviews = read_table(spark, data_dir, "reviews")
    is_initial_load = F.expr("loaded_at < TIMESTAMP_NTZ '2013-07-01 00:00:00'")
    yearly_archive = archive.YearlyArchive(
        spark, get_output_dir(spark, "partition_reviews_by_year")
    )
    yearly_archive.store(reviews.filter(is_initial_load), load="initial")
    yearly_archive.store(reviews.filter(~is_initial_load), load="backfill")
    return yearly_archive.summary()


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as four CSV files and read them back."""
    output_dir = get_output_dir(spark, "export_reviews_csv")
    return archive.export_reviews(
        load_valid_reviews(spark, data_dir), output_dir, files=4
    )


def replicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the reviews for load testing at scale factor 2.5, which yields two full copies."""
    return log_review_count(
        sampling.replicate_reviews(load_valid_reviews(spark, data_dir), 2.5)
    )


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of the reviews for trial runs."""
    return log_review_count(
        sampling.sample_reviews(load_valid_reviews(spark, data_dir), 0.1)
    )


def check_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested user ID and product ID exists in the review table."""
    return lookup.check_requested_ids(
        load_valid_reviews(spark, data_dir),
        read_table(spark, data_dir, "recommend_requests"),
        read_table(spark, data_dir, "trend_requests"),
    )


def review_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, sparsity, mean score and year range of the review table."""
    return quality.table_summary(read_table(spark, data_dir, "reviews"))
