"""Year-partitioned review storage and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.cleaning import rejection_reason, usable_reviews
from starsift.operators.trends import with_review_period
from starsift.plans.runs import repartition_sorted
from starsift.schemas import REVIEW_SCHEMA, REVIEW_FIELDS
from starsift.sources.reports import read_report, write_report


class YearlyArchive:
    """Review archive partitioned by UTC year, so filters on ``review_year`` use partition pruning.

    Each load has its own subpartition, ``review_year=<year>/load=<name>``. A backfill therefore
    writes only its own rows to the affected years, and rerunning it overwrites those partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.reviews_path = f"{base_dir}/reviews"
        self.quarantine_path = f"{base_dir}/quarantine"

    def store(self, raw_df: DataFrame, load: str) -> None:
        """Write the valid rows of ``raw_df`` under the load name ``load`` and quarantine the invalid rows."""
        valid_df = with_review_period(usable_reviews(raw_df)).drop("review_month")
        # Rebalancing coalesces a small year into one file and splits a large year across tasks.
        self._write(
            valid_df.hint("rebalance", "review_year"),
            self.reviews_path,
            load,
            "review_year",
        )
        rejected_df = raw_df.withColumn("reason", rejection_reason()).filter(
            "reason IS NOT NULL"
        )
        self._write(rejected_df, self.quarantine_path, load)

    def read(self) -> DataFrame:
        """Return all archived reviews, including the ``review_year`` partition column."""
        schema = f"{REVIEW_SCHEMA}, review_year INT, load STRING"
        return self.spark.read.schema(schema).parquet(self.reviews_path).drop("load")

    def summary(self) -> DataFrame:
        """Return summary statistics for each archived year."""
        return (
            self.read()
            .groupBy("review_year")
            .agg(
                F.expr("count(*) AS review_count"),
                F.expr("count(DISTINCT product_id) AS product_count"),
                F.expr("avg(score) AS avg_score"),
                F.expr("min(review_time) AS first_time"),
                F.expr("max(review_time) AS last_time"),
            )
        )

    @staticmethod
    def _write(df: DataFrame, path: str, load: str, *partition_cols: str) -> None:
        writer = df.withColumn("load", F.lit(load)).write.partitionBy(
            *partition_cols, "load"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite"
        )


def export_reviews(reviews: DataFrame, path: str, files: int = 1) -> DataFrame:
    """Export reviews to ``files`` CSV files, each sorted by review time, and read the export back."""
    partitioned_df = repartition_sorted(
        reviews.select(*REVIEW_FIELDS), files, ["review_time", "product_id"]
    )
    write_report(partitioned_df, path, files=None)
    return read_report(reviews.sparkSession, path, REVIEW_SCHEMA)
