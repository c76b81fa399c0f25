"""Input loaders and output directories for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.periods import year_start_epoch
from starsift.jobs.ingest import read_dump
from starsift.operators.cleaning import usable_reviews
from starsift.operators.holdout import split_by_time
from starsift.plans.scratch import create_scratch_dir
from starsift.sources.staging import (
    STAGED_DUMP_FORMAT,
    write_compressed_dumps,
    write_text_dumps,
)
from starsift.sources.tables import read_table

# Models are trained on reviews before this timestamp and evaluated on the rest.
HOLDOUT_START = year_start_epoch(2013)

# Hyperparameters are tuned on the last year of the training data, which starts at this timestamp.
TUNING_START = year_start_epoch(2012)

OUTPUT_DIR_CONF_KEY = "spark.starsift.output.dir"


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return a job's output directory under ``OUTPUT_DIR_CONF_KEY``, or a scratch directory if unset."""
    output_root = spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
    return (
        f"{output_root.rstrip('/')}/{name}"
        if output_root
        else create_scratch_dir(spark, name)
    )


def load_valid_reviews(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the valid rows of the ``reviews`` table."""
    return usable_reviews(read_table(spark, data_dir, "reviews"), *extra_columns)


def load_train_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the valid reviews and split them into training and holdout sets at ``HOLDOUT_START``."""
    return split_by_time(load_valid_reviews(spark, data_dir), HOLDOUT_START)


def stage_text_dumps(spark: SparkSession, data_dir: str) -> str:
    """Write ``review_blocks`` as text dump files and return the staging directory."""
    staging_dir = f"{create_scratch_dir(spark, 'dumps')}/text"
    write_text_dumps(read_table(spark, data_dir, "review_blocks"), staging_dir)
    return staging_dir


def load_dump_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the text dump files and parse them into reviews."""
    return read_dump(
        spark, stage_text_dumps(spark, data_dir), dump_format=STAGED_DUMP_FORMAT
    )


def stage_compressed_dumps(spark: SparkSession, data_dir: str) -> str:
    """Write ``dump_files`` as ``.gz`` files and return the staging directory."""
    staging_dir = create_scratch_dir(spark, "deliveries")
    write_compressed_dumps(read_table(spark, data_dir, "dump_files"), staging_dir)
    return staging_dir
