"""Replay historical data through a streaming job, to backfill its tables or to test it.

The data is split into batches that are moved into a landing directory one at a time. The job stops
after each batch and resumes from its checkpoint, as it would between scheduled runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.plans.scratch import materialize, create_scratch_dir
from starsift.sources.dumps import RECORD_DELIMITER, stream_records
from starsift.sources.filesystem import list_dir, resolve_hadoop_path, make_dirs
from starsift.sources.staging import STAGED_DUMP_FORMAT, format_dump_text
from starsift.streaming.base import StreamJob

DEFAULT_NUM_BATCHES = 3

# File names that are valid on any file system without escaping.
_SAFE_FILENAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,199}\z"


def replay_table(
    job: StreamJob,
    df: DataFrame,
    arrival: Column,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` through ``job`` in batches ordered by the integer column ``arrival``."""
    replay_dir = create_scratch_dir(job.spark, "replay")
    batched_df = df.withColumn(
        "delivery", _batch_index_column(df, arrival, num_batches)
    )
    batched_df.write.partitionBy("delivery").parquet(f"{replay_dir}/pending")
    make_dirs(job.spark, f"{replay_dir}/landed")
    reader = job.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    _replay_batches(job, reader.parquet(f"{replay_dir}/landed"), replay_dir)


def replay_dumps(
    job: StreamJob, blocks: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay ``blocks`` through ``job`` as one text file per dump. Only oversized dumps span several files.

    Dump names that are not safe file names are hashed on write and restored on read.
    """
    replay_dir = create_scratch_dir(job.spark, "replay")
    file_name = F.when(
        F.col("dump_name").rlike(_SAFE_FILENAME_PATTERN), F.col("dump_name")
    ).otherwise(F.expr("concat('_', sha2(dump_name, 256))"))
    dump_names = materialize(blocks.select("dump_name").distinct())
    batch_index = _batch_index_column(dump_names, F.hash("dump_name"), num_batches)
    dumps = format_dump_text(blocks).select(
        batch_index.alias("delivery"), file_name.alias("dump_name"), "value"
    )
    writer = dumps.hint("rebalance", "dump_name").write.partitionBy(
        "delivery", "dump_name"
    )
    writer.text(f"{replay_dir}/pending", lineSep=RECORD_DELIMITER)

    make_dirs(job.spark, f"{replay_dir}/landed")
    stream = stream_records(
        job.spark, f"{replay_dir}/landed", dump_format=STAGED_DUMP_FORMAT
    )
    name_lookup = (
        dump_names.select("dump_name", file_name)
        .toDF("original", "dump_name")
        .filter("original != dump_name")
    )
    if not name_lookup.isEmpty():
        original_name_expr = "coalesce(original, dump_name) AS dump_name"
        stream = stream.join(name_lookup, "dump_name", "left").selectExpr(
            original_name_expr, "record", "edge"
        )
    _replay_batches(job, stream, replay_dir)


def _batch_index_column(df: DataFrame, arrival: Column, num_batches: int) -> Column:
    """Bucket ``arrival`` by its approximate quantiles so that batches are roughly equal in size."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0] or []
    return sum(
        (F.when(arrival > bound, 1).otherwise(0) for bound in bounds[:-1]), F.lit(0)
    )


def _replay_batches(job: StreamJob, stream: DataFrame, replay_dir: str) -> None:
    partition_names = list_dir(job.spark, f"{replay_dir}/pending")
    for name in sorted(
        partition_names, key=lambda name: int(name.removeprefix("delivery="))
    ):
        fs, pending_path = resolve_hadoop_path(
            job.spark, f"{replay_dir}/pending/{name}"
        )
        if not fs.rename(
            pending_path,
            resolve_hadoop_path(job.spark, f"{replay_dir}/landed/{name}")[1],
        ):
            raise OSError(f"could not deliver {pending_path}")
        job.catch_up(stream)
