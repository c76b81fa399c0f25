"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and gives the planner a measured size on which
to decide for or against a broadcast. Only folders created here are ever removed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starsift.sources.filesystem import resolve_hadoop_path

MAX_BROADCAST_BYTES = 64 * 2**20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="starsift-", ignore_cleanup_errors=True)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing scope (or else the application) exits."""
    scope_dir = _scope.get()
    path = f"{scope_dir or get_shared_dir(spark)}/starsift-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Streaming jobs need this per micro-batch."""
    path = create_scratch_dir(spark, "scope")
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_dir(spark, path)


def _delete_scratch_dir(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    path = create_scratch_dir(spark, "table")
    df.write.mode("append").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_dirs[table] = path
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables from :func:`materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_dirs.pop(table, None):
            _delete_scratch_dir(table.sparkSession, path)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark only deletes unused shuffle files after a GC."""
    spark.sparkContext._jvm.System.gc()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect the aggregate ``metrics`` during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


class SizedTable(NamedTuple):
    """A scratch table, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    size: int
    fits_broadcast: bool

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def view(self, derived_df: DataFrame) -> "SizedTable":
        """Reuse this table's size statistics for ``derived_df``, which must be no larger."""
        return self._replace(rows=derived_df)


def materialize_with_size(df: DataFrame, *nested_size_exprs: str) -> SizedTable:
    """Materialize ``df`` and measure its uncompressed size.

    ``nested_size_exprs`` are SQL expressions for the size in bytes of any array columns.
    """
    string_size_exprs = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join(
        [f"{16 * len(df.columns)}L", *string_size_exprs, *nested_size_exprs]
    )
    table, metrics = materialize_with_metrics(
        df, size=F.count("*"), bytes=F.expr(f"sum({row_size_expr})")
    )
    fits_broadcast = (
        broadcasts_enabled(df.sparkSession)
        and (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
    )
    return SizedTable(table, metrics["size"], fits_broadcast)


def broadcasts_enabled(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled. If not, all jobs use their large-data code paths."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
