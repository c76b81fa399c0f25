"""Shared utilities for corpus operators: row keys, bounded sampling, and Arrow UDFs for Python kernels."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.plans.scratch import materialize

# Bytes of text per kernel call, sized to keep its arrays in the CPU cache. A longer text gets its own slice.
SLICE_BYTES = 2**18

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key() -> Column:
    """Return a non-null ``key`` column that identifies a row by its ``doc_id`` and text hash."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with intermediate columns. Unpack with ``row.*``."""
    return F.struct("*").alias("row")


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest hashes. The sample is independent of partitioning."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    oversample_fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(row_hash < oversample_fraction * 2**63).orderBy(row_hash).limit(size)
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and clean up the shuffle files produced while computing it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, keeping each text intact."""
    sizes = pc.binary_length(texts).to_numpy()
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(texts):
        stop = int(
            np.searchsorted(
                end_offsets,
                end_offsets[start] - sizes[start] + SLICE_BYTES,
                side="right",
            )
        )
        yield slice(start, max(stop, start + 1))
        start = max(stop, start + 1)


def apply_text_kernel(
    kernel: Callable[[pa.Array], list], return_type: pa.DataType
) -> Column:
    """Apply ``kernel`` to slices of the ``text`` column as an Arrow UDF. It must return one value per text.

    The UDF is marked nondeterministic only to prevent the optimizer from evaluating it twice.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(kernel(texts[text_slice]), return_type)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return apply.asNondeterministic()(sanitize_text())


class WorkerSingleton:
    """An object lazily built once per Python worker from broadcast ``source`` data of bounded size."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], source: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]

    def destroy(self) -> None:
        """Destroy the broadcast variable. Call only once no query plan depends on it."""
        self._slot.destroy()


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()
