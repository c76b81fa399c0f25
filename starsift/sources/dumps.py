"""Readers for text dumps of multi-line review records, each terminated by an empty line.

With two line feeds as the record delimiter, Hadoop's reader can emit duplicate records when an input
split starts inside a longer run of line feeds. Dumps are therefore read line by line. Each task groups
its own lines into records, and records that cross split boundaries are reassembled afterwards.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.scratch import materialize

RECORD_DELIMITER = "\n\n"
SOURCE_ENCODING = "ISO-8859-1"

# Corrupt or missing files must fail the job, regardless of the cluster defaults.
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

# Glob patterns for file names that end in .gz and for all other file names.
_COMPRESSED = "*.gz"
_PLAIN = "{?,??,*[!z],*[!g]z,*[!.]gz}"

_SPLIT_BOUNDARY_TYPE = "STRUCT<file: BIGINT, split: BIGINT, opens: BOOLEAN>"


class DumpFormat(NamedTuple):
    """Dump format options. The defaults accept mixed line endings and a mix of UTF-8 and ISO-8859-1.

    Attributes:
        line_end: Line separator for uncompressed dumps. By default, CRLF, CR and LF are all accepted.
        encoding: Encoding of all dumps. By default, lines of uncompressed dumps are decoded as UTF-8 if
            valid. Other lines and ``.gz`` dumps are decoded as ISO-8859-1, so distinct IDs stay distinct.
        is_tidy: Whether uncompressed dumps are guaranteed to use UTF-8, LF line endings and exactly one
            empty line between records. If so, they are split on the record delimiter, which is faster.
    """

    line_end: str | None = None
    encoding: str | None = None
    is_tidy: bool = False


def read_records(
    spark: SparkSession, path: str, dump_format: DumpFormat = DumpFormat()
) -> DataFrame:
    """Read one ``record`` per row from the uncompressed or ``.gz`` dump at ``path``, or all dumps under it."""
    fragments = read_record_fragments(spark, path, dump_format)
    return (
        reassemble_records(materialize(fragments))
        if "edge" in fragments.columns
        else fragments
    ).select("record")


def read_record_fragments(
    spark: SparkSession, path: str, dump_format: DumpFormat = DumpFormat()
) -> DataFrame:
    """Read ``dump_name, record`` rows, plus ``edge`` for :func:`reassemble_records` if records may span splits."""

    def scan(**options: str) -> DataFrame:
        return spark.read.options(**_READ_OPTIONS, **options).text(path)

    is_compressed = [file.endswith(".gz") for file in scan().inputFiles()]
    fragments = _read_uncompressed_fragments(scan, "_metadata.file_name", dump_format)
    if any(is_compressed):
        gzip_records = read_compressed_records(
            spark, [path], dump_format.encoding
        ).toDF("dump_name", "record")
        fragments = (
            gzip_records
            if all(is_compressed)
            else fragments.unionByName(gzip_records, allowMissingColumns=True)
        )
    return fragments.drop("edge") if dump_format.is_tidy else fragments


def read_compressed_records(
    spark: SparkSession, paths: Sequence[str], encoding: str | None = None
) -> DataFrame:
    """Read ``source_file, record`` rows from ``.gz`` dumps with any mix of CRLF, CR and LF line endings.

    Gzip is not splittable, so each file is decompressed by a single task, line by line in constant
    memory. The records are then rebalanced across partitions before the more expensive parsing step.
    """
    lines = spark.read.options(pathGlobFilter=_COMPRESSED, **_READ_OPTIONS).text(
        list(paths)
    )
    records = _pieces(lines, "_metadata.file_name", encoding or SOURCE_ENCODING)
    return records.selectExpr("dump_name AS source_file", "record").hint("rebalance")


def stream_records(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = 1000,
    dump_format: DumpFormat = DumpFormat(),
) -> DataFrame:
    """Stream ``dump_name, record, edge`` rows from uncompressed and ``.gz`` dumps arriving in ``landing_dir``.

    A dump is a single file or, if large, a ``dump_name=<name>`` directory of part files. A row with a non-null
    ``edge`` may be a partial record whose remainder is in the same micro-batch; see :func:`reassemble_records`.
    """

    def scan(**options: str) -> DataFrame:
        return spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **_READ_OPTIONS, **options
        ).text(landing_dir)

    partition_expr = (
        "nullif(regexp_extract(_metadata.file_path, '/dump_name=([^/]+)/[^/]+$'), '')"
    )
    # Paths are URIs, where a plus sign is literal. Escape it so that it is not decoded as a space.
    name_expr = f"url_decode(replace(coalesce({partition_expr}, _metadata.file_name), '+', '%2B'))"
    gzip_records = _pieces(
        scan(pathGlobFilter=_COMPRESSED),
        name_expr,
        dump_format.encoding or SOURCE_ENCODING,
    )
    return _read_uncompressed_fragments(scan, name_expr, dump_format).union(
        gzip_records
    )


def reassemble_records(fragments: DataFrame) -> DataFrame:
    """Merge fragments into complete ``dump_name, record`` rows, shuffling only two rows per input split."""
    window_clause = "OVER (PARTITION BY edge.file ORDER BY edge.split, edge.opens)"
    reassembled = (
        fragments.filter("edge IS NOT NULL")
        .selectExpr("*", f"count_if(edge.opens) {window_clause} AS number")
        .groupBy("dump_name", "edge.file", "number")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(edge, record))).record, '\n') AS record"
            )
        )
    )
    return (
        fragments.filter("edge IS NULL")
        .select("dump_name", "record")
        .union(reassembled.select("dump_name", "record"))
    )


def _read_uncompressed_fragments(
    scan: Callable[..., DataFrame], name_expr: str, dump_format: DumpFormat
) -> DataFrame:
    if dump_format.is_tidy:
        records = scan(pathGlobFilter=_PLAIN, lineSep=RECORD_DELIMITER)
        return records.selectExpr(
            f"{name_expr} AS dump_name",
            "value AS record",
            f"CAST(NULL AS {_SPLIT_BOUNDARY_TYPE}) AS edge",
        )
    line_sep_options = {"lineSep": dump_format.line_end} if dump_format.line_end else {}
    return _pieces(
        scan(pathGlobFilter=_PLAIN, **line_sep_options), name_expr, dump_format.encoding
    )


def _pieces(lines: DataFrame, name_expr: str, encoding: str | None) -> DataFrame:
    """Decode the lines of a text scan and group them into ``dump_name, record, edge`` fragments."""
    decoded = F.decode(F.col("value").cast("binary"), encoding or SOURCE_ENCODING)
    lines_with_metadata = lines.select(
        F.expr(f"{name_expr} AS dump_name"),
        F.expr("xxhash64(_metadata.file_path) AS file"),
        F.expr(
            "if(_metadata.file_block_length < _metadata.file_size, _metadata.file_block_start, -1) AS split"
        ),
        (
            decoded if encoding else F.coalesce(F.try_validate_utf8("value"), decoded)
        ).alias("line"),
    )
    return lines_with_metadata.mapInArrow(
        _group_lines_into_records,
        f"dump_name STRING, record STRING, edge {_SPLIT_BOUNDARY_TYPE}",
    )


def _group_lines_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines in scan order, starting a new record at each empty line or new input split."""

    def build_records(
        lines: pa.RecordBatch, boundaries: Sequence[int], ends_split: np.ndarray
    ) -> pa.RecordBatch:
        offsets = pa.array(boundaries, pa.int32())
        first_lines = lines.take(offsets[:-1])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["line"]),
            pa.scalar("\n", lines["line"].type),
        )
        starts_record = pc.binary_length(first_lines["line"]).to_numpy() == 0
        is_complete = pa.array(
            (first_lines["split"].to_numpy() < 0) | starts_record & ~ends_split
        )
        edge_fields = {
            "file": first_lines["file"],
            "split": first_lines["split"],
            "opens": starts_record,
        }
        edges = pa.StructArray.from_arrays(
            edge_fields.values(), list(edge_fields), mask=is_complete
        )
        return pa.record_batch(
            {"dump_name": first_lines["dump_name"], "record": texts, "edge": edges}
        )

    buffered_lines = None
    for batch in batches:
        if buffered_lines is not None:
            batch = pa.concat_batches([buffered_lines, batch])
        is_new_split = np.r_[
            True,
            np.any(
                [np.diff(batch[column].to_numpy()) for column in ("file", "split")],
                axis=0,
            ),
        ]
        start_offsets = np.flatnonzero(
            is_new_split | (pc.binary_length(batch["line"]).to_numpy() == 0)
        )
        yield build_records(batch, start_offsets, is_new_split[start_offsets[1:]])
        buffered_lines = batch.slice(start_offsets[-1])
    if buffered_lines is not None:
        yield build_records(buffered_lines, [0, len(buffered_lines)], np.array([True]))
