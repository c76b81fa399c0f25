"""Stage dumps and scripts stored in tables as input files for the jobs."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_content
from starsift.sources.dumps import RECORD_DELIMITER, DumpFormat
from starsift.sources.filesystem import resolve_arrow_uri, make_dirs

# Format of the text dumps written by this module.
STAGED_DUMP_FORMAT = DumpFormat(is_tidy=True)


def format_dump_text(blocks: DataFrame) -> DataFrame:
    """Return ``dump_name, value`` rows for the text writer, with exactly one empty line between records."""
    text = F.col("block_text")
    has_extra_newlines = (
        text.startswith("\n") | text.endswith("\n") | text.contains("\n\n\n")
    )
    normalized = F.when(
        has_extra_newlines,
        F.btrim(F.regexp_replace(text, "\n{3,}", RECORD_DELIMITER), F.lit("\n")),
    )
    return blocks.filter(has_content(text)).select(
        "dump_name", normalized.otherwise(text).alias("value")
    )


def write_text_dumps(blocks: DataFrame, output_dir: str) -> None:
    """Write ``block_text`` to a new directory of text dumps, with an empty line after each block."""
    format_dump_text(blocks).select("value").write.text(
        output_dir, lineSep=RECORD_DELIMITER
    )


def compressed_dump_path(dumps_dir: str, file_id: int) -> str:
    """Return the path of a compressed dump, keyed by file ID because file names are not unique."""
    return f"{dumps_dir}/{file_id}.gz"


def write_compressed_dumps(deliveries: DataFrame, output_dir: str) -> None:
    """Write the raw ``file_bytes`` of each delivery to its own file in ``output_dir``.

    Spark has no writer for raw bytes, so tasks write them directly. Each file is written to a
    temporary path and renamed on completion, which makes task retries and speculative execution safe.
    """
    make_dirs(deliveries.sparkSession, output_dir)
    uri = resolve_arrow_uri(deliveries.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"], batch["file_bytes"], strict=True
            ):
                temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, compressed_dump_path(root, file_id.as_py()))
            yield batch.select(["file_id"])

    written_ids = deliveries.select("file_id", "file_bytes").mapInArrow(
        write_files, "file_id BIGINT"
    )
    written_ids.write.format("noop").mode("append").save()


def write_scripts(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write one text file per script and return a mapping from ``line_id`` to ``script, line_no``.

    Embedded line breaks are replaced with spaces, which does not affect tokenization.
    """
    numbered_lines = lines.selectExpr(
        "line_id",
        "min(line_id) OVER (PARTITION BY script_name) AS script",
        "row_number() OVER (PARTITION BY script_name ORDER BY line_id) AS line_no",
        r"translate(coalesce(line_text, ''), '\r\n', '  ') AS value",
    )
    sorted_lines = numbered_lines.sortWithinPartitions("script", "line_no").select(
        "script", "value"
    )
    sorted_lines.write.partitionBy("script").text(output_dir)
    return numbered_lines.drop("value")
