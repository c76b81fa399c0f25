"""Read and write CSV report directories with lossless round trips."""

import hashlib
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_NAME_LENGTH = 120

# Escape quotes by doubling them (RFC 4180), and preserve surrounding whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(
    df: DataFrame,
    path: str,
    *,
    files: int | None = 1,
    order: Sequence[Column | str] = (),
    header: Sequence[str] = (),
) -> None:
    """Overwrite the report at ``path`` with CSV files, each with a header and sorted by ``order``.

    ``files=None`` writes one file per partition, which suits reports that grow with the data.
    ``header`` defaults to the column names.
    """
    output_df = df if files is None else df.repartition(files)
    if order:
        output_df = output_df.sortWithinPartitions(*order)
    output_df.toDF(*(header or df.columns)).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report with an explicit schema. Only unquoted empty fields are read as null."""
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        multiLine="true", nullValue=null_sentinel, **_CSV_OPTIONS
    )
    return reader.csv(path, schema=schema)


def report_path(output_dir: str, report_type: str, *arguments: object) -> str:
    """Build the path under ``output_dir`` for a report type and its arguments.

    Arguments are URL-encoded to prevent path traversal and collisions between IDs.
    """
    name = "+".join(
        [report_type, *(quote(str(argument), safe="") for argument in arguments)]
    )
    if len(name) > MAX_NAME_LENGTH:
        name = (
            f"{name[:MAX_NAME_LENGTH]}+{hashlib.sha256(name.encode()).hexdigest()[:32]}"
        )
    return f"{output_dir.rstrip('/')}/{name}.csv"
