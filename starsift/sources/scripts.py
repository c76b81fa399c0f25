"""Reader for command scripts: short text files with one analysis command per line."""

from pyspark.sql import DataFrame, SparkSession


def read_scripts(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line from the script at ``path``, or from all scripts under it.

    ``line_id`` is a struct of ``script_path`` and the 1-based ``line_no``; ``line_text`` is the line's content.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    lines = files.selectExpr(
        "_metadata.file_path AS script_path", r"posexplode(split(value, '\r\n|\r|\n'))"
    )
    return lines.selectExpr(
        "struct(script_path, pos + 1 AS line_no) AS line_id", "col AS line_text"
    )
