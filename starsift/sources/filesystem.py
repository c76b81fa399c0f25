"""Directory operations missing from the DataFrame API, for any file system Spark is configured to use."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer options that ensure a _SUCCESS marker is written, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute URI that PyArrow can open inside a task."""
    return convert_to_arrow_scheme(
        resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()
    )


def convert_to_arrow_scheme(uri: str) -> str:
    """Convert a Hadoop URI to the equivalent PyArrow scheme, raising ``ValueError`` if unsupported."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot write plain files to {uri}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
