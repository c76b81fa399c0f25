"""SparkSession builder with settings tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution (AQE) is a fallback for explicit salting. With thousands of partitions,
    # it detects skew only if map tasks report accurate sizes for oversized shuffle blocks.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state grows with the number of reviews, so keep it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Enlarge the codegen cache because iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "starsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()
