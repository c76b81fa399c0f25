"""Built-in queries: functions of ``(spark, data_dir)`` that run on a directory of input tables.

Each query combines operators and jobs with standard parameters, and also serves as a usage example.
Tables and reports are written to the directory configured by ``spark.starsift.output.dir``. If it is unset,
and for replayed streams, they go to a scratch directory that is deleted when the application exits.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "loading",
    "products",
    "users",
    "trends",
    "recommendations",
    "streams",
    "graph",
    "estimates",
    "models",
    "steps",
)


def get_query_catalog() -> dict[str, Query]:
    """Return all built-in queries (the public functions of the topic modules), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
