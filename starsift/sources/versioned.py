"""Versioned Parquet tables with atomic commits that stay consistent if a job fails mid-write."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.plans.skew import skew_join
from starsift.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    is_write_complete,
    list_dir,
)

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"
_COMMIT_DIR_PATTERN = re.compile(
    rf"(\d{{10}})-({SNAPSHOT}|{APPEND}|{UPSERT})-(?:(\d+)-since-(\d+)-)?\w+"
)


class _Commit(NamedTuple):
    version: int
    kind: str
    writes: int
    since_version: int
    folder: str


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    matches = filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, list_dir(spark, path)))
    return [
        _Commit(int(m[1]), m[2], int(m[3] or 1), int(m[4] or m[1]), f"{path}/{m[0]}")
        for m in matches
    ]


def _iter_active_commits(spark: SparkSession, path: str) -> Iterator[_Commit]:
    """Yield completed commits, newest first, back to the latest snapshot, skipping those superseded by compaction."""
    min_covered_version = float("inf")
    for commit in reversed(_list_commits(spark, path)):
        if commit.version < min_covered_version and is_write_complete(
            spark, commit.folder
        ):
            yield commit
            min_covered_version = 0 if commit.kind == SNAPSHOT else commit.since_version


@dataclass
class VersionedTable:
    """A table that commits each change as one Spark write, with Parquet ``options``, to a versioned directory.

    Readers ignore directories without a success marker, so an interrupted write leaves the previous version
    readable. Writing a ``version`` that already exists is a no-op, so a stream can safely replay its last
    batch. Appends and upserts store only deltas. A delta that follows ``compact_after`` others is compacted
    with them, and compacted commits are merged the same way in tiers, so each row is rewritten a logarithmic
    number of times. Files are never deleted. Concurrent writers are not supported.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: str
    key: Sequence[str] = ()
    compact_after: int | None = 16
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.columns = StructType.fromDDL(self.schema).names

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path``, using the schema and key of its latest commit."""
        latest_commit = next(_iter_active_commits(spark, path), None)
        if latest_commit is None:
            raise FileNotFoundError(f"there is no finished table at {path}")
        commit_df = spark.read.parquet(latest_commit.folder)
        schema = commit_df.drop("_removed", "_replaces", "_version").schema.toDDL()
        return cls(spark, path, schema, commit_df.schema["_version"].metadata["key"])

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has no commits."""
        return next(
            (commit.version for commit in _iter_active_commits(self.spark, self.path)),
            -1,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        commits = list(_iter_active_commits(self.spark, self.path))
        df = self._scan(commits)
        if upsert_commits := [commit for commit in commits if commit.kind == UPSERT]:
            df = self._without_replaced(df, self._scan(upsert_commits)).filter(
                "NOT _removed"
            )
        return df.select(*self.columns)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(SNAPSHOT, df, None, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(APPEND, df, None, version)

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Delete all existing rows whose key appears in ``df`` or ``cleared``, then insert ``df``."""
        if not self.key:
            raise ValueError(f"table {self.path} has no key to upsert by")
        self._write(UPSERT, df, cleared, version)

    def obsolete_folders(self) -> list[str]:
        """List superseded and aborted commit directories, for a retention job to delete once no reader uses them."""
        active_commits = set(_iter_active_commits(self.spark, self.path))
        latest_version = self.version
        commits = _list_commits(self.spark, self.path)
        return [
            commit.folder
            for commit in commits
            if commit not in active_commits and commit.version <= latest_version
        ]

    def _without_replaced(self, df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        latest_df = (
            upserts_df.filter("_replaces IS NOT FALSE")
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        return (
            skew_join(df, latest_df, self.key, "left")
            .filter("_version >= nvl(_newest, 0)")
            .select(*df.columns)
        )

    def _due_for_merging(self) -> Iterator[_Commit]:
        deltas, tier_writes = (
            commit
            for commit in _iter_active_commits(self.spark, self.path)
            if commit.kind != SNAPSHOT
        ), 1
        while (
            len(
                tier := [
                    c
                    for c in islice(deltas, self.compact_after)
                    if c.writes == tier_writes
                ]
            )
            == self.compact_after
        ):
            yield from tier
            tier_writes *= len(tier) + 1

    def _write(
        self, kind: str, df: DataFrame, cleared: DataFrame | None, version: int | None
    ) -> None:
        latest_version, commit_label = self.version, kind
        if (
            version := latest_version + 1 if version is None else version
        ) <= latest_version:
            return
        df = df.selectExpr(*self.columns, "false AS _removed")
        if cleared is not None:
            df = df.unionByName(
                cleared.selectExpr(*self.key, "true AS _removed"),
                allowMissingColumns=True,
            )
        df = df.selectExpr(
            "*", f"{kind == UPSERT} AS _replaces", f"{version}L AS _version"
        )
        if (
            kind != SNAPSHOT
            and self.compact_after
            and (to_compact := list(self._due_for_merging()))
        ):
            df = df.unionByName(self._scan(to_compact))
            if UPSERT in (kind, *(commit.kind for commit in to_compact)):
                df, kind = self._without_replaced(df, df), UPSERT
            commit_label = f"{kind}-{1 + sum(commit.writes for commit in to_compact)}-since-{to_compact[-1].since_version}"
        writer = df.withMetadata("_version", {"key": self.key}).write.options(
            **self.options, **SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.path}/{version:010d}-{commit_label}-{uuid.uuid4().hex}")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _removed BOOLEAN, _replaces BOOLEAN, _version BIGINT"
        )
        return reader.parquet(*(commit.folder for commit in commits))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written data."""
    table = VersionedTable(df.sparkSession, path, df.schema.toDDL())
    table.replace(df)
    return table.read()
