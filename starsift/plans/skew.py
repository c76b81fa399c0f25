"""Skew-aware joins that use salting to spread hot keys across tasks.

A key is hot when it would fill more than a quarter of an average shuffle partition. There can be
at most four such keys per partition, so their hashes fit into a plain ``IN`` list. Which keys are
salted, and into how many buckets, affects only load balancing and never the join result.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starsift.plans.scratch import SizedTable, broadcasts_enabled

Keys = str | Sequence[str]

# Target number of salt buckets per shuffle partition, and the minimum target row count per bucket.
PIECES_PER_PARTITION = 4
MIN_PIECE_ROWS = 1000

# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.01

# Target number of rows per task, and the maximum number of tasks per stage.
ROWS_PER_TASK = 2_000_000
MAX_TASKS = 200_000

# Tables up to this size fit comfortably in a single task, so their skew can be ignored.
SMALL_TABLE_MAX_BYTES = 16 * 2**20


def as_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Estimate the number of tasks needed for a stage that outputs ``rows`` rows.

    Spark sizes tasks by input bytes, which gives too little parallelism to stages that expand their input.
    """
    return min(
        max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)),
        MAX_TASKS,
    )


def _is_small_table(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        broadcasts_enabled(df.sparkSession) and estimated_bytes <= SMALL_TABLE_MAX_BYTES
    )


def _key_hash_expr(keys: Keys) -> str:
    return f"xxhash64({', '.join(as_key_list(keys))})"


def _next_power_of_two(value: float) -> int:
    return 1 << (max(math.ceil(value), 1) - 1).bit_length()


def _collect_heaviest_keys(key_loads: DataFrame, limit: int) -> tuple[int, list[Row]]:
    """Return the total ``load`` and the top ``limit`` keys by load, with the max of each other column."""
    extra_aggs = [
        F.max(name).alias(name)
        for name in key_loads.columns
        if name not in ("key", "load")
    ]
    totals = key_loads.rollup("key").agg(F.sum("load").alias("load"), *extra_aggs)
    rows = totals.orderBy(F.isnull("key").desc(), F.desc("load")).take(limit + 1)
    return (rows[0]["load"], rows[1:]) if rows else (0, [])


@dataclass(frozen=True)
class HotKeys:
    """Salting plan in which ``pieces`` maps each hot key's hash to its number of salt buckets.

    Keys are identified by value, so hot keys detected on the reviews apply to every derived table,
    under any column name. The key sets in ``even`` have no hot values and are joined without salting.
    """

    pieces: Mapping[int, int]
    even: Sequence[list[str]] = ()

    @classmethod
    def of(cls, df: DataFrame, *key_sets: Keys, weight: str | None = None) -> Self:
        """Detect the hot values of each of ``key_sets`` in a single pass.

        ``df`` is sampled unless ``weight`` is given, in which case each row counts as ``weight`` rows.
        """
        if not weight and _is_small_table(df):
            return cls({})
        total_buckets = (
            get_shuffle_partitions(df.sparkSession)
            * PIECES_PER_PARTITION
            * len(key_sets)
        )
        input_df = df if weight else df.sample(SAMPLE_FRACTION, seed=0)
        key_hashes_expr = f"posexplode(array({', '.join(map(_key_hash_expr, key_sets))})) AS (key_set, key)"
        key_loads = input_df.selectExpr(key_hashes_expr, f"{weight or 1} AS load")
        total_load, top_keys = _collect_heaviest_keys(key_loads, total_buckets)
        target_load = max(
            total_load / total_buckets,
            MIN_PIECE_ROWS * (1 if weight else SAMPLE_FRACTION),
        )
        hot_keys = [row for row in top_keys if row.load > target_load]
        skewed_indices = {row.key_set for row in hot_keys}
        unskewed_key_sets = [
            as_key_list(keys)
            for index, keys in enumerate(key_sets)
            if index not in skewed_indices
        ]
        return cls(
            {row.key: _next_power_of_two(row.load / target_load) for row in hot_keys},
            unskewed_key_sets,
        )

    def join(
        self, facts: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Join skewed ``facts`` to a ``table`` with few rows per key (inner, left, semi or anti)."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot keep unmatched table rows: {how!r}")
        return self.join_split(self.split(facts, on), table, on, how)

    def join_split(
        self, facts: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, for facts already salted by :meth:`split`."""
        return facts.join(self.replicate(table, on), self.salted(on), how).drop(
            "_piece"
        )

    def gathered(self, df: DataFrame, on: Keys) -> DataFrame:
        """Repartition by ``on`` unless it is skewed, so that aggregations within a key share one shuffle."""
        return df if self.applies_to(on) else df.repartition(*as_key_list(on))

    def with_sums(self, df: DataFrame, on: Keys, **sum_exprs: str) -> DataFrame:
        """Add a column with the per-key sum of each of ``sum_exprs``. Keys must not be null.

        Rows with hot keys are not shuffled; their sums are aggregated separately and broadcast back.
        """
        keys = as_key_list(on)
        window_exprs = [
            f"sum({expr}) OVER (PARTITION BY {', '.join(keys)}) AS {name}"
            for name, expr in sum_exprs.items()
        ]
        if not self.applies_to(on):
            return df.selectExpr("*", *window_exprs)
        non_hot_df = df.filter(~self.is_hot(on))
        hot_df = df.filter(self.is_hot(on))
        hot_sums = hot_df.groupBy(*keys).agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()]
        )
        return non_hot_df.selectExpr("*", *window_exprs).unionByName(
            hot_df.join(F.broadcast(hot_sums), keys)
        )

    def salted(self, on: Keys, piece: str = "_piece") -> list[str]:
        """Return the join keys, plus the salt column ``piece`` if salting applies."""
        return [*as_key_list(on), piece] if self.applies_to(on) else as_key_list(on)

    def split(self, df: DataFrame, on: Keys, piece: str = "_piece") -> DataFrame:
        """Add the salt column ``piece``, assigning each row to one of its key's salt buckets.

        The salt is a hash of the input partition ID, which spreads even duplicate rows, and of the
        string and integer columns. This keeps it deterministic across task retries. Doubles are
        excluded because a recomputed sum may differ in its least significant bits.
        """
        if not self.applies_to(on):
            return df
        hash_columns = [
            name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
        ]
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *hash_columns])})"
        return df.selectExpr(
            "*", f"int(pmod({row_hash}, {self._piece_count(on)})) AS {piece}"
        )

    def replicate(self, df: DataFrame, on: Keys, piece: str = "_piece") -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self.applies_to(on):
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._piece_count(on)} - 1)) AS {piece}"
        )

    def applies_to(self, on: Keys) -> bool:
        """Return whether any value of ``on`` may be hot."""
        return bool(self.pieces) and as_key_list(on) not in self.even

    def is_hot(self, on: Keys) -> Column:
        """Return a predicate for rows with a hot key. Only valid when :meth:`applies_to` is true."""
        return F.expr(f"{self._piece_count(on)} > 1")

    def _piece_count(self, on: Keys) -> str:
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_count[count].append(f"{key_hash}L")
        cases = (
            f"WHEN {_key_hash_expr(on)} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


def skew_join(
    facts: DataFrame, table: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in ``facts``, which should be cheap to scan, and run a salted join to ``table``."""
    return HotKeys.of(facts, on).join(facts, table, on, how)


def lookup_join(
    facts: DataFrame, table: SizedTable, on: Keys, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise fall back to :func:`skew_join`."""
    if table.fits_broadcast:
        return facts.join(F.broadcast(table.rows), as_key_list(on), how)
    return skew_join(facts, table.rows, on, how)


def expanding_join(
    left: DataFrame, table: SizedTable, on: Keys, then_by: str
) -> DataFrame:
    """Inner join to a sized table with many rows per key.

    A small table is broadcast, which leaves the result partitioned for a subsequent aggregation by
    ``then_by``. A large table is joined with :func:`tiled_join`.
    """
    if table.fits_broadcast:
        num_tasks = estimate_task_count(left.sparkSession, table.size)
        return left.repartition(num_tasks, then_by).join(
            F.broadcast(table.rows), as_key_list(on)
        )
    return tiled_join(left, table.rows, on)


def tiled_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a many-to-many inner join of two tables that are cheap to scan.

    Output rows are counted per key first. Keys with too many are salted on both sides, forming a
    grid of near-square tiles. The number of tasks scales with the output size.
    """
    spark = left.sparkSession
    key_expr = f"{_key_hash_expr(on)} AS key"
    key_counts = (
        left.selectExpr(key_expr, "1D AS height", "0D AS width")
        .union(right.selectExpr(key_expr, "0D", "1D"))
        .groupBy("key")
        .agg(F.sum("height").alias("height"), F.sum("width").alias("width"))
    )
    total_buckets = get_shuffle_partitions(spark) * PIECES_PER_PARTITION
    total_load, top_keys = _collect_heaviest_keys(
        key_counts.selectExpr("*", "height * width AS load"), total_buckets
    )

    left_buckets, right_buckets = {}, {}
    for row in top_keys:
        if row.load * total_buckets > total_load:
            num_tiles = row.load * total_buckets / total_load
            left_buckets[row.key] = _next_power_of_two(
                min(math.sqrt(num_tiles * row.height / row.width), num_tiles)
            )
            right_buckets[row.key] = _next_power_of_two(
                num_tiles / left_buckets[row.key]
            )
    left_hot_keys = HotKeys(left_buckets)
    right_hot_keys = HotKeys(right_buckets)

    join_keys = right_hot_keys.salted(left_hot_keys.salted(on, "_down"), "_across")
    num_tasks = estimate_task_count(spark, total_load)
    left = right_hot_keys.replicate(
        left_hot_keys.split(left, on, "_down"), on, "_across"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.split(right, on, "_across"), on, "_down"
    )
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop("_down", "_across")
    )
