"""Top-N queries, row numbering and prefix sums that avoid sorting a whole group in one task.

Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.scores import round_for_comparison
from starsift.plans.scratch import SizedTable, materialize, materialize_with_size
from starsift.plans.skew import HotKeys, Keys, as_key_list, lookup_join

SortOrder = Sequence[Column | str]

# Number of consecutive rows of a ranked list that share one join key.
PAGE_SIZE = 256

# Largest top-N result merged in a single task; larger ones use a distributed sort.
MAX_MERGED_TOP = 10_000


def ranking_order(value: str, key: str) -> list[Column]:
    """Return the ranking order: ``value`` descending at nine decimals, ties broken by ascending ``key``."""
    return [round_for_comparison(value).desc(), F.asc(key)]


def top_n(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """Return the top ``n`` rows in ranking order. Up to ``MAX_MERGED_TOP``, each task emits only its local top ``n``."""
    order = ranking_order(value, key)
    if n > MAX_MERGED_TOP:
        return (
            with_row_number(df, order, "_place")
            .filter(f"_place <= {n:d}")
            .orderBy("_place")
            .drop("_place")
        )
    return df.orderBy(*order).limit(n)


def top_n_with_rank(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """Return :func:`top_n` with a 1-based rank in ``place``."""
    entry = F.struct(
        (-round_for_comparison(value)).alias("_value"),
        F.col(key).alias("_key"),
        *df.columns,
    )
    sorted_entries = top_n(df, value, key, n).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    fields = [f"col.{name}" for name in df.columns]
    return sorted_entries.select(F.posexplode("entries")).selectExpr(
        *fields, "pos + 1 AS place"
    )


def top_k_per_group(df: DataFrame, group: Keys, order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Each input partition is limited to ``k`` rows per group before shuffling by group. Spark applies
    this optimization (WindowGroupLimit) for small ``k``; for larger values it is done explicitly.
    """

    def limit_per_group(input_df: DataFrame, keys: list[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("place", row_number).filter(f"place <= {k:d}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_part", F.spark_partition_id())
        df = limit_per_group(with_partition_id, [*as_key_list(group), "_part"]).drop(
            "_part"
        )
    return limit_per_group(df, as_key_list(group))


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a ``_row`` ID consecutive within it.

    Range boundaries are sampled, so the result is materialized to keep the partitioning stable.
    """
    id_exprs = [
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _row",
    ]
    return materialize(df.orderBy(*order).selectExpr("*", *id_exprs))


def with_row_number(df: DataFrame, order: SortOrder, name: str = "place") -> DataFrame:
    """Add a global 1-based row number in ``order``. The driver collects only one row per partition."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        *df.columns, f"_row + array({offsets_sql})[_slice] AS {name}"
    )


def assign_surrogate_keys(df: DataFrame, order: SortOrder) -> SizedTable:
    """Add a 1-based surrogate key ``number`` in ``order`` to replace long IDs, as an int if it fits."""
    table = materialize_with_size(with_row_number(df, order, "number"))
    return (
        table.view(table.rows.withColumn("number", F.col("number").cast("int")))
        if table.size < 2**31
        else table
    )


def join_on_surrogate_key(facts: DataFrame, table: SizedTable) -> DataFrame:
    """Join on ``number`` to a table from :func:`assign_surrogate_keys`.

    The join key is cast to that table's type because hot key hashes depend on the data type.
    """
    surrogate_key = F.col("number").cast(table.rows.schema["number"].dataType)
    return lookup_join(facts.withColumn("number", surrogate_key), table, "number")


def with_group_row_number(df: DataFrame, group: Keys, order: SortOrder) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    A large group spans many range partitions; the window runs only over its per-partition counts.
    """
    keys = as_key_list(group)
    sorted_df = _range_partition_and_sort(df, [*keys, *order])
    partition_stats = sorted_df.groupBy(*keys, "_slice").agg(
        F.min("_row").alias("first_row"), F.count("*").alias("size")
    )
    group_window = f"PARTITION BY {', '.join(keys)}"
    offsets = partition_stats.selectExpr(
        *keys,
        "_slice",
        f"sum(size) OVER ({group_window} ORDER BY _slice) - size - first_row + 1 AS _offset",
        f"sum(size) OVER ({group_window}) AS group_size",
    )
    with_offsets = sorted_df.join(offsets, [*keys, "_slice"])
    return with_offsets.selectExpr(*df.columns, "_row + _offset AS place", "group_size")


def with_prefix_sums(
    df: DataFrame, group: Keys, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive prefix sum ``earlier_<column>`` and total ``all_<column>``.

    ``order`` must be unique within a group. Without group columns the table is one group. Each
    range partition computes local prefix sums and adds the totals of the preceding partitions.
    """
    keys = as_key_list(group) or ["_table"]
    sorted_df = _range_partition_and_sort(
        df.selectExpr("*", "true AS _table"), [*as_key_list(group), order]
    )

    def prefix_sum_expr(column: str, partition_by: list[str], order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"nvl(sum({column}) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame}), 0)"

    partition_keys = [*keys, "_slice"]
    partition_totals = sorted_df.groupBy(*partition_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    offsets = partition_totals.selectExpr(
        *partition_keys,
        *[
            f"{prefix_sum_expr(name, keys, '_slice')} AS carried_{name}"
            for name in columns
        ],
        *[
            f"sum({name}) OVER (PARTITION BY {', '.join(keys)}) AS all_{name}"
            for name in columns
        ],
    )
    return sorted_df.join(offsets, partition_keys).selectExpr(
        *df.columns,
        *[
            f"carried_{name} + {prefix_sum_expr(name, partition_keys, order)} AS earlier_{name}"
            for name in columns
        ],
        *[f"all_{name}" for name in columns],
    )


def join_top_ranked(
    requests: DataFrame, ranked_lists: SizedTable, on: Keys, *, asker: str, tasks: int
) -> DataFrame:
    """Join each row of ``requests`` to the rows of its ranked list where ``place <= depth``.

    Lists are paginated and only the required pages are joined, so the cost scales with the requested
    depth rather than the list length. Small lists are broadcast, which leaves the result partitioned
    by the ``asker`` column. Otherwise, hot pages are salted.
    """
    join_keys = [*as_key_list(on), "_page"]
    requested_pages = requests.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) div {PAGE_SIZE})) AS _page"
    )
    paged_lists = ranked_lists.rows.selectExpr(
        "*", f"(place - 1) div {PAGE_SIZE} AS _page"
    )
    if ranked_lists.fits_broadcast:
        joined = requested_pages.repartition(tasks, asker).join(
            F.broadcast(paged_lists), join_keys
        )
    else:
        hot_keys = HotKeys.of(requested_pages, join_keys)
        salted_pages = hot_keys.split(requested_pages, join_keys).repartition(
            tasks, *hot_keys.salted(join_keys)
        )
        joined = hot_keys.join_split(salted_pages.hint("merge"), paged_lists, join_keys)
    return joined.filter("place <= depth").drop("_page", "depth")
