"""Streaming user metrics over reviews.

A late review can affect any part of its author's history, so the full history must be retained. It is stored
in tables rather than in per-user streaming state, which a single very active account could exhaust. Each
micro-batch recomputes only the results it may affect.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.periods import SECONDS_PER_DAY, floor_div
from starsift.operators.cleaning import usable_reviews
from starsift.operators.helpfulness import PEER_GROUP_KEYS, filter_users_above_threshold
from starsift.operators.sittings import MAX_SESSION_GAP_SECONDS, find_review_bursts
from starsift.plans.scratch import (
    SizedTable,
    materialize,
    materialize_with_size,
    release_materialized,
)
from starsift.plans.skew import HotKeys, lookup_join
from starsift.streaming.base import StreamJob

# Reviews are bucketed into periods slightly longer than a day, so that the many midnight timestamps
# do not all fall on a period boundary.
PERIOD_SECONDS = SECONDS_PER_DAY + 7919

# Maximum number of periods in a pushed-down IN filter, which lets the reader skip other periods' row groups.
MAX_FILTER_PERIODS = 4096
ROW_GROUP_ROWS = 16_384

# A batch holding more than this fraction of all reviews so far triggers a full recompute.
BULK_LOAD_FRACTION = 0.25

_SUMS_SCHEMA = "n BIGINT, total BIGINT"
_HISTORY_KEY_COLUMNS = ["user_id", "period"]


class HelpfulUsersJob(StreamJob):
    """Maintains in ``users`` the users whose peer-adjusted helpfulness is above ``threshold``.

    Instead of raw reviews, the job stores partial aggregates per user and per peer group, plus group membership.
    Each batch recomputes its authors. Their peers are recomputed only if their own mean is below a group's old or
    new mean and the highest group mean could raise their score above the threshold. A bulk load affects nearly
    every user, so finding the affected ones would cost more than it saves and the table is fully recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self.members = self._table(
            "members", "user_id STRING, product_id STRING, score DOUBLE, n BIGINT"
        )
        self.user_sums = self._table("user_sums", f"user_id STRING, {_SUMS_SCHEMA}")
        self.peer_sums = self._table(
            "peer_sums", f"product_id STRING, score DOUBLE, {_SUMS_SCHEMA}"
        )
        self.users = self._table(
            "users",
            "user_id STRING, review_count BIGINT, user_helpfulness DOUBLE",
            ["user_id"],
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return usable_reviews(stream)

    def store(self, batch: DataFrame, version: int) -> None:
        sum_aggs = F.expr("count(*) AS n"), F.expr("sum(helpfulness) AS total")
        peer_deltas = batch.groupBy(*PEER_GROUP_KEYS).agg(*sum_aggs)
        self.members.append(
            batch.groupBy("user_id", *PEER_GROUP_KEYS).agg(*sum_aggs), version
        )
        self.user_sums.append(batch.groupBy("user_id").agg(*sum_aggs), version)
        self.peer_sums.append(peer_deltas, version)

        # The stored sums already include this batch, even on a replay, so subtract it to get the old means.
        peer_means = materialize_with_size(
            self.peer_sums.read()
            .selectExpr("*", "false AS is_undone")
            .union(peer_deltas.selectExpr(*PEER_GROUP_KEYS, "-n", "-total", "true"))
            .groupBy(*PEER_GROUP_KEYS)
            .agg(
                F.expr(
                    "sum(if(is_undone, 0, total)) / sum(if(is_undone, 0, n)) AS peer_mean"
                ),
                F.expr("try_divide(sum(total), sum(n)) AS old_mean"),
            )
        )
        score_aggs = (
            F.expr("sum(n) AS review_count"),
            F.expr(
                "max(user_mean) + sum(n * greatest(peer_mean - user_mean, 0)) / sum(2 * n) AS user_helpfulness"
            ),
        )
        if batch.count() > BULK_LOAD_FRACTION * (
            self.peer_sums.read().agg(F.sum("n")).first()[0] or 0
        ):
            user_means = (
                self.user_sums.read()
                .groupBy("user_id")
                .agg(F.expr("sum(total) / sum(n) AS user_mean"))
            )
            members = self.members.read()
            joined_df = HotKeys.of(members, "user_id").join(
                lookup_join(members, peer_means, PEER_GROUP_KEYS), user_means, "user_id"
            )
            self.users.replace(
                filter_users_above_threshold(
                    joined_df.groupBy("user_id").agg(*score_aggs), self.threshold
                ),
                version,
            )
            return
        affected = self.affected_users(batch, peer_means)
        joined_df = lookup_join(
            lookup_join(self.members.read(), affected, "user_id"),
            peer_means,
            PEER_GROUP_KEYS,
        )
        scores = joined_df.groupBy("user_id").agg(*score_aggs)
        self.users.upsert(
            filter_users_above_threshold(scores, self.threshold), affected.rows, version
        )

    def affected_users(self, batch: DataFrame, peer_means: SizedTable) -> SizedTable:
        """Return ``user_id, user_mean`` for users whose result the already written ``batch`` may have changed."""
        changed_groups = peer_means.rows.filter("old_mean != peer_mean").withColumn(
            "level", F.greatest("old_mean", "peer_mean")
        )
        candidates = lookup_join(
            self.members.read(), peer_means.view(changed_groups), PEER_GROUP_KEYS
        ).select("user_id", "level")
        candidates = candidates.union(batch.selectExpr("user_id", "double('Infinity')"))
        candidates = materialize_with_size(
            candidates.groupBy("user_id").agg(F.max("level").alias("level"))
        )
        user_means = (
            lookup_join(self.user_sums.read(), candidates, "user_id")
            .groupBy("user_id", "level")
            .agg(F.expr("sum(total) / sum(n) AS user_mean"))
            .filter("user_mean < level")
        )
        upper_bound = (
            F.col("user_mean") + peer_means.rows.agg(F.max("peer_mean")).scalar()
        ) / 2
        can_qualify = (
            F.greatest(upper_bound, (F.col("user_mean") + F.col("level")) / 2)
            >= self.threshold
        )
        return materialize_with_size(user_means.filter(can_qualify).drop("level"))


class ReviewBurstsJob(StreamJob):
    """Maintains in ``sprees`` the sessions in which a user reviewed at least ``min_products`` products.

    Review history is bucketed by period. Each batch reads only the periods it writes to, plus any
    neighboring periods that a session may extend into.
    """

    def __init__(self, spark: SparkSession, folder: str, min_products: int = 3) -> None:
        super().__init__(spark, folder)
        self.min_products = min_products
        self.history = self._table(
            "history",
            "user_id STRING, product_id STRING, score DOUBLE, review_time BIGINT, period BIGINT",
            options={"parquet.block.row.count.limit": str(ROW_GROUP_ROWS)},
        )
        schema = (
            "user_id STRING, first_time BIGINT, last_time BIGINT, "
            "review_count BIGINT, product_count BIGINT, avg_score DOUBLE"
        )
        self.sprees = self._table("sprees", schema, ["user_id", "first_time"])

    def updates(self, stream: DataFrame) -> DataFrame:
        return usable_reviews(stream).withColumn(
            "period", floor_div("review_time", PERIOD_SECONDS)
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.history.append(batch.sortWithinPartitions("period"), version)
        periods, reviews = self.surroundings(batch)
        existing_bursts = self.sprees.read().withColumn(
            "period", floor_div("first_time", PERIOD_SECONDS)
        )
        stale_bursts = lookup_join(
            existing_bursts, periods, _HISTORY_KEY_COLUMNS, "semi"
        )
        self.sprees.upsert(
            find_review_bursts(reviews, self.min_products), stale_bursts, version
        )

    def surroundings(self, batch: DataFrame) -> tuple[SizedTable, DataFrame]:
        """Return the ``user_id, period`` keys that fully cover the sessions in ``batch``, and their reviews.

        ``batch`` must already be written to the history. The search expands while any review is close to an
        unread period, doubling its radius on each iteration. No key is read twice.
        """
        periods = frontier = materialize_with_size(
            batch.select("user_id", _candidate_session_periods()).distinct()
        )
        review_dfs, radius = [], 1
        while True:
            history = self.history.read()
            filter_periods = (
                frontier.rows.select("period").distinct().take(MAX_FILTER_PERIODS + 1)
            )
            if len(filter_periods) <= MAX_FILTER_PERIODS:
                history = history.filter(
                    f"period IN ({', '.join(f'{row.period}L' for row in filter_periods)})"
                )
            review_dfs.append(
                materialize(
                    lookup_join(history, frontier, _HISTORY_KEY_COLUMNS, "semi")
                )
            )
            neighbors = review_dfs[-1].select(
                "user_id", F.col("period").alias("own"), _candidate_session_periods()
            )
            unread = _find_missing_user_periods(
                neighbors.filter("period != own"), periods
            )
            if not unread.size:
                return periods, reduce(DataFrame.unionByName, review_dfs)
            expanded_df = unread.rows.withColumn(
                "period",
                F.expr(f"explode(sequence(period - {radius}, period + {radius}))"),
            )
            frontier = _find_missing_user_periods(expanded_df, periods)
            radius = 2 * radius
            combined_df = periods.rows.unionByName(frontier.rows)
            size = periods.size + frontier.size
            periods = (
                materialize_with_size(combined_df)
                if periods.fits_broadcast
                else SizedTable(combined_df, size, False)
            )


def _find_missing_user_periods(rows: DataFrame, periods: SizedTable) -> SizedTable:
    """Return the distinct ``user_id, period`` keys of ``rows`` that are not in ``periods``.

    If the keys are small enough to broadcast, ``periods`` is prefiltered with a semi join to avoid shuffling it.
    """
    keys = materialize_with_size(rows.select(*_HISTORY_KEY_COLUMNS).distinct())
    known_df = periods.rows
    if keys.fits_broadcast:
        known_df = known_df.join(keys.hinted(), _HISTORY_KEY_COLUMNS, "semi")
    return (
        materialize_with_size(keys.rows.join(known_df, _HISTORY_KEY_COLUMNS, "anti"))
        if keys.size
        else keys
    )


def _candidate_session_periods() -> Column:
    """Explode a review into its own period and any adjacent period that its session could extend into."""
    near_start = f"int(pmod(review_time, {PERIOD_SECONDS}) < {MAX_SESSION_GAP_SECONDS})"
    near_end = f"int(pmod(review_time, {PERIOD_SECONDS}) >= {PERIOD_SECONDS - MAX_SESSION_GAP_SECONDS})"
    return F.expr(
        f"explode(sequence(period - {near_start}, period + {near_end})) AS period"
    )
