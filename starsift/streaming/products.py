"""Streaming product metrics over reviews. Each micro-batch writes only what it changed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.periods import SECONDS_PER_DAY, to_epoch_seconds
from starsift.operators.cleaning import usable_reviews
from starsift.operators.ranking import product_totals, with_bayesian_score
from starsift.operators.trends import (
    MONTH_COLUMNS,
    period_mean_scores,
    with_review_period,
)
from starsift.plans.ordering import top_n_with_rank
from starsift.plans.skew import estimate_task_count
from starsift.schemas import INPUT_TABLE_SCHEMAS, PRODUCT_TOTALS_SCHEMA
from starsift.streaming.base import QuarantiningStreamJob, StreamJob

WEEK = 7 * SECONDS_PER_DAY

# Spark's watermark starts at the Unix epoch and would drop pre-1970 reviews, so event times are shifted forward.
_EVENT_TIME_OFFSET = 2000 * 52 * WEEK

_MEAN_SCORE_SCHEMA = "review_count BIGINT, avg_score DOUBLE"


class ProductRankingJob(StreamJob):
    """Maintains the top products by Bayesian score in ``leaderboard``. Late reviews are never dropped.

    Every review changes the global mean and therefore every score, so the leaderboard is recomputed
    from the stored ``totals`` of all products after each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, limit: int = 20) -> None:
        super().__init__(spark, folder)
        self.limit = limit
        self.totals = self._table("totals", PRODUCT_TOTALS_SCHEMA, ["product_id"])
        self.leaderboard = self._table(
            "leaderboard",
            "product_id STRING, review_count BIGINT, score DOUBLE, place INT",
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return product_totals(usable_reviews(stream))

    def store(self, batch: DataFrame, version: int) -> None:
        self.totals.upsert(batch, version=version)
        scores = with_bayesian_score(self.totals.read())
        self.leaderboard.replace(
            top_n_with_rank(scores, "score", "product_id", self.limit), version
        )


class MonthlyTrendsJob(StreamJob):
    """Maintains monthly mean scores per product in ``trends``. A late review updates the month it was written in."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"product_id STRING, review_year INT, review_month INT, {_MEAN_SCORE_SCHEMA}"
        self.trends = self._table("trends", schema, ["product_id", *MONTH_COLUMNS])

    def updates(self, stream: DataFrame) -> DataFrame:
        return period_mean_scores(
            with_review_period(usable_reviews(stream)), MONTH_COLUMNS
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.trends.upsert(batch, version=version)


class TrendingProductsJob(QuarantiningStreamJob):
    """Tracks in ``windows`` the products with at least ``min_reviews`` reviews in a four-week window, sliding weekly.

    Reviews that are future-dated, or loaded more than ``max_delay`` seconds after their event time, are
    quarantined in ``set_aside``. Input must arrive in ``loaded_at`` order. This guarantees that no on-time
    review falls behind the watermark, which is only used to evict the state of closed weeks.

    The stream aggregates by one-week tumbling windows, so each review belongs to one group rather than four.
    Weekly totals are appended to ``weeks``, from which each batch recomputes the sliding windows it may affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_reviews: int = 10,
        max_delay: int = WEEK,
    ) -> None:
        super().__init__(
            spark, folder, f"{INPUT_TABLE_SCHEMAS['reviews']}, reason STRING"
        )
        self.min_reviews = min_reviews
        self.max_delay = max_delay
        schema = f"window_start BIGINT, product_id STRING, {_MEAN_SCORE_SCHEMA}"
        self.windows = self._table("windows", schema, ["window_start", "product_id"])
        self.weeks = self._table(
            "weeks", "week BIGINT, product_id STRING, n BIGINT, total DOUBLE"
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        return (
            usable_reviews(stream, "loaded_at")
            .filter(self._untimeliness().isNull())
            .selectExpr(
                "*",
                f"timestamp_seconds(review_time + {_EVENT_TIME_OFFSET}) AS written_at",
            )
            .withWatermark("written_at", f"{self.max_delay} seconds")
            .groupBy(F.window("written_at", "1 week"), "product_id")
            .agg(F.expr("count(*) AS n"), F.expr("sum(score) AS total"))
            .selectExpr(
                "*", f"unix_seconds(window.start) - {_EVENT_TIME_OFFSET} AS week"
            )
            .drop("window")
        )

    def rejects(self, stream: DataFrame) -> DataFrame:
        reviews = usable_reviews(stream, "loaded_at")
        return reviews.withColumn("reason", self._untimeliness()).filter(
            "reason IS NOT NULL"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.weeks.append(batch, version)
        (min_week, max_week), overlap = (
            batch.agg(F.min("week"), F.max("week")).first(),
            3 * WEEK,
        )
        weekly_totals = self.weeks.read().filter(
            f"week BETWEEN {min_week - overlap} AND {max_week + overlap}"
        )
        windows = (
            weekly_totals.repartition(
                estimate_task_count(self.spark, 4 * weekly_totals.count()), "product_id"
            )
            .groupBy("product_id", "week")
            .agg(F.expr("max(n) AS n"), F.expr("max_by(total, n) AS total"))
            .selectExpr(
                "*",
                f"explode(sequence(week - {overlap}, week, {WEEK})) AS window_start",
            )
            .filter(f"window_start BETWEEN {min_week - overlap} AND {max_week}")
            .groupBy("product_id", "window_start")
            .agg(
                F.expr("sum(n) AS review_count"),
                F.expr("sum(total) / sum(n) AS avg_score"),
            )
        )
        self.windows.upsert(
            windows.filter(f"review_count >= {self.min_reviews:d}"), version=version
        )

    def _untimeliness(self) -> Column:
        event_time = F.col("review_time")
        load_time = to_epoch_seconds("loaded_at")
        return F.when(event_time > load_time, "future_dated").when(
            event_time < load_time - self.max_delay, "late"
        )
