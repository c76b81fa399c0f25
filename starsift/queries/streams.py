"""Streaming jobs run by replaying the input tables in several batches. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.periods import to_epoch_seconds
from starsift.plans.scratch import create_scratch_dir
from starsift.queries.inputs import load_valid_reviews
from starsift.sources.tables import read_table
from starsift.streaming.base import StreamJob
from starsift.streaming.ingest import (
    ReviewDeduplicationJob,
    DumpIngestJob,
    ReviewUpsertJob,
)
from starsift.streaming.products import (
    MonthlyTrendsJob,
    ProductRankingJob,
    TrendingProductsJob,
)
from starsift.streaming.recommendations import RecommendationJob
from starsift.streaming.replay import replay_dumps, replay_table
from starsift.streaming.users import HelpfulUsersJob, ReviewBurstsJob


def _replay_reviews(job: StreamJob, data_dir: str) -> None:
    replay_table(
        job,
        read_table(job.spark, data_dir, "reviews"),
        arrival=to_epoch_seconds("loaded_at"),
    )


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump files into the review table as they arrive in a landing directory."""
    job = DumpIngestJob(spark, create_scratch_dir(spark, "stream"))
    replay_dumps(job, read_table(spark, data_dir, "review_blocks"))
    return job.reviews.read()


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review stream so that each review is emitted once."""
    job = ReviewDeduplicationJob(spark, create_scratch_dir(spark, "stream"))
    _replay_reviews(job, data_dir)
    return job.reviews.read()


def stream_review_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously merge the change feed into the review table."""
    job = ReviewUpsertJob(spark, create_scratch_dir(spark, "stream"))
    job.start_from(load_valid_reviews(spark, data_dir))
    replay_table(
        job, read_table(spark, data_dir, "review_changes"), arrival=F.col("change_id")
    )
    return job.reviews.read()


def stream_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the top 20 products by Bayesian score."""
    job = ProductRankingJob(spark, create_scratch_dir(spark, "stream"))
    _replay_reviews(job, data_dir)
    return job.leaderboard.read()


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the monthly mean ratings of all products."""
    job = MonthlyTrendsJob(spark, create_scratch_dir(spark, "stream"))
    _replay_reviews(job, data_dir)
    return job.trends.read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect products with at least ten on-time reviews in a four-week sliding window."""
    job = TrendingProductsJob(spark, create_scratch_dir(spark, "stream"))
    _replay_reviews(job, data_dir)
    return job.windows.read()


def stream_user_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously update the list of users above 65 percent helpfulness."""
    job = HelpfulUsersJob(spark, create_scratch_dir(spark, "stream"), threshold=65)
    _replay_reviews(job, data_dir)
    return job.users.read()


def stream_review_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that review at least three products in a single session."""
    job = ReviewBurstsJob(spark, create_scratch_dir(spark, "stream"))
    _replay_reviews(job, data_dir)
    return job.sprees.read()


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests as they arrive."""
    job = RecommendationJob(
        spark, create_scratch_dir(spark, "stream"), load_valid_reviews(spark, data_dir)
    )
    replay_table(
        job,
        read_table(spark, data_dir, "recommend_requests"),
        arrival=F.col("request_id"),
    )
    return job.answers.read()
