"""Intermediate tables of the five standard analyses, for tracing a result back to its source reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import scores
from starsift.functions.text import has_content, trim_whitespace
from starsift.operators import helpfulness, parsing, ranking, sampling, trends
from starsift.operators.lookup import get_most_reviewed_ids
from starsift.operators.recommend import cosine, single
from starsift.plans.scratch import SizedTable
from starsift.plans.skew import skew_join
from starsift.queries.inputs import load_valid_reviews, stage_text_dumps
from starsift.sources.dumps import read_records
from starsift.sources.staging import STAGED_DUMP_FORMAT
from starsift.sources.tables import read_table


def read_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-blank multi-line records from the text dumps and trim surrounding whitespace."""
    records = read_records(spark, stage_text_dumps(spark, data_dir), STAGED_DUMP_FORMAT)
    return records.filter(has_content(F.col("record"))).withColumn(
        "record", trim_whitespace("record")
    )


def parse_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five fields of each non-blank record, keeping incomplete and malformed records."""
    records = parsing.split_blocks(read_table(spark, data_dir, "review_blocks"))
    return parsing.parse_review_fields(records).drop("dump_name", "record")


def helpfulness_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote counts and integer helpfulness percentage of each change record."""
    changes = read_table(spark, data_dir, "review_changes").select(
        "change_id", "helpful_votes", "total_votes"
    )
    return changes.withColumn(
        "helpfulness",
        scores.helpfulness_percent(F.col("helpful_votes"), F.col("total_votes")),
    )


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and unweighted mean score of each product."""
    return ranking.with_mean_score(
        ranking.product_totals(load_valid_reviews(spark, data_dir))
    )


def global_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score over all reviews, used as the prior in the Bayesian ranking."""
    return ranking.global_mean_score(
        ranking.product_totals(load_valid_reviews(spark, data_dir))
    )


def reviews_of_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews of all products referenced by a trend request."""
    requested_products = read_table(spark, data_dir, "trend_requests").selectExpr(
        "explode(product_ids) AS product_id"
    )
    reviews = load_valid_reviews(spark, data_dir)
    return skew_join(
        reviews, requested_products.distinct(), "product_id", "semi"
    ).select(*reviews.columns)


def with_review_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its UTC year and month."""
    return trends.with_review_period(load_valid_reviews(spark, data_dir))


def period_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean scores for all products, sorted by year and product."""
    yearly_means = trends.period_mean_scores(
        with_review_period(spark, data_dir), trends.YEAR_COLUMNS
    )
    return yearly_means.orderBy("review_year", "product_id")


def user_mean_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unadjusted mean helpfulness of each user."""
    return helpfulness.user_mean_helpfulness(load_valid_reviews(spark, data_dir))


def peer_mean_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean helpfulness of reviews grouped by product and score."""
    return helpfulness.peer_mean_helpfulness(load_valid_reviews(spark, data_dir))


def user_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer-adjusted helpfulness of each user, with no threshold applied."""
    return helpfulness.user_helpfulness(load_valid_reviews(spark, data_dir))


def pick_random_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of a randomly selected review."""
    return sampling.pick_random_user(load_valid_reviews(spark, data_dir))


def user_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean score, the baseline for their rating deviations."""
    return cosine.user_mean_scores(
        cosine.aggregate_rating_stats(load_valid_reviews(spark, data_dir))
    )


def _load_top_reviewer_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SizedTable]:
    """Return all valid reviews and the history of the most active user by review count."""
    reviews = load_valid_reviews(spark, data_dir)
    [user_id] = get_most_reviewed_ids(reviews, "user_id", 1) or [""]
    return reviews, single.get_user_history(reviews, user_id)


def co_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users' scores for the most active user's products, joined with that user's rating sums."""
    return single.find_co_reviews(*_load_top_reviewer_inputs(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overlap and cosine similarity with the most active user."""
    return single.similar_users(*_load_top_reviewer_inputs(spark, data_dir))


def neighbor_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews written by the most active user's neighbours."""
    reviews, history = _load_top_reviewer_inputs(spark, data_dir)
    return single.neighbor_reviews(reviews, single.find_neighbors(reviews, history))


def weighted_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbour's contribution to the most active user's predictions for unseen products."""
    reviews, history = _load_top_reviewer_inputs(spark, data_dir)
    contributions = single.weighted_deviations(
        reviews, single.find_neighbors(reviews, history)
    )
    return single.filter_unseen_candidates(contributions, history).select(
        "product_id", "user_id", "contribution"
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predicted ratings for the most active user, without the top-20 limit."""
    return single.predict_ratings(*_load_top_reviewer_inputs(spark, data_dir)).drop(
        "requester_id"
    )
