"""Reviewer helpfulness and behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import cohorts, helpfulness, lookalikes, profiles
from starsift.queries.inputs import load_valid_reviews


def adjusted_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its author's mean, peer group mean and adjusted helpfulness."""
    return helpfulness.with_adjusted_helpfulness(load_valid_reviews(spark, data_dir))


def user_helpfulness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer-adjusted helpfulness and rank of each user scoring above 0."""
    return helpfulness.rank_helpful_users(load_valid_reviews(spark, data_dir))


def yearly_helpful_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most helpful frequent reviewers for each year."""
    return helpfulness.yearly_helpful_users(load_valid_reviews(spark, data_dir))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's review history in one row, compared with overall ratings of the same products."""
    return profiles.user_rating_profiles(load_valid_reviews(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and review metrics over time for user cohorts grouped by first review year."""
    return cohorts.user_cohorts(load_valid_reviews(spark, data_dir))


def lockstep_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that repeatedly give the same products the same score on the same day."""
    return lookalikes.find_lockstep_pairs(load_valid_reviews(spark, data_dir))


def lockstep_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups (rings) of lockstep accounts so that moderators can handle each as a unit."""
    return lookalikes.find_lockstep_rings(load_valid_reviews(spark, data_dir))


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of frequent reviewers with high overlap in reviewed products."""
    return lookalikes.find_similar_user_pairs(load_valid_reviews(spark, data_dir))
