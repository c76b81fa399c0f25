"""Product ranking and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.periods import year_start_epoch
from starsift.operators import (
    baskets,
    helpfulness,
    lookalikes,
    profiles,
    rank_history,
    ranking,
)
from starsift.queries.inputs import load_valid_reviews


def bayesian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean score, Bayesian score and rank of each product."""
    return ranking.bayesian_scores(load_valid_reviews(spark, data_dir))


def yearly_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products for each year."""
    return rank_history.yearly_leaderboards(load_valid_reviews(spark, data_dir))


def year_end_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative ranking at each year end to show rank changes."""
    return rank_history.year_end_rank_changes(load_valid_reviews(spark, data_dir))


def score_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its product's score immediately before that review."""
    return rank_history.with_score_before_review(load_valid_reviews(spark, data_dir))


def prior_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products under five prior weights to help tune the weight."""
    return ranking.prior_weight_sensitivity(load_valid_reviews(spark, data_dir))


def helpfulness_weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products, weighting each review by its author's helpfulness."""
    return ranking.helpfulness_weighted_ranking(load_valid_reviews(spark, data_dir))


def recency_weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products as of the start of 2014, decaying review weights with a one-year half-life."""
    return ranking.recency_weighted_ranking(
        load_valid_reviews(spark, data_dir), as_of=year_start_epoch(2014)
    )


def one_vote_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products using only the latest review per user and product."""
    return ranking.latest_review_ranking(load_valid_reviews(spark, data_dir))


def product_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the star distribution, median rating, reviewers and helpfulness of each product."""
    return profiles.product_scorecards(load_valid_reviews(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most helpful favourable and critical review for each product."""
    return helpfulness.most_helpful_reviews(load_valid_reviews(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products co-reviewed by at least ten users, as bundle candidates."""
    return baskets.frequent_product_sets(load_valid_reviews(spark, data_dir))


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product IDs that share the same reviews and would appear as duplicates in a ranking."""
    return lookalikes.product_variant_groups(load_valid_reviews(spark, data_dir))


def article_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product variant groups by Bayesian score, deduplicating reviews within each group."""
    reviews = load_valid_reviews(spark, data_dir)
    deduplicated = lookalikes.deduplicate_variant_reviews(
        reviews, lookalikes.assign_variant_group_ids(reviews)
    )
    return ranking.bayesian_scores(deduplicated).withColumnRenamed(
        "product_id", "group_id"
    )
