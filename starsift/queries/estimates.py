"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sampling, sketches
from starsift.plans.scratch import create_scratch_dir
from starsift.queries.inputs import load_valid_reviews
from starsift.sources.versioned import overwrite_table


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users at four grains by merging sketches stored per product and year."""
    user_sketches = sketches.build_user_sketches(load_valid_reviews(spark, data_dir))
    return sketches.estimate_distinct_users(
        overwrite_table(user_sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_helpfulness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user helpfulness percentiles, for choosing a threshold that retains a target share of users."""
    return sketches.helpfulness_percentiles(load_valid_reviews(spark, data_dir))


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with approximately 0.5% or more of a year's reviews."""
    return sketches.find_heavy_hitter_products(load_valid_reviews(spark, data_dir))


def sampled_product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean ratings of frequently reviewed products from a 25% random sample of reviews."""
    return sampling.sampled_product_means(load_valid_reviews(spark, data_dir))
