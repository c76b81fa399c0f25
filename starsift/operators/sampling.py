"""Deterministic sampling and replication of the review table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import InvalidRequest
from starsift.functions.draws import uniform
from starsift.schemas import REVIEW_FIELDS, REVIEW_KEY_COLUMNS


def replicate_reviews(reviews: DataFrame, factor: float) -> DataFrame:
    """Return ``floor(factor)`` exact copies of every review, using a single scan."""
    if not 1 <= factor < math.inf:
        raise InvalidRequest(f"a size factor of at least 1 is needed, not {factor}")
    if factor < 2:
        return reviews
    return reviews.selectExpr(
        "*", f"explode(sequence(1, {int(factor)})) AS _copy"
    ).drop("_copy")


def sample_reviews(reviews: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Keep each review with probability ``fraction``, independent of row order and partitioning.

    Rows with the same review key are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise InvalidRequest(f"a fraction from 0 to 1 is needed, not {fraction}")
    return reviews.filter(uniform(seed, *REVIEW_KEY_COLUMNS) < fraction)


def resize_reviews(reviews: DataFrame, factor: float, seed: int = 0) -> DataFrame:
    """Sample the reviews if ``factor`` is below 1, otherwise replicate them."""
    return (
        sample_reviews(reviews, factor, seed)
        if factor < 1
        else replicate_reviews(reviews, factor)
    )


def pick_random_user(reviews: DataFrame, seed: int = 0) -> DataFrame:
    """Return the author of a uniformly sampled review with their ``review_count``; empty if there are no reviews.

    Uses weighted sampling: each user draws an exponential key whose rate is their review count, and
    the smallest key is selected. This counts every duplicate review without assigning row numbers.
    """
    users = reviews.groupBy("user_id").agg(F.count("*").alias("review_count"))
    sampling_key = -F.log1p(-uniform(seed, "user_id")) / F.col("review_count")
    return users.orderBy(sampling_key, "user_id").limit(1)


def sampled_product_means(
    reviews: DataFrame, fraction: float = 0.25, min_sample_size: int = 30, seed: int = 0
) -> DataFrame:
    """Estimate mean scores from a deterministic sample, for products with enough sampled reviews.

    Exact duplicates share one random draw, which stochastically rounds their expected sample count.
    Each row is therefore sampled with probability ``fraction``, regardless of row order,
    partitioning or the number of duplicates.
    """
    distinct_reviews = reviews.groupBy(*REVIEW_FIELDS).agg(F.count("*").alias("copies"))
    return (
        distinct_reviews.withColumn(
            "drawn", F.floor(F.col("copies") * fraction + uniform(seed, *REVIEW_FIELDS))
        )
        .filter("drawn > 0")
        .groupBy("product_id")
        .agg(
            F.expr("sum(drawn) AS sample_count"),
            F.expr("sum(drawn * score) / sum(drawn) AS sample_mean"),
        )
        .filter(f"sample_count >= {min_sample_size:d}")
    )
