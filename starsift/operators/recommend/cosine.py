"""Cosine similarity from pre-aggregated ratings, so that repeat reviews never cause join fan-out.

Rating stats hold the count ``n``, sum ``total`` and sum of ``squares`` of one user's scores for one
product. Sums over all pairs of two users' scores are computed by multiplying these statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default number of neighbors and recommended products per requester.
NUM_NEIGHBORS = 1000
NUM_RECOMMENDATIONS = 20

RATING_STATS_COLUMNS = ["n", "total", "squares"]
REQUESTER_STATS_COLUMNS = [f"own_{name}" for name in RATING_STATS_COLUMNS]

# Maps each pair sum to the (requester, other user) columns that are multiplied for each co-rated product.
PAIR_TERMS = {
    "pairs": ("own_n", "n"),
    "dot": ("own_total", "total"),
    "own_norm": ("own_squares", "n"),
    "norm": ("own_n", "squares"),
}


def aggregate_rating_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate the count, sum and sum of squares of scores per user and product."""
    return reviews.groupBy("user_id", "product_id").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(score) AS total"),
        F.expr("sum(score * score) AS squares"),
    )


def user_mean_scores(rating_stats: DataFrame) -> DataFrame:
    """Compute each user's ``mean_score`` over all their reviews, and their ``product_count``."""
    return rating_stats.groupBy("user_id").agg(
        F.expr("sum(total) / sum(n) AS mean_score"), F.expr("count(*) AS product_count")
    )


def rename_to_requester_columns(rating_stats: DataFrame) -> DataFrame:
    """Rename the user id and rating stats columns for the requester side of a join."""
    return rating_stats.withColumnsRenamed(
        {
            "user_id": "requester_id",
            **dict(zip(RATING_STATS_COLUMNS, REQUESTER_STATS_COLUMNS, strict=True)),
        }
    )


def aggregate_pair_sums(co_ratings: DataFrame) -> DataFrame:
    """Sum the similarity terms per (requester, user) pair from rows with both users' stats for a product."""
    sum_exprs = [
        F.expr(f"sum({requester_column} * {user_column}) AS {name}")
        for name, (requester_column, user_column) in PAIR_TERMS.items()
    ]
    grouped_pairs = co_ratings.filter("user_id != requester_id").groupBy(
        "requester_id", "user_id"
    )
    return grouped_pairs.agg(F.expr("sum(n) AS common_reviews"), *sum_exprs)


def compute_user_similarity(pair_sums: DataFrame, min_common: int = 1) -> DataFrame:
    """Compute cosine ``similarity`` from pair sums, dropping pairs with too little overlap or a zero norm.

    Taking a single square root keeps proportional scores at exactly 1, so that they tie. Scores such as
    4.6 are inexact in floating point, so a single score pair is assigned 1 or -1 directly and all other
    similarities are clamped to [-1, 1].
    """
    valid_pairs = pair_sums.filter(
        f"common_reviews >= {min_common:d} AND own_norm * norm > 0"
    )
    cosine_sql = "if(pairs = 1, signum(dot), greatest(least(dot / sqrt(own_norm * norm), 1), -1))"
    return valid_pairs.selectExpr(
        f"* EXCEPT ({', '.join(PAIR_TERMS)})", f"{cosine_sql} AS similarity"
    )


def neighbor_sort_order() -> list[Column]:
    """Return the sort order for neighbor selection: descending similarity, then descending user id."""
    return [F.desc("similarity"), F.desc("user_id")]
