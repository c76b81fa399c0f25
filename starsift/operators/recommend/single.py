"""Recommendations for one or a few users, computed by scanning the reviews without a prebuilt index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.errors import UnknownId
from starsift.operators.recommend.cosine import (
    NUM_RECOMMENDATIONS,
    NUM_NEIGHBORS,
    rename_to_requester_columns,
    neighbor_sort_order,
    aggregate_pair_sums,
    aggregate_rating_stats,
    user_mean_scores,
    compute_user_similarity,
)
from starsift.plans.ordering import top_n, top_k_per_group
from starsift.plans.scratch import SizedTable, materialize_with_size
from starsift.plans.skew import lookup_join


def get_user_history(reviews: DataFrame, *user_ids: str) -> SizedTable:
    """Materialize the requesters' rating stats, with one row per requester and reviewed product."""
    return materialize_with_size(
        rename_to_requester_columns(
            aggregate_rating_stats(
                reviews.filter(F.col("user_id").isin(list(user_ids)))
            )
        )
    )


def find_co_reviews(reviews: DataFrame, history: SizedTable) -> DataFrame:
    """Join other users' reviews to each requester's rating stats for the same product."""
    ratings = reviews.select("user_id", "product_id", "score")
    return lookup_join(ratings, history, "product_id").filter("user_id != requester_id")


def similar_users(
    reviews: DataFrame, history: SizedTable, min_common: int = 1
) -> DataFrame:
    """Compute ``common_reviews`` and ``similarity`` for users who share products with a requester."""
    rating_stats_exprs = ["1 AS n", "score AS total", "score * score AS squares"]
    return compute_user_similarity(
        aggregate_pair_sums(
            find_co_reviews(reviews, history).selectExpr("*", *rating_stats_exprs)
        ),
        min_common,
    )


def find_neighbors(
    reviews: DataFrame, history: SizedTable, k: int = NUM_NEIGHBORS, min_common: int = 1
) -> SizedTable:
    """Return ``requester_id, user_id, similarity, total_similarity`` for each requester's ``k`` nearest neighbors."""
    nearest_neighbors = top_k_per_group(
        similar_users(reviews, history, min_common),
        "requester_id",
        neighbor_sort_order(),
        k,
    )
    total_similarity_sql = (
        "sum(similarity) OVER (PARTITION BY requester_id) AS total_similarity"
    )
    return materialize_with_size(
        nearest_neighbors.selectExpr(
            "requester_id", "user_id", "similarity", total_similarity_sql
        )
    )


def neighbor_reviews(reviews: DataFrame, neighbors: SizedTable) -> DataFrame:
    """Return all reviews written by the given neighbors."""
    return lookup_join(reviews, neighbors, "user_id", "semi")


def weighted_deviations(reviews: DataFrame, neighbors: SizedTable) -> DataFrame:
    """Compute the ``contribution`` per neighbor and product: similarity times deviation from their mean."""
    rating_stats = aggregate_rating_stats(neighbor_reviews(reviews, neighbors))
    neighbors_with_means = neighbors.view(
        neighbors.rows.join(user_mean_scores(rating_stats), "user_id")
    )
    contribution_sql = "similarity * (total - n * mean_score) AS contribution"
    return lookup_join(rating_stats, neighbors_with_means, "user_id").selectExpr(
        "requester_id", "total_similarity", "user_id", "product_id", contribution_sql
    )


def filter_unseen_candidates(candidates: DataFrame, history: SizedTable) -> DataFrame:
    """Keep only candidate products that the requester has not reviewed."""
    return lookup_join(candidates, history, ["requester_id", "product_id"], "anti")


def predict_ratings(
    reviews: DataFrame,
    history: SizedTable,
    neighbors: int = NUM_NEIGHBORS,
    min_common: int = 1,
) -> DataFrame:
    """Return ``requester_id, product_id, prediction`` for products reviewed by a neighbor but not the requester."""
    nearest_neighbors = find_neighbors(reviews, history, neighbors, min_common)
    requester_means = history.rows.groupBy("requester_id").agg(
        F.expr("sum(own_total) / sum(own_n) AS own_mean")
    )
    rating_offsets = (
        filter_unseen_candidates(
            weighted_deviations(reviews, nearest_neighbors), history
        )
        .groupBy("requester_id", "product_id")
        .agg(F.expr("try_divide(sum(contribution), max(total_similarity)) AS pull"))
        .filter("pull IS NOT NULL")
    )
    return lookup_join(
        rating_offsets, history.view(requester_means), "requester_id"
    ).selectExpr("requester_id", "product_id", "own_mean + pull AS prediction")


def top_predictions(
    predictions: DataFrame, user: str, limit: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return ``product_id, prediction`` for the top ``limit`` predictions for ``user``, in descending order."""
    user_predictions = predictions.filter(F.col("requester_id") == user).drop(
        "requester_id"
    )
    return top_n(user_predictions, "prediction", "product_id", limit)


def recommend_products(
    reviews: DataFrame,
    user: str,
    neighbors: int = NUM_NEIGHBORS,
    min_common: int = 1,
    limit: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the unseen products with the highest predicted rating for ``user``, in descending order.

    Raises:
        UnknownId: if the user has no reviews.
    """
    history = get_user_history(reviews, user)
    if not history.size:
        raise UnknownId("user_id", [user])
    return top_predictions(
        predict_ratings(reviews, history, neighbors, min_common), user, limit
    )
