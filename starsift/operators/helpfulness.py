"""User helpfulness metrics, adjusted for the helpfulness of comparable reviews.

A review's peer group is all reviews, including itself, with the same product and score.
Its adjusted value is the author's mean helpfulness, raised halfway to the peer group mean when that
is higher. A user's helpfulness is the mean of these adjusted values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import round_for_comparison
from starsift.operators.trends import YEAR_COLUMNS, with_review_period
from starsift.plans.ordering import (
    ranking_order,
    top_n,
    top_k_per_group,
    with_row_number,
)
from starsift.plans.skew import HotKeys, skew_join

PEER_GROUP_KEYS = ["product_id", "score"]


def user_mean_helpfulness(
    reviews: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each user's mean helpfulness as ``user_mean``. Reviews without votes count as 0."""
    return reviews.groupBy(*group_columns, "user_id").agg(
        F.expr("avg(helpfulness) AS user_mean")
    )


def peer_mean_helpfulness(
    reviews: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean helpfulness per product and score as ``peer_mean``."""
    return reviews.groupBy(*group_columns, *PEER_GROUP_KEYS).agg(
        F.expr("avg(helpfulness) AS peer_mean")
    )


def with_adjusted_helpfulness(
    reviews: DataFrame,
    group_columns: Sequence[str] = (),
    peer_means: DataFrame | None = None,
) -> DataFrame:
    """Add ``user_mean``, ``peer_mean`` and the ``adjusted`` value to every review.

    Each group defined by ``group_columns`` is processed independently. Pass ``peer_means``
    when ``reviews`` contains the complete histories of only a subset of users.
    """
    user_keys = [*group_columns, "user_id"]
    peer_keys = [*group_columns, *PEER_GROUP_KEYS]
    if peer_means is None:
        peer_means = peer_mean_helpfulness(reviews, group_columns)
    hot_keys = HotKeys.of(reviews, user_keys, peer_keys)
    with_peer_means = hot_keys.join(reviews, peer_means, peer_keys)
    return hot_keys.join(
        with_peer_means, user_mean_helpfulness(reviews, group_columns), user_keys
    ).selectExpr(
        *reviews.columns,
        "user_mean",
        "peer_mean",
        "if(peer_mean > user_mean, (user_mean + peer_mean) / 2, user_mean) AS adjusted",
    )


def user_helpfulness(
    reviews: DataFrame,
    group_columns: Sequence[str] = (),
    peer_means: DataFrame | None = None,
) -> DataFrame:
    """Compute ``review_count``, ``user_mean`` and peer-adjusted ``user_helpfulness`` per user."""
    projected_reviews = reviews.select(
        *group_columns, "user_id", *PEER_GROUP_KEYS, "helpfulness"
    )
    return (
        with_adjusted_helpfulness(projected_reviews, group_columns, peer_means)
        .groupBy(*group_columns, "user_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("max(user_mean) AS user_mean"),
            # Average only the adjustment so floating-point error cannot put a user below their own mean.
            F.expr("max(user_mean) + avg(adjusted - user_mean) AS user_helpfulness"),
        )
    )


def filter_users_above_threshold(users: DataFrame, threshold: float = 0) -> DataFrame:
    """Keep users with helpfulness strictly above ``threshold``. The default excludes those at 0."""
    return users.filter(round_for_comparison("user_helpfulness") > threshold)


def select_top_users(
    users: DataFrame, threshold: float = 0, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` rows of :func:`user_helpfulness` above ``threshold``, in descending order."""
    eligible_users = filter_users_above_threshold(users, threshold).select(
        "user_id", "user_helpfulness"
    )
    return top_n(eligible_users, "user_helpfulness", "user_id", limit)


def top_helpful_users(
    reviews: DataFrame, threshold: float = 0, limit: int = 20
) -> DataFrame:
    """Return the ``limit`` most helpful users above ``threshold``, in descending order."""
    return select_top_users(user_helpfulness(reviews), threshold, limit)


def rank_helpful_users(reviews: DataFrame, threshold: float = 0) -> DataFrame:
    """Return every user above ``threshold`` with their overall rank in ``place``."""
    users = filter_users_above_threshold(user_helpfulness(reviews), threshold)
    return with_row_number(users, ranking_order("user_helpfulness", "user_id"))


def yearly_helpful_users(
    reviews: DataFrame, min_reviews: int = 5, limit: int = 20
) -> DataFrame:
    """Return each year's most helpful users with at least ``min_reviews``, using only that year's reviews."""
    users = filter_users_above_threshold(
        user_helpfulness(with_review_period(reviews), YEAR_COLUMNS)
    )
    active_users = users.filter(f"review_count >= {min_reviews:d}").drop("user_mean")
    return top_k_per_group(
        active_users, YEAR_COLUMNS, ranking_order("user_helpfulness", "user_id"), limit
    )


def most_helpful_reviews(
    reviews: DataFrame, min_favorable_score: float = 4.0
) -> DataFrame:
    """Return each product's most helpful ``favorable`` and most helpful ``critical`` review.

    Ties are broken by higher author helpfulness, later review time, lower user id, then higher score.
    """
    candidates = skew_join(
        reviews, user_mean_helpfulness(reviews), "user_id"
    ).selectExpr(
        "product_id",
        f"if(score >= {min_favorable_score:f}D, 'favorable', 'critical') AS stance",
        "user_id",
        "score",
        "review_time",
        "helpfulness",
        "user_mean",
    )
    sort_order = [
        F.desc("helpfulness"),
        round_for_comparison("user_mean").desc(),
        F.desc("review_time"),
        F.asc("user_id"),
        F.desc("score"),
    ]
    return top_k_per_group(candidates, ["product_id", "stance"], sort_order, 1).drop(
        "place"
    )
