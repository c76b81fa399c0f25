"""Product rankings by Bayesian mean: ``(sum of scores + m * C) / (review count + m)``.

``C`` is the mean over all reviews and ``m`` is the prior weight. ``m`` is not a minimum review count:
every reviewed product is ranked, but scores based on few reviews shrink toward ``C``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import SECONDS_PER_DAY
from starsift.functions.scores import PRIOR_WEIGHT, bayesian_mean
from starsift.operators.helpfulness import user_helpfulness
from starsift.plans.ordering import (
    ranking_order,
    top_n,
    top_k_per_group,
    with_row_number,
)
from starsift.plans.scratch import materialize
from starsift.plans.skew import skew_join


def product_totals(reviews: DataFrame, *period_columns: str) -> DataFrame:
    """Aggregate ``review_count`` and ``score_sum`` per product, the sufficient statistics for ranking."""
    return reviews.groupBy("product_id", *period_columns).agg(
        F.expr("count(*) AS review_count"), F.expr("sum(score) AS score_sum")
    )


def with_mean_score(totals: DataFrame) -> DataFrame:
    """Replace ``score_sum`` in product totals with the arithmetic mean, ``avg_score``."""
    mean = F.expr("score_sum / review_count")
    return totals.withColumn("score_sum", mean).withColumnRenamed(
        "score_sum", "avg_score"
    )


def global_mean_score(totals: DataFrame) -> DataFrame:
    """Return one row with the ``global_mean`` score, averaged over reviews rather than products."""
    return totals.selectExpr("sum(score_sum) / sum(review_count) AS global_mean")


def with_bayesian_score(
    totals: DataFrame, prior_weight: Column | float = PRIOR_WEIGHT
) -> DataFrame:
    """Add the Bayesian ``score`` to product totals."""
    prior_mean = global_mean_score(totals).scalar()
    return totals.withColumn(
        "score", bayesian_mean("score_sum", "review_count", prior_mean, prior_weight)
    )


def with_product_rank(scores: DataFrame, rank_column: str = "place") -> DataFrame:
    """Add a 1-based rank over all products by descending ``score``."""
    return with_row_number(scores, ranking_order("score", "product_id"), rank_column)


def rank_products(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT, limit: int = 20
) -> DataFrame:
    """Return ``product_id`` and ``score`` for the top ``limit`` products, in descending score order."""
    # Materialize the totals: they are read twice, and recomputing them may re-parse the reviews.
    scores = with_bayesian_score(materialize(product_totals(reviews)), prior_weight)
    return top_n(scores.select("product_id", "score"), "score", "product_id", limit)


def bayesian_scores(
    reviews: DataFrame, prior_weight: float = PRIOR_WEIGHT
) -> DataFrame:
    """Compute the review count, arithmetic mean, Bayesian score and overall rank of every product."""
    scores = with_bayesian_score(product_totals(reviews), prior_weight)
    return with_product_rank(with_mean_score(scores))


def score_changes(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Compare each product's review count and score across two snapshots.

    A product missing from a snapshot has a count of 0 and a null score for that snapshot.
    """

    def score_snapshot(totals: DataFrame, prefix: str) -> DataFrame:
        return with_bayesian_score(totals).selectExpr(
            "product_id", f"review_count AS {prefix}_count", f"score AS {prefix}_score"
        )

    joined = score_snapshot(old_totals, "old").join(
        score_snapshot(new_totals, "new"), "product_id", "full"
    )
    count_columns = ["old_count", "new_count"]
    return joined.fillna(0, count_columns).select(
        "product_id", *count_columns, "old_score", "new_score"
    )


def prior_weight_sensitivity(
    reviews: DataFrame,
    prior_weights: Sequence[int] = (2, 10, 50, 150, 1000),
    limit: int = 20,
) -> DataFrame:
    """Return the top products for each prior weight, along with their rank under the default weight."""
    totals = with_product_rank(
        with_bayesian_score(product_totals(reviews)), "default_place"
    )
    prior_mean = global_mean_score(totals).scalar()
    scores_by_weight = totals.withColumn(
        "prior_weight", F.explode(F.lit(list(prior_weights)))
    ).withColumn(
        "score",
        bayesian_mean("score_sum", "review_count", prior_mean, F.col("prior_weight")),
    )
    return top_k_per_group(
        scores_by_weight, "prior_weight", ranking_order("score", "product_id"), limit
    ).select(
        "prior_weight", "product_id", "review_count", "score", "place", "default_place"
    )


def weighted_ranking(weighted_reviews: DataFrame) -> DataFrame:
    """Rank all products using each review's ``weight``. The prior mean remains unweighted."""
    totals = weighted_reviews.groupBy("product_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr("sum(score) AS score_sum"),
        F.expr("sum(weight) AS total_weight"),
        F.expr("sum(weight * score) AS weighted_sum"),
    )
    totals = materialize(totals)
    score = bayesian_mean(
        "weighted_sum", "total_weight", global_mean_score(totals).scalar()
    )
    return with_product_rank(
        totals.select(
            "product_id", "review_count", "total_weight", score.alias("score")
        )
    )


def helpfulness_weighted_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all products with each review weighted by its author's peer-adjusted helpfulness."""
    user_weights = user_helpfulness(reviews).selectExpr(
        "user_id", "greatest(user_helpfulness / 100, 0) AS weight"
    )
    weighted_reviews = skew_join(
        reviews.select("user_id", "product_id", "score"), user_weights, "user_id"
    )
    return weighted_ranking(weighted_reviews).drop("review_count")


def recency_weighted_ranking(
    reviews: DataFrame, as_of: int, half_life: int = 365 * SECONDS_PER_DAY
) -> DataFrame:
    """Rank all products at ``as_of`` (epoch seconds), halving review weights every ``half_life`` seconds."""
    weight_sql = f"power(0.5D, ({as_of:d}D - review_time) / {half_life:d}) AS weight"
    weighted_reviews = reviews.filter(f"review_time < {as_of:d}").selectExpr(
        "product_id", "score", weight_sql
    )
    return weighted_ranking(weighted_reviews).drop("total_weight")


def latest_review_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all products using only each user's latest review per product, alongside the baseline rank."""
    latest_ratings = reviews.groupBy("product_id", "user_id").agg(
        F.expr("max(struct(review_time, score)).score AS vote"),
        F.expr("count(*) AS review_count"),
        F.expr("sum(score) AS score_sum"),
    )
    totals = latest_ratings.groupBy("product_id").agg(
        F.expr("count(*) AS vote_count"),
        F.expr("sum(vote) AS vote_sum"),
        F.expr("sum(review_count) AS review_count"),
        F.expr("sum(score_sum) AS score_sum"),
    )
    baseline = with_product_rank(
        with_bayesian_score(materialize(totals)), "usual_place"
    )
    prior_mean = baseline.selectExpr("sum(vote_sum) / sum(vote_count)").scalar()
    rescored = baseline.withColumn(
        "score", bayesian_mean("vote_sum", "vote_count", prior_mean)
    )
    return with_product_rank(rescored).selectExpr(
        "product_id",
        "vote_count",
        "review_count - vote_count AS dropped_count",
        "score",
        "place",
        "usual_place",
    )
