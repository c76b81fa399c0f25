"""Joint estimation of product quality and user bias or reputation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import to_sql_double
from starsift.operators.graph.links import as_nodes, laid_out
from starsift.operators.graph.solver import TOLERANCE, solve_linear_system
from starsift.operators.recommend.cosine import aggregate_rating_stats
from starsift.plans.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    release_materialized,
)
from starsift.plans.skew import HotKeys, lookup_join


class Biases(NamedTuple):
    """The global mean score, with a ``review_count`` and a bias (``offset``) per user and per product.

    ``links`` holds each user-product pair's residual (``rest``): its mean score minus the global mean
    and the product bias.
    """

    mean: float
    users: DataFrame
    products: DataFrame
    links: DataFrame


def fit_biases(
    reviews: DataFrame,
    user_penalty: float = 10,
    product_penalty: float = 150,
    tolerance: float = TOLERANCE,
) -> Biases:
    """Fit score = global mean + user bias + product bias by ridge regression.

    Each user's optimal bias has a closed form given the product biases. Substituting it leaves a
    linear system over the products only.
    """
    hot_keys = HotKeys.of(reviews, "user_id")
    pair_stats = aggregate_rating_stats(hot_keys.gathered(reviews, "user_id")).drop(
        "squares"
    )
    pair_stats, metrics = materialize_with_metrics(
        hot_keys.with_sums(pair_stats, "user_id", review_count="n", user_total="total"),
        mean=F.expr("coalesce(sum(total) / sum(n), 0)"),
    )
    mean = metrics["mean"]
    pair_stats = pair_stats.selectExpr(
        "* EXCEPT (total)", f"total - n * {to_sql_double(mean)} AS excess"
    )

    offset_expr = f"(user_total - review_count * {to_sql_double(mean)}) / (review_count + {user_penalty}D) AS offset"
    weight_expr = f"n / sqrt(review_count + {user_penalty}D) AS weight"
    solution = solve_linear_system(
        pair_stats.selectExpr(
            "user_id", "product_id", "n", "excess", offset_expr, weight_expr
        ),
        diagonal=f"sum(n) + {product_penalty}D",
        target="sum(excess - n * offset)",
        tolerance=tolerance,
    )
    with_bias = lookup_join(
        pair_stats,
        materialize_with_size(solution.select("product_id", "solution")),
        "product_id",
    )
    users = with_bias.groupBy("user_id").agg(
        F.expr("sum(n) AS review_count"),
        F.expr(f"sum(excess - n * solution) / (sum(n) + {user_penalty}D) AS offset"),
    )
    review_count_expr = f"bigint(rint(diagonal - {product_penalty}D)) AS review_count"
    products = solution.selectExpr(
        "product_id", review_count_expr, "solution AS offset"
    )
    return Biases(
        mean,
        users,
        products,
        with_bias.selectExpr("user_id", "product_id", "excess / n - solution AS rest"),
    )


def rating_biases(
    reviews: DataFrame, user_penalty: float = 10, product_penalty: float = 150
) -> DataFrame:
    """Return each user's and product's ``adjusted_mean``, controlling for the biases of its neighbours."""
    mean, users, products, _ = fit_biases(reviews, user_penalty, product_penalty)
    return as_nodes(
        users,
        products,
        "review_count",
        f"{to_sql_double(mean)} + offset AS adjusted_mean",
    )


def compute_reputation(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively compute each user's trust and each product's quality, returned as ``node_value``.

    Quality is the trust-weighted mean score. Trust starts at 1 and is updated to ``1 / (1 + D)``, where
    ``D`` is the mean squared error between the user's scores and the product qualities.
    """
    ratings = materialize_with_size(
        reviews.groupBy("user_id", "product_id", "score").agg(F.expr("count(*) AS n"))
    )

    def compute_quality(ratings_with_trust: DataFrame) -> DataFrame:
        quality = F.expr("sum(n * trust * score) / sum(n * trust) AS quality")
        return ratings_with_trust.groupBy("product_id").agg(quality)

    def compute_trust(ratings_with_quality: DataFrame) -> DataFrame:
        trust = F.expr(
            "1 / (1 + sum(n * (score - quality) * (score - quality)) / sum(n)) AS trust"
        )
        return ratings_with_quality.groupBy("user_id").agg(trust)

    unweighted_means = materialize_with_size(
        compute_quality(ratings.rows.selectExpr("*", "1 AS trust"))
    )
    products = unweighted_means.rows
    with laid_out(ratings, unweighted_means) as layout:
        for _ in range(iterations - 1):
            previous = products
            products = materialize(
                compute_quality(
                    layout.with_users(compute_trust(layout.with_products(previous)))
                )
            )
            release_materialized(previous)
        users = materialize(compute_trust(layout.with_products(products)))
    value_col = "node_value"
    return as_nodes(
        users.toDF("user_id", value_col),
        products.toDF("product_id", value_col),
        value_col,
    )
