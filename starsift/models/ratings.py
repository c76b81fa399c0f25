"""Predict a user's score for a product: mean + two biases + latent factors (Koren et al., 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import to_sql_double
from starsift.models.factors import Factors, factorize
from starsift.operators.graph.consensus import fit_biases
from starsift.operators.holdout import split_by_time
from starsift.operators.recommend.items import mean_ratings
from starsift.plans.scratch import materialize
from starsift.plans.skew import HotKeys

# Solving the biases to a tighter tolerance does not improve predictions.
BIAS_TOLERANCE = 1e-2

# Bounds on a bias penalty, in units of reviews. The upper bound applies when the data shows no bias.
BIAS_PENALTY_BOUNDS = (0.5, 1000.0)

_AFFINITY_EXPR = (
    "aggregate(zip_with(tastes, factors, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
)


def train_rating_model(
    training_df: DataFrame,
    model_dir: str,
    tune_from: int,
    rank: int = 4,
    factor_penalty: float = 0.1,
    iterations: int = 3,
    seed: int = 0,
) -> None:
    """Fit the biases, factorize the residuals, and save the model to ``model_dir``.

    The weight of the latent factors is tuned on a time-based split of ``training_df``. A model fitted on
    reviews before ``tune_from`` (epoch seconds) predicts the rest, and the weight in [0, 1] with the
    lowest validation error is used.
    """
    penalties = [
        _estimate_bias_penalty(training_df, key) for key in ("user_id", "product_id")
    ]

    def fit(reviews: DataFrame) -> Factors:
        biases = fit_biases(reviews, *penalties, BIAS_TOLERANCE)
        users = materialize(biases.users.selectExpr("user_id", "offset AS leniency"))
        products = biases.products.selectExpr(
            "product_id", f"{to_sql_double(biases.mean)} + offset AS quality"
        )
        with_user_bias = HotKeys.of(reviews, "user_id").join(
            biases.links, users, "user_id"
        )
        residuals = with_user_bias.selectExpr(
            "user_id", "product_id", "rest - leniency AS rating"
        )
        factors = factorize(residuals, rank, factor_penalty, iterations, seed=seed)
        return Factors(
            factors.users.join(users, "user_id"),
            factors.products.join(products, "product_id"),
        )

    fit_df, validation_df = split_by_time(training_df, tune_from)
    scored = _join_model_factors(materialize(mean_ratings(validation_df)), fit(fit_df))
    slope_expr = "try_divide(sum(affinity * (rating - quality - leniency)), sum(affinity * affinity))"
    [weight] = scored.selectExpr(f"least(greatest({slope_expr}, 0), 1)").first()
    users, products = fit(training_df)
    Factors(
        users.withColumn("factors", F.transform("factors", lambda x: x * weight)),
        products,
    ).save(model_dir)


def _estimate_bias_penalty(reviews: DataFrame, key: str) -> float:
    """Return the empirical Bayes penalty: within-group over between-group score variance, grouped by ``key``."""
    group_stats = reviews.groupBy(key).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(score) AS mean"),
        F.expr("var_pop(score) AS variance"),
    )
    within_variance = "try_divide(sum(n * variance), sum(n - 1))"
    ratio = f"try_divide({within_variance}, greatest(var_pop(mean) - {within_variance} * avg(1 / n), 0))"
    lower, upper = BIAS_PENALTY_BOUNDS
    return group_stats.selectExpr(
        f"round(greatest(least({ratio}, {upper}D), {lower}D), 3)"
    ).first()[0]


def _join_model_factors(pairs: DataFrame, model: Factors) -> DataFrame:
    hot_keys = HotKeys.of(pairs, "user_id", "product_id")
    with_users = hot_keys.join(
        pairs, model.users.withColumnRenamed("factors", "tastes"), "user_id"
    )
    return hot_keys.join(with_users, model.products, "product_id").withColumn(
        "affinity", F.expr(_AFFINITY_EXPR)
    )


def predict_scores(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``predicted_score`` from 1 to 5, dropping pairs whose user or product is not in the model."""
    return _join_model_factors(
        pairs, Factors.load(pairs.sparkSession, model_dir)
    ).selectExpr(
        *pairs.columns,
        "least(greatest(quality + leniency + affinity, 1), 5) AS predicted_score",
    )
