"""Forecast the mean rating of each product over the coming year."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import SECONDS_PER_DAY
from starsift.operators.ranking import global_mean_score
from starsift.plans.scratch import materialize

log = logging.getLogger(__name__)

SECONDS_PER_YEAR = 365 * SECONDS_PER_DAY

# Hyperparameter grid. The first value of each is the default when there is no validation data.
HALF_LIVES = (
    SECONDS_PER_YEAR,
    SECONDS_PER_YEAR // 2,
    2 * SECONDS_PER_YEAR,
    4 * SECONDS_PER_YEAR,
)
PRIOR_WEIGHTS = (2, 1, 4, 8, 16)


def forecast_ratings(training: DataFrame, as_of: int) -> DataFrame:
    """Return a ``forecast_score`` from 1 to 5 per product, using reviews before ``as_of`` (epoch seconds).

    The forecast is an exponentially weighted mean, shrunk toward the global mean. The half-life and
    prior weight are tuned by backtesting on the last year of the training data.
    """
    half_life, prior_weight = _tune_hyperparameters(training, as_of - SECONDS_PER_YEAR)
    log.info(
        "Forecasting with a half-life of %d days and prior weight %d",
        half_life // SECONDS_PER_DAY,
        prior_weight,
    )
    decayed_sums = _compute_decayed_sums(training, as_of, [half_life])
    return decayed_sums.selectExpr(
        "product_id", f"{_forecast_expr(half_life, prior_weight)} AS forecast_score"
    )


def with_actual_ratings(
    forecasts: DataFrame, reviews: DataFrame, as_of: int
) -> DataFrame:
    """Add each product's ``actual_count`` and ``actual_score`` for the 365 days starting at ``as_of``."""
    actuals = (
        reviews.filter(
            f"review_time >= {as_of:d} AND review_time < {as_of + SECONDS_PER_YEAR:d}"
        )
        .groupBy("product_id")
        .agg(F.expr("count(*) AS actual_count"), F.expr("avg(score) AS actual_score"))
    )
    return forecasts.join(actuals, "product_id", "left").fillna(0, ["actual_count"])


def _tune_hyperparameters(training: DataFrame, as_of: int) -> tuple[int, int]:
    """Return the half-life and prior weight with the lowest squared error, using a single-pass grid search."""
    param_grid = [
        (half_life, weight) for half_life in HALF_LIVES for weight in PRIOR_WEIGHTS
    ]
    validation = with_actual_ratings(
        _compute_decayed_sums(training, as_of, HALF_LIVES), training, as_of
    )
    residuals = (f"{_forecast_expr(*params)} - actual_score" for params in param_grid)
    errors = validation.selectExpr(
        [f"nvl(sum(actual_count * power({residual}, 2)), 0)" for residual in residuals]
    ).first()
    return param_grid[errors.index(min(errors))]


def _compute_decayed_sums(
    reviews: DataFrame, as_of: int, half_lives: Sequence[int]
) -> DataFrame:
    agg_exprs = ["count(*) AS review_count", "sum(score) AS score_sum"]
    for half_life in half_lives:
        weight = f"power(0.5D, ({as_of:d}D - review_time) / {half_life})"
        agg_exprs += [
            f"sum({weight}) AS weight_{half_life}",
            f"sum({weight} * score) AS sum_{half_life}",
        ]
    past_reviews = reviews.filter(f"review_time < {as_of:d}")
    totals = materialize(
        past_reviews.groupBy("product_id").agg(*map(F.expr, agg_exprs))
    )
    return totals.withColumn("prior", global_mean_score(totals).scalar())


def _forecast_expr(half_life: int, prior_weight: int) -> str:
    shrunk_mean = f"(sum_{half_life} + {prior_weight} * prior) / (weight_{half_life} + {prior_weight})"
    return f"least(greatest({shrunk_mean}, 1), 5)"
