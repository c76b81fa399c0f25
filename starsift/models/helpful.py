"""Predict whether a review will be found helpful before it has received any votes."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import to_sql_double
from starsift.plans.scratch import materialize
from starsift.plans.skew import HotKeys

IS_HELPFUL_EXPR = "helpfulness >= 50"

# Pseudo-counts that shrink each user's and product's historical helpful rate toward the global rate.
SMOOTHING = {"user": 4, "product": 20}


def train_helpful_model(
    training_df: DataFrame, model_dir: str, reg_param: float = 1e-3
) -> None:
    """Fit a logistic regression on user and product history features, and save it and them to ``model_dir``."""
    labelled = training_df.selectExpr(
        "user_id", "product_id", "score", f"double({IS_HELPFUL_EXPR}) AS label"
    )
    base_rate = labelled.selectExpr("coalesce(avg(label), 0)").first()[0]
    residual_expr = f"(label - {to_sql_double(base_rate)})"
    for kind in SMOOTHING:
        history = labelled.groupBy(f"{kind}_id").agg(
            F.expr(f"count(*) AS {kind}_reviews"),
            F.expr(
                f"sum(label) - count(*) * {to_sql_double(base_rate)} AS {kind}_surprise"
            ),
        )
        history.write.parquet(f"{model_dir}/{kind}s")

    # Exclude each review from its own history to avoid target leakage: a new review is not in it either.
    leave_one_out = _join_history_features(labelled, model_dir).withColumns(
        {f"{kind}_reviews": F.expr(f"{kind}_reviews - 1") for kind in SMOOTHING}
        | {
            f"{kind}_surprise": F.expr(f"{kind}_surprise - {residual_expr}")
            for kind in SMOOTHING
        }
    )
    examples = leave_one_out.selectExpr(
        "label", f"array({', '.join(_feature_exprs())}) AS features"
    )
    # Add one all-zero example per class so the fit is still defined when a class is missing.
    dummy_rows = training_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", f"array_repeat(0D, {len(_feature_exprs())})"
    )
    examples = materialize(examples.union(dummy_rows)).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    model = LogisticRegression(regParam=reg_param, maxIter=20, tol=1e-5).fit(examples)
    model.save(f"{model_dir}/regression")


def predict_helpful(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Add the ``probability`` of being found helpful to rows with ``user_id, product_id, score``."""
    features = array_to_vector(F.expr(f"array({', '.join(_feature_exprs())})"))
    examples = _join_history_features(reviews, model_dir).withColumn(
        "features", features
    )
    scored = LogisticRegressionModel.load(f"{model_dir}/regression").transform(examples)
    return scored.select(
        *reviews.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _join_history_features(reviews: DataFrame, model_dir: str) -> DataFrame:
    hot_keys = HotKeys.of(reviews, *(f"{kind}_id" for kind in SMOOTHING))
    for kind in SMOOTHING:
        history = reviews.sparkSession.read.parquet(f"{model_dir}/{kind}s")
        reviews = hot_keys.join(reviews, history, f"{kind}_id", "left").fillna(
            0, history.columns[1:]
        )
    return reviews


def _feature_exprs() -> list[str]:
    score_one_hot = [
        f"double(rint(least(greatest(score, 1), 5)) = {value})" for value in range(1, 5)
    ]
    smoothed_rates = [
        f"{kind}_surprise / ({kind}_reviews + {weight})"
        for kind, weight in SMOOTHING.items()
    ]
    return [
        *score_one_hot,
        *smoothed_rates,
        *(f"log1p({kind}_reviews)" for kind in SMOOTHING),
    ]
