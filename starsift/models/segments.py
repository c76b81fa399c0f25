"""Cluster users into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import to_sql_double
from starsift.operators.profiles import user_activity
from starsift.plans.scratch import materialize_with_metrics

_FEATURE_EXPRS = {
    "activity": "ln(review_count)",
    "generosity": "mean_score",
    "helpfulness": "mean_helpfulness",
}


def user_segments(
    reviews: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's review count, mean score, mean helpfulness and zero-based k-means ``segment``.

    The three features are standardized so that none dominates because of its scale.
    """
    users, metrics = materialize_with_metrics(
        user_activity(reviews),
        users=F.count("*"),
        **{
            f"mean_{name}": F.expr(f"avg({expr})")
            for name, expr in _FEATURE_EXPRS.items()
        },
        **{
            f"spread_{name}": F.expr(f"stddev_pop({expr})")
            for name, expr in _FEATURE_EXPRS.items()
        },
    )
    if not metrics["users"]:
        return users.selectExpr("*", "0 AS segment")

    scaled_exprs = []
    for name, expr in _FEATURE_EXPRS.items():
        mean = to_sql_double(metrics[f"mean_{name}"])
        stddev = to_sql_double(metrics[f"spread_{name}"])
        scaled_exprs.append(f"nvl(try_divide({expr} - {mean}, {stddev}), 0)")
    features_df = users.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=1e-2,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
