"""Conjugate gradient solver for linear systems on the user-product graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import to_sql_double
from starsift.operators.graph.links import laid_out
from starsift.plans.scratch import (
    materialize_with_metrics,
    materialize_with_size,
    release_materialized,
)

# Convergence threshold on the residual norm, relative to its initial value.
TOLERANCE = 1e-10


def solve_linear_system(
    edges: DataFrame,
    diagonal: str,
    target: str,
    tolerance: float = TOLERANCE,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``diagonal * x - W'W x = target``, returning each product's ``diagonal`` and ``solution`` x.

    ``edges`` holds the user-by-product matrix W as ``weight``. ``diagonal`` and ``target`` are SQL
    aggregates over a product's edges. The system must be positive definite.

    Uses the conjugate gradient method preconditioned by ``diagonal``, which needs far fewer passes
    than fixed-point iteration. In the Chronopoulos and Gear (1989) variant, both inner products are
    computed while the iteration's state is materialized, so each iteration is a single Spark action.
    """
    edges = materialize_with_size(edges)
    agg_exprs = F.expr(f"{diagonal} AS diagonal"), F.expr(f"{target} AS target")
    products = materialize_with_size(edges.rows.groupBy("product_id").agg(*agg_exprs))
    base_cols = products.rows.columns
    state = products.rows.selectExpr(
        "*",
        "0D AS solution",
        "target AS residual",
        "0D AS direction",
        "0D AS direction_effect",
    )
    with laid_out(
        edges.view(edges.rows.select("user_id", "product_id", "weight")), products
    ) as layout:
        initial_error = prev_error = alpha = None
        last_materialized = products.rows
        for _ in range(max_steps):
            state = state.selectExpr("*", "residual / diagonal AS guess")
            by_user = layout.with_products(state.select("product_id", "guess")).groupBy(
                "user_id"
            )
            matvec = layout.with_users(
                by_user.agg(F.expr("sum(weight * guess) AS flow"))
            )
            matvec = matvec.groupBy("product_id").agg(
                F.expr("sum(weight * flow) AS flow")
            )
            state, metrics = materialize_with_metrics(
                state.join(matvec, "product_id").selectExpr(
                    "*", "diagonal * guess - flow AS effect"
                ),
                error=F.expr("coalesce(sum(residual * guess), 0)"),
                curvature=F.expr("sum(effect * guess)"),
            )
            release_materialized(last_materialized)
            last_materialized, error = state, metrics["error"]
            initial_error = error if initial_error is None else initial_error
            if not error > initial_error * tolerance**2:
                return state.select(*base_cols, "solution")

            beta = error / prev_error if alpha else 0.0
            alpha = error / (
                metrics["curvature"] - (beta * error / alpha if alpha else 0.0)
            )
            prev_error = error
            direction_expr = f"(guess + {to_sql_double(beta)} * direction)"
            direction_matvec_expr = (
                f"(effect + {to_sql_double(beta)} * direction_effect)"
            )
            state = state.selectExpr(
                *base_cols,
                f"solution + {to_sql_double(alpha)} * {direction_expr} AS solution",
                f"residual - {to_sql_double(alpha)} * {direction_matvec_expr} AS residual",
                f"{direction_expr} AS direction",
                f"{direction_matvec_expr} AS direction_effect",
            )
    raise ArithmeticError(f"no equilibrium within {max_steps} steps")
