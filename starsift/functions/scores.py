"""Numeric expressions for ratings and helpfulness votes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of the Bayesian prior: the number of pseudo-reviews at the mean score added to each product.
PRIOR_WEIGHT = 150

# Decimal places used when sorting or comparing computed values.
COMPARISON_DECIMALS = 9


def to_sql_double(value: float) -> str:
    """Format ``value`` as a SQL double expression without precision loss. Supports infinity and NaN."""
    return f"double('{float(value)!r}')"


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(f"abs({column}) < double('Infinity')")


def round_for_comparison(sql_expr: str) -> Column:
    """Round ``sql_expr`` to nine decimal places for sorting and threshold checks.

    Floating-point sums depend on summation order, so mathematically equal values can differ in
    their last bits. Rounding removes that noise so the explicit tie-breaker applies. ``rint`` is used
    because Spark's decimal rounding allocates a ``BigDecimal`` per row.
    """
    scale = f"1e{COMPARISON_DECIMALS}"
    return F.expr(
        f"if(abs({sql_expr}) < 1e15, rint(({sql_expr}) * {scale}) / {scale} + 0D, {sql_expr})"
    )


def bayesian_mean(
    sum_col: str,
    weight_col: str,
    prior_mean: Column,
    prior_weight: Column | float = PRIOR_WEIGHT,
) -> Column:
    """Return the mean ``sum_col / weight_col`` shrunk toward ``prior_mean``. Lower weights shrink more."""
    return (F.col(sum_col) + prior_mean * prior_weight) / (
        F.col(weight_col) + prior_weight
    )


def helpfulness_percent(helpful_votes: Column, total_votes: Column) -> Column:
    """Return the integer percentage of helpful votes, truncated toward zero and capped at 100.

    Returns 0 when ``total_votes`` is 0, regardless of ``helpful_votes``. Returns null when a required
    count is null or the result overflows a 32-bit integer.
    """
    percent = F.call_function("div", helpful_votes.cast("bigint") * 100, total_votes)
    return (
        F.when(total_votes == 0, 0)
        .when(percent > 100, 100)
        .otherwise(percent.try_cast("int"))
    )
