"""Row-level validation for a typed but uncleaned review table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import is_in_date_range
from starsift.functions.scores import is_finite
from starsift.schemas import REVIEW_FIELDS

_ALL_FIELDS_NOT_NULL = " AND ".join(f"{field} IS NOT NULL" for field in REVIEW_FIELDS)


def usable_reviews(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with a null review field or non-finite score, and select the review columns and ``extra_cols``."""
    return (
        df.filter(_ALL_FIELDS_NOT_NULL)
        .filter(is_finite("score"))
        .select(*REVIEW_FIELDS, *extra_cols)
    )


def rejection_reason() -> Column:
    """Return the reason a row cannot be stored under a UTC calendar year, or null if it is valid."""
    return (
        F.when(~F.expr(_ALL_FIELDS_NOT_NULL), "null_field")
        .when(~is_finite("score"), "bad_score")
        .when(~is_in_date_range("review_time"), "bad_time")
    )
