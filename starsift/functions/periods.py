"""Date and epoch-second conversions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
SECONDS_PER_DAY = 86_400
MIN_YEAR = 1
MAX_YEAR = 9999


def year_start_epoch(year: int) -> int:
    """Return the start of a UTC year in epoch seconds, clamped to the bounds of the supported date range."""
    if year > MAX_YEAR:
        return year_start_epoch(MAX_YEAR) + 365 * SECONDS_PER_DAY
    return (date(max(year, MIN_YEAR), 1, 1) - date(1970, 1, 1)).days * SECONDS_PER_DAY


def is_in_date_range(epoch_col: str, slack: int = 0) -> Column:
    """Check whether epoch seconds fall within UTC years 1-9999, with a tolerance of ``slack`` seconds."""
    lower_bound = year_start_epoch(MIN_YEAR) - slack
    upper_bound = year_start_epoch(MAX_YEAR + 1) + slack
    return F.expr(f"{epoch_col} >= {lower_bound} AND {epoch_col} < {upper_bound}")


def floor_div(column: str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.expr(f"{column} div {divisor} - int({column} % {divisor} < 0)")


def to_local_date(epoch_col: str, time_zone: str = UTC) -> Column:
    """Convert epoch seconds to a date in ``time_zone``, or null if over a day outside the supported range."""
    local_seconds = F.col(epoch_col)
    if time_zone != UTC:
        local_seconds = F.unix_seconds(
            F.from_utc_timestamp(F.timestamp_seconds(epoch_col), time_zone)
        )
    return F.when(
        is_in_date_range(epoch_col, slack=SECONDS_PER_DAY),
        F.date_from_unix_date(F.floor(local_seconds / SECONDS_PER_DAY).cast("int")),
    )


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to whole epoch seconds."""
    return F.expr(
        f"unix_date(date({timestamp_col})) * {SECONDS_PER_DAY}L"
        f" + hour({timestamp_col}) * 3600 + minute({timestamp_col}) * 60 + second({timestamp_col})"
    )
