"""Strict string parsing. Spark's built-in casts accept padding, type suffixes and literals such as NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters from U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(0x21)))

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains anything other than spaces and control characters."""
    return text.rlike(r"[^\x00-\x20]")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def to_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer. Returns null on invalid input or overflow."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 0).try_cast(data_type)


def to_decimal(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent as a double. Returns null on invalid input."""
    return F.regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")
