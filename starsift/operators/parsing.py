"""From raw dump records to typed reviews, in built-in expressions only.

A record is made of ``prefix/key: value`` lines. The key is the second slash-separated piece before
the first colon, taken as it is. The value is the remaining colon-separated parts, each stripped of
blanks, run together. The last usable line of a key wins and all other lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.scores import helpfulness_percent, is_finite
from starsift.functions.text import has_content, trim_whitespace, to_decimal, to_integer
from starsift.plans.scratch import materialize
from starsift.schemas import REVIEW_FIELDS
from starsift.sources.dumps import RECORD_DELIMITER, reassemble_records

# The key under which a dump holds each review field.
DUMP_KEYS = {
    "user_id": "userId",
    "product_id": "productId",
    "score": "score",
    "review_time": "time",
    "helpfulness": "helpfulness",
}

# Why a record is rejected, in order of precedence.
MISSING_KEY, BAD_SCORE, BAD_TIME = REASONS = ("missing_key", "bad_score", "bad_time")

# The eight lines of a record in standard layout, with values that need no cleaning.
_STANDARD_RECORD_PATTERN = (
    r"\A\n?product/productId: ([^\x00-\x20:]*+)\n"
    r"review/userId: ([^\x00-\x20:]*+)\n"
    r"review/profileName:[^\n]*+\n"
    r"review/helpfulness: ([0-9]{1,9})/([0-9]{1,9})\n"
    r"review/score: ([0-9.]++)\n"
    r"review/time: ([0-9]++)\n"
    r"review/summary:[^\n]*+\n"
    r"review/text:[^\n]*+\z"
)

# A line with one of the keys, captured from the key on. Only a line feed ends a line.
_KEYED_LINE_PATTERN = (
    rf"(?dm)^[^\n:/]*+/((?:{'|'.join(DUMP_KEYS.values())})(?:[/:].*+)?)$"
)

# What such a line holds besides its value: the key, and the blanks around colons and at the end.
_VALUE_TRIM_PATTERN = (
    r"\A[^:]*+[:\x00-\x20]*+|(?<![\x00-\x20])[\x00-\x20]*+(?::[:\x00-\x20]*+|\z)"
)


def split_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block_text`` by one row per non-blank ``record``, with a ``record_no`` from 1."""
    records = F.filter(F.split("block_text", RECORD_DELIMITER), has_content)
    others = blocks.drop("block_text").columns
    numbered = blocks.select(*others, F.posexplode(records))
    return numbered.selectExpr(*others, "pos + 1 AS record_no", "col AS record")


def _with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``withColumns`` through a one-row generator, into which filters are not pushed.

    The optimizer would otherwise copy these costly expressions into every later condition.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns], F.inline(F.array(row))
    )


def parse_review_fields(records: DataFrame) -> DataFrame:
    """Add the five fields of each ``record``, null where their key has no usable line.

    ``helpfulness`` is a percent already, because that decides whether its line is usable. The
    others are still text. Nearly all records have the standard layout and are read by one match,
    which is twice as fast as going through their lines.
    """
    groups = F.split(
        F.regexp_replace(
            "record", rf"{_STANDARD_RECORD_PATTERN}|\A(?s:.*+)", "$1:$2:$3:$4:$5:$6"
        ),
        ":",
    )
    product, user, helpful, total, score, time = (
        F.expr(f"_groups[{index}]") for index in range(6)
    )
    percent = helpfulness_percent(helpful.try_cast("int"), total.try_cast("int"))
    standard = dict(
        zip(REVIEW_FIELDS, (user, product, score, time, percent), strict=True)
    )
    is_odd = time == ""

    matched = _with_columns_no_pushdown(records, {"_groups": groups})
    lines = F.regexp_extract_all(
        F.when(is_odd, F.col("record")), F.lit(_KEYED_LINE_PATTERN)
    )
    fields = {
        field: F.when(is_odd, _last_valid_value(field)).otherwise(standard[field])
        for field in REVIEW_FIELDS
    }
    return _with_columns_no_pushdown(matched.withColumn("_lines", lines), fields).drop(
        "_groups", "_lines"
    )


def _last_valid_value(field: str) -> Column:
    """The value of the last usable one of a field's ``_lines``."""

    def percent(votes: Column) -> Column:
        helpful, total = (
            to_integer(F.split_part(votes, F.lit("/"), F.lit(part))) for part in (1, 2)
        )
        return helpfulness_percent(helpful, total)

    lines = F.expr(f"filter(_lines, line -> startswith(line, '{DUMP_KEYS[field]}'))")
    values = F.transform(
        lines, lambda line: F.regexp_replace(line, _VALUE_TRIM_PATTERN, "")
    )
    if field == "helpfulness":
        values = F.array_compact(F.transform(values, percent))
    return F.try_element_at(values, F.lit(-1))


def validate_records(records: DataFrame) -> DataFrame:
    """Add the typed fields of each ``record``, its ``missing_keys`` and a ``reason`` to reject it.

    ``reason`` is null for a record that has all keys, a finite score and a 64-bit time.
    """
    absent = ", ".join(
        f"if({field} IS NULL, '{key}', NULL)" for field, key in DUMP_KEYS.items()
    )
    typed = {
        "missing_keys": F.expr(f"concat_ws(',', {absent})"),
        "score": to_decimal("score"),
        "review_time": to_integer("review_time", "bigint"),
    }
    reason = (
        F.when(F.expr("missing_keys != ''"), MISSING_KEY)
        .when(F.isnull("score") | ~is_finite("score"), BAD_SCORE)
        .when(F.isnull("review_time"), BAD_TIME)
    )
    return _with_columns_no_pushdown(parse_review_fields(records), typed).withColumn(
        "reason", reason
    )


def validate_fragments(pieces: DataFrame) -> DataFrame:
    """:func:`check_records` for rows with an ``edge``. Sound whole records lose their text, which leaves little."""
    still_needed = "reason IS NOT NULL OR edge IS NOT NULL"
    return validate_records(pieces).withColumn(
        "record", F.expr(f"if({still_needed}, record, NULL)")
    )


def merge_boundary_fragments(checked: DataFrame) -> DataFrame:
    """The checked whole records of a written result of :func:`check_pieces`."""
    whole = checked.filter("edge IS NULL").drop("edge")
    edges = checked.filter("edge IS NOT NULL")
    return (
        whole
        if edges.isEmpty()
        else whole.unionByName(materialize(validate_records(reassemble_records(edges))))
    )


def select_accepted_reviews(
    checked: DataFrame, *keep: str, strict: bool = False
) -> DataFrame:
    """The reviews among checked records, after the columns to ``keep``. Incomplete records are dropped.

    So are records with an unreadable score or time, unless ``strict`` makes them fail the job.
    """
    if strict:
        failure = r"raise_error(concat(reason, ' in dump record:\n', record))"
        checked = checked.withColumn(
            "reason", F.expr(f"if(reason != '{MISSING_KEY}', {failure}, reason)")
        )
    return checked.filter("reason IS NULL").select(*keep, *REVIEW_FIELDS)


def select_rejected_records(checked: DataFrame, *keep: str) -> DataFrame:
    """The other non-blank records, with what is needed to repair them."""
    rejected = checked.filter("reason IS NOT NULL").filter(has_content(F.col("record")))
    return rejected.select(
        *keep, "reason", "missing_keys", trim_whitespace("record").alias("record_text")
    )


def parse_reviews(records: DataFrame, *keep: str, strict: bool = False) -> DataFrame:
    """The :func:`accepted_reviews` in ``records``."""
    return select_accepted_reviews(validate_records(records), *keep, strict=strict)
