"""Parse analysis commands and validate their syntax and the ids they reference.

The commands are::

    rank
    recommend [USER]
    evolutionY FROM TO PRODUCT...      (a bound that is not all digits is open-ended)
    evolutionM YEAR PRODUCT...
    helpfulness [THRESHOLD [LIMIT]]

Tokens are case-sensitive and separated by ASCII whitespace. Extra tokens are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.periods import MAX_YEAR
from starsift.functions.text import to_integer

# Valid command names, given as the first token of a line.
COMMANDS = ("rank", "recommend", "evolutionY", "evolutionM", "helpfulness")

_SYNTAX_STATUS_EXPR = f"""CASE
    WHEN command IS NULL THEN 'blank'
    WHEN command NOT IN {COMMANDS} THEN 'unknown_command'
    WHEN array_size(product_ids) = 0 THEN 'missing_argument'
    WHEN command = 'evolutionM' AND year_from IS NULL THEN 'bad_number'
    WHEN command = 'helpfulness' AND (threshold IS NULL OR nvl(row_limit, -1) < 0) THEN 'bad_number'
    ELSE 'ok'
END"""


def parse_commands(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into a ``command``, its typed arguments and a syntax ``status``."""

    def get_token(index: int, default: str = "NULL") -> Column:
        return F.expr(f"coalesce(get(_words, {index}), {default})")

    def parse_year(index: int) -> Column:
        overflow_year = F.lit(MAX_YEAR + 1)
        return F.when(
            get_token(index).rlike(r"\A[0-9]+\z"),
            F.coalesce(to_integer(get_token(index)), overflow_year),
        )

    product_ids_expr = """CASE get(_words, 0)
        WHEN 'evolutionY' THEN slice(_words, 4, array_size(_words))
        WHEN 'evolutionM' THEN slice(_words, 3, array_size(_words))
    END"""
    parsed_cols = {
        "command": get_token(0),
        "user_id": F.when(get_token(0) == "recommend", get_token(1)),
        "product_ids": F.expr(product_ids_expr),
        "year_from": parse_year(1),
        "year_to": parse_year(2),
        "threshold": to_integer(get_token(1, default="'0'")),
        "row_limit": to_integer(get_token(2, default="'20'")),
    }
    return (
        lines.selectExpr("*", r"regexp_extract_all(line_text, r'\S+', 0) AS _words")
        .withColumns(parsed_cols)
        .selectExpr("* EXCEPT (_words)", f"{_SYNTAX_STATUS_EXPR} AS status")
    )


def validate_commands(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Run :func:`parse_commands` and add the first ``unknown_id`` of each syntactically valid line.

    All referenced ids are checked in a single pass over the reviews. ``line_id`` must be unique.
    """
    commands = parse_commands(lines)
    referenced_ids = commands.filter("status = 'ok'").selectExpr(
        "line_id",
        "command = 'recommend' AS is_user",
        "posexplode(coalesce(product_ids, array_compact(array(user_id)))) AS (position, id)",
    )
    join_keys = ["is_user", "id"]
    known_ids = reviews.selectExpr(
        "stack(2, true, user_id, false, product_id) AS (is_user, id)"
    )
    matched_ids = known_ids.distinct().join(referenced_ids, join_keys, "semi")
    first_unknown_id = F.expr("min_by(id, position) AS unknown_id")
    unknown_ids = (
        referenced_ids.join(matched_ids, join_keys, "anti")
        .groupBy("line_id")
        .agg(first_unknown_id)
    )
    status = F.expr("if(unknown_id IS NULL, status, 'unknown_id')")
    return commands.join(unknown_ids, "line_id", "left").withColumn("status", status)
