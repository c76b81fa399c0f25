"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

SYLLABLES = [
    "an",
    "ble",
    "co",
    "de",
    "er",
    "ga",
    "ing",
    "la",
    "ment",
    "ño",
    "or",
    "pé",
    "re",
    "st",
    "th",
    "us",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "kept",
    "score",
    "spans",
    "size",
    "found",
    "set_id",
    "data",
    "task",
    "trusted",
    "grade",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "one",
    "\x00",
    "a b\u0085c d",
    "🍪 İß ǅ é é",
    "x" * 5000,
]

# Text fragments that tokenizers merge or split in unusual ways.
FRAGMENTS = [
    *(
        "the",
        " the",
        "ing",
        "'ll",
        "'",
        " ",
        "   ",
        " " * 40,
        "\n",
        "\n\n ",
        "2024",
        "7" * 30,
        "a" * 70,
        "=" * 33,
    ),
    *(
        "<|endoftext|>",
        "<s>",
        "▁",
        "🍪",
        "漢字かな",
        "é",
        "́" * 9,
        "İ",
        "ﬁ",
        "\x00",
        ". ",
        "한가",
    ),
]


def prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random pseudo-words with occasional sentence breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [". ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Build rows from ``texts`` and the edge cases, plus a duplicate row, rows with null IDs and a reused ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (None, rows[0][1]),
        (None, None),
        (1, prose("second text of an id", 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return make_df(spark, rows, "doc_id BIGINT, text STRING").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
