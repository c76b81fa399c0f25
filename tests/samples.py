"""Small test datasets. All users, products and texts are synthetic, and some are deliberately malformed."""

import gzip
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import INPUT_TABLE_SCHEMAS, REVIEW_SCHEMA

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

EPOCH = datetime(1970, 1, 1)


class Review(NamedTuple):
    user: str
    product: str
    score: float
    time: int = 1_300_000_000
    helpfulness: int = 0


# Small enough to verify by hand. Includes a repeat review, an isolated user and reviews at a year boundary.
SAMPLE_REVIEWS = [
    Review("ann", "P1", 5.0, 1231977600, 75),
    Review("ann", "P2", 3.0, 1235865600, 0),
    Review("bob", "P1", 4.0, 1232409600, 33),
    Review("bob", "P2", 2.0, 1275350400, 100),
    Review("bob", "P3", 5.0, 1277942400, 50),
    Review("cat", "P1", 5.0, 1262303999, 0),
    Review("cat", "P4", 1.0, 1296518400, 66),
    Review("dan", "P1", 2.0, 1262304000, 100),
    Review("dan", "P1", 4.0, 1336176000, 100),
    Review("dan", "P3", 5.0, 1336176000, 29),
    Review("#oc-eve", "P5", 4.0, 1312156800, 0),
    Review("fay", "P1", 1.0, 1226361600, 50),
    Review("fay", "P3", 3.0, 1229040000, 50),
]

EDGE_CASE_IDS = [
    *(
        "",
        " ",
        "x ",
        " x",
        "X",
        "x",
        "#x",
        "007",
        "null",
        "a,b",
        'say "hi"',
        "back\\slash",
        "../up",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "é",
        "\uff5e",
        "\U0001f36a",
        "next\u0085line",
        "long" * 90,
    ),
]

# Values around the epoch and the bounds of years 1-9999, a timestamp in milliseconds, and the int64 limits.
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -86401,
    -62135596800,
    -62135596801,
    253402300799,
    253402300800,
    1300000000000,
]
EDGE_CASE_TIMESTAMPS += [2**63 - 1, -(2**63)]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from ``rows`` and a flat Spark DDL schema."""
    fields = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = REVIEW_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, using the review schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def record(
    user="ann", product="P1", score="5.0", time="1231977600", votes="3/4"
) -> str:
    """Build a dump record in the standard format."""
    return (
        f"product/productId: {product}\nreview/userId: {user}\nreview/profileName: Someone\n"
        f"review/helpfulness: {votes}\nreview/score: {score}\nreview/time: {time}\n"
        "review/summary: Good café blend\nreview/text: Verdict: would buy again."
    )


def dump(reviews: Iterable[Review]) -> str:
    """Serialize ``reviews`` as dump text."""
    return "".join(
        f"{record(*review[:4], f'{review.helpfulness}/100')}\n\n" for review in reviews
    )


def random_reviews(
    seed: int, count: int, num_users: int, num_products: int
) -> list[Review]:
    """Generate reviews with a hot product, a heavy user, repeats, and zero, negative and fractional scores."""
    rng = random.Random(seed)
    scores = [5.0] * 10 + [4.0] * 4 + [3.0, 3.0, 2.0, 1.0, 1.0, 4.5, 0.0, -1.0]
    return [
        Review(
            f"u{0 if rng.random() < 0.1 else rng.randrange(num_users)}",
            f"p{0 if rng.random() < 0.33 else int(num_products * rng.random() ** 2)}",
            rng.choice(scores),
            1_200_000_000
            + rng.randrange(70) * 31 * 86400
            + rng.choice([0, 0, 1800, 3601]),
            rng.choice([0, 0, 33, 50, 100, 100, -28]),
        )
        for _ in range(count)
    ]


def edge_case_reviews() -> list[Review]:
    """Generate reviews with edge-case IDs and timestamps, a review ring, variants and disconnected components."""
    rng = random.Random(1)
    reviews = random_reviews(1, 900, 60, 25)
    reviews += [
        Review(
            rng.choice(EDGE_CASE_IDS),
            rng.choice([*EDGE_CASE_IDS, "p0"]),
            4.0,
            1_250_000_000,
            70,
        )
        for _ in range(90)
    ]
    reviews += [
        Review("u1", f"timeless{i}", 3.0, time, 10)
        for i, time in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    reviews += [
        Review(f"ring{u}", f"p{p}", 5.0, -1 - u - p, 90)
        for u in range(4)
        for p in range(5)
    ]
    reviews += [
        Review(f"u{u}", f"pack{p}", 2.0, 1_100_000_000, 50)
        for p in range(4)
        for u in range(3 * p, 3 * p + 6)
    ]
    reviews += [Review(f"u{u}", "p0", 1.0, 1_340_000_000, 0) for u in range(8)]
    reviews += [
        Review("zero", "p0", 0.0),
        Review("zero", "p0", -0.0),
        Review("loner", "rare", 10.0),
    ]
    reviews += [
        Review("torn", "split", 3.0),
        Review("pro", "split", 3.0),
        Review("con", "split", -3.0),
    ]
    reviews += [Review("pro", "extra", 5.0), Review("both", "both", 4.0)]
    return reviews + reviews[:40]


def malformed_records() -> list[str]:
    """Return records that each deviate from the standard format in one way."""
    votes = [
        "0/0",
        "x/0",
        "5/2",
        "-1/3",
        "1/-3",
        "1/2/9",
        "+1/+2",
        "3",
        "3/",
        "/0",
        "x/2",
        "1 / 2",
        "1:0/2:0",
    ]
    votes += [
        "30000000/40000000",
        "2147483648/5",
        "-2147483648/1",
        "2147483647/1",
        "١/٢",
        "1/2\u0085",
    ]
    scores = [
        "4",
        "4.",
        ".5",
        "-0.0",
        "4e0",
        "1e999",
        "NaN",
        "Infinity",
        "4,5",
        "4f",
        "0x10",
        "",
        "4.0.0",
        "4:5",
    ]
    times = [
        "-5",
        "+5",
        "0" * 30 + "7",
        "9223372036854775807",
        "9223372036854775808",
        "1.0",
        "1 2",
        "",
        "5\u0085",
    ]
    valid_record = record()
    score_labels = [
        "other/score:",
        "review/score/x:",
        "score:",
        "review/Score:",
        "review/score :",
        "a/b/score:",
    ]
    return [
        *(record(votes=value) for value in votes),
        *(record(score=value) for value in scores),
        *(record(time=value) for value in times),
        *(
            record(user=value)
            for value in ["a : b", "", "\t pad \r", "a b", ": :a::", "\u00a0x\u2028"]
        ),
        *(valid_record.replace("review/score:", label) for label in score_labels),
        *(
            f"{valid_record}\n{line}"
            for line in [
                "x/helpfulness: junk",
                "x/score: 2.0",
                "/time: soon",
                "x/userId",
                "prose",
            ]
        ),
        *(
            "\n".join(line for line in valid_record.split("\n") if key not in line)
            for key in ("time", "Id")
        ),
        *(
            valid_record + separator + record("bob")
            for separator in (
                "\n",
                "\n\n",
                "\n\n\n",
                "\n\n\n\n\n",
                "\n \n",
                "\n\n \n\n",
            )
        ),
        *(
            valid_record.replace("\n", "\r\n"),
            f"\n{valid_record}\n",
            f"\ufeff{valid_record}",
            "junk",
            " \t",
            "",
        ),
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows for all input tables, covering every data quality issue they may contain."""
    rng = random.Random(2)
    reviews = edge_case_reviews()

    def random_load_time(review: Review) -> datetime:
        delay = rng.choice([0, 3600, 3600, 3600, 604800, 604801, -1, 50 * 86400])
        return EPOCH + timedelta(
            seconds=min(max(review.time, 10**9), 14 * 10**8) + delay
        )

    review_rows = [(*review, random_load_time(review)) for review in reviews]
    review_rows += [
        (*review_rows[i][:i], None, *review_rows[i][i + 1 :]) for i in range(5)
    ]
    review_rows += [
        ("early", "p1", 2.0, -(10**8), 0, EPOCH - timedelta(seconds=10**8))
    ] * 10
    review_rows += [
        ("ghost", "phantom", score, 0, 0, EPOCH)
        for score in (math.nan, math.inf, -math.inf)
    ]

    texts = [
        None,
        *malformed_records(),
        *(dump([review]) for review in reviews[::2] + random_reviews(3, 200, 70, 30)),
    ]
    names = ["a.txt", "", "b c+%20é=/:.txt", "_hidden", "long" * 90]
    blocks = [(i, rng.choice(names), text) for i, text in enumerate(texts)] + [
        (-1, "vacant", None)
    ]

    def make_delivery(file_id: int, name: str, day: int, text: str) -> tuple:
        data = text.encode("latin-1", "replace")
        return (
            file_id,
            name,
            datetime(2014, 1, day),
            gzip.compress(data[:99]) + gzip.compress(data[99:]),
        )

    files = [
        make_delivery(5, "a.gz", 1, dump(SAMPLE_REVIEWS)),
        make_delivery(
            2, "a.gz", 3, dump(SAMPLE_REVIEWS[:3]).replace("\n", "\r\n").rstrip()
        ),
        make_delivery(-3, "A.gz", 2, "\r\r".join(malformed_records())),
        make_delivery(4, "../b", 2, dump(reviews[:50])),
        make_delivery(7, "../b", 2, ""),
    ]

    changes = []
    for change_id in range(300):
        target = rng.choice(
            [*reviews[:60], *SAMPLE_REVIEWS, Review("loner", "rare", 1.0)]
        )
        operation = rng.choice(["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", "noop"])
        values = [
            operation,
            target.user,
            target.product,
            target.time,
            rng.choice([1.0, 2.5, 5.0, math.nan]),
        ]
        values += [
            rng.choice([0, 2, 7, -1, 30_000_000]),
            rng.choice([0, 3, 40_000_000]),
        ]
        values = [None if rng.random() < 0.03 else value for value in values]
        changes.append((change_id, *values, datetime(2014, 1, rng.randint(1, 4))))

    users = [
        None,
        "nobody",
        "U1",
        "u0",
        "u0",
        "zero",
        "loner",
        "torn",
        "ghost",
        *EDGE_CASE_IDS,
    ]
    users += [f"u{user}" for user in range(1, 60, 2)]
    product_lists = [
        None,
        [],
        ["p0"],
        ["p0", "p1", "p0"],
        ["p1", None],
        ["P0"],
        ["phantom"],
        ["timeless7"],
        ["timeless3", "é"],
    ]
    year_ranges = [
        (None, None),
        (2009, None),
        (None, 2010),
        (2009, 2011),
        (2011, 2009),
        (0, 2**31 - 1),
        (1, 1),
    ]
    trend_requests = [
        (grain, *years, ids)
        for grain in ("year", "month", "Year", None)
        for years in year_ranges
        for ids in product_lists
    ]

    lines = [
        "rank",
        "rank now",
        "recommend",
        "recommend u0 please",
        "recommend U0",
        None,
        "",
        " \x0b\t",
        "Rank",
    ]
    lines += [
        "evolutionY - - p0 p1 p0",
        "evolutionY\n2009\r\n99999999999999999999 p0",
        "evolutionY 2011 2009 p0",
    ]
    lines += [
        "evolutionY 1 p0",
        "evolutionY +2010 - p0 lost gone",
        "evolutionM 02009 p0 é",
        "evolutionM 0 p0",
    ]
    lines += [
        "evolutionM 2009",
        "evolutionM - p0",
        "helpfulness -5 2147483647",
        "helpfulness +60 0 x",
    ]
    lines += [
        "helpfulness 1.5",
        "helpfulness 1 -1",
        "helpfulness 2147483648",
        "\ufeffrank",
        "rank\u00a0",
    ]
    return {
        "reviews": review_rows,
        "review_blocks": blocks,
        "dump_files": files,
        "review_changes": changes + changes[:20],
        "recommend_requests": list(enumerate(users)),
        "trend_requests": [(i, *request) for i, request in enumerate(trend_requests)],
        "script_lines": [
            (3 * i - 9, names[i % 3] if i != 23 else "bom", line)
            for i, line in enumerate(lines)
        ],
    }
