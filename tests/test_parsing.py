"""Parser tests using synthetic records, many of them intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from starsift.operators.parsing import (
    validate_records,
    parse_reviews,
    select_rejected_records,
    split_blocks,
)
from tests import naive
from tests.compare import assert_same_rows, collect_rows
from tests.samples import Review, malformed_records, make_df, record


def parse(spark, texts, strict=False):
    return parse_reviews(
        split_blocks(make_df(spark, zip(texts), "block_text STRING")), strict=strict
    )


def test_parses_all_fields_of_valid_record(spark):
    assert collect_rows(parse(spark, [record()])) == [
        Review("ann", "P1", 5.0, 1231977600, 75)
    ]


def test_converts_votes_to_truncated_and_capped_percentage(spark):
    valid_votes = {
        "2/3": 66,
        "29/100": 29,
        "0/0": 0,
        "x/0": 0,
        "5/2": 100,
        "-1/3": -33,
        "1/2/9": 50,
    }
    valid_votes["30000000/40000000"] = 75
    invalid_votes = ["3", "3/", "x/2", "1 / 2", "2147483648/5", "-2147483648/1"]
    parsed_df = parse(
        spark,
        [record(user=votes, votes=votes) for votes in [*valid_votes, *invalid_votes]],
    )
    assert dict(collect_rows(parsed_df.select("user_id", "helpfulness"))) == valid_votes


def test_uses_last_valid_line_per_key_and_strips_colons(spark):
    text = record(user="a : b") + "\nother/score/x: 2.0\r\nreview/helpfulness: junk"
    assert collect_rows(parse(spark, [text])) == [
        Review("ab", "P1", 2.0, 1231977600, 75)
    ]


def test_rejected_records_report_first_failure_reason(spark):
    texts = [
        record(),
        " \t",
        "x/score: bad\n",
        record(score="bad", time="bad"),
        record(time="1.5"),
    ]
    validated_df = validate_records(
        split_blocks(make_df(spark, [["\n\n".join(texts)]], "block_text STRING"))
    )
    assert collect_rows(select_rejected_records(validated_df, "record_no")) == [
        (2, "missing_key", "userId,productId,time,helpfulness", "x/score: bad"),
        (3, "bad_score", "", texts[3]),
        (4, "bad_time", "", texts[4]),
    ]


@pytest.mark.parametrize("field", ["score", "time"])
def test_strict_mode_raises_on_unparseable_value(spark, field):
    with pytest.raises(PySparkException, match=f"bad_{field} in dump record"):
        parse(spark, [record(), record(**{field: "great"})], strict=True).collect()


def test_strict_mode_still_drops_incomplete_records(spark):
    assert parse(spark, [record(), "review/score: great"], strict=True).count() == 1


def test_long_whitespace_runs_do_not_cause_catastrophic_backtracking(spark):
    padding = " " * 200_000
    [review] = collect_rows(
        parse(spark, [record(user=f"{padding}a{padding}b{padding}") + "/" * 200_000])
    )
    assert review[0] == f"a{padding}b"


@st.composite
def mangled_records(draw):
    text = draw(st.sampled_from(malformed_records()) | st.just(record()))
    for _ in range(draw(st.integers(0, 3))):
        offset = draw(st.integers(0, len(text)))
        text = (
            text[:offset]
            + draw(st.text("\n\r\t\x00 :/+-.e07x\u0085", max_size=2))
            + text[offset + draw(st.integers(0, 2)) :]
        )
    return text


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(mangled_records(), min_size=60, max_size=60))
def test_parser_matches_reference_implementation(spark, texts):
    assert_same_rows(
        parse(spark, texts),
        [review for text in texts for review in naive.parse_dump(text)],
    )
