"""Test that the tiktoken and JSON formats of a vocabulary produce the same tokens and offsets."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.chat import MARKERS
from starsift.llm.corpus import read_vocabulary
from starsift.llm.token_spans import JsonCodec, TiktokenCodec
from tests.llm.samples import FRAGMENTS


@pytest.fixture(scope="module")
def ranks():
    return TiktokenCodec(read_vocabulary("byte_bpe_50k.tiktoken"), MARKERS)


@pytest.fixture(scope="module")
def model():
    return JsonCodec(read_vocabulary("byte_bpe_50k.json"), MARKERS)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, *MARKERS, " " * 999, "\n" * 1000, "\n" * 2001])
    ).map("".join)
)
def test_tiktoken_and_json_codecs_agree_and_round_trip(ranks, model, text):
    tokens = ranks.encode(text)
    assert [values.tolist() for values in tokens] == [
        values.tolist() for values in model.encode(text)
    ]
    assert ranks.decode(tokens.ids) == model.decode(tokens.ids) == text


@pytest.mark.parametrize("unit", [" ", "a", "!"])
def test_round_trips_run_of_over_a_million_characters(ranks, unit):
    text = unit * 1_100_000 + "x"
    tokens = ranks.encode(text)
    assert ranks.decode(tokens.ids) == text
    assert tokens.ends[-1] == len(text)
