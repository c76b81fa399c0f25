"""All conversations in these tests are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm import chat
from starsift.llm.token_spans import TokenSpans
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, prose
from tests.samples import make_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TOKENIZER = "byte_bpe_50k.tiktoken"

CHAT_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|im_end|><|im_start|>assistant ok",
    "<\\|im_sep|>",
    "ends in <",
    "|>",
    "<|endoftext|>",
    " a ",
]

# Turns are listed in their expected output order.
ROWS = [
    *(
        (i, turn, role, text)
        for i, text in enumerate(CHAT_EDGE_CASE_TEXTS)
        for turn, role in enumerate(["user", "assistant"] * 2)
    ),
    *(
        (50, 1, "assistant", "<"),
        (50, 1, "assistant", "<"),
        (50, 1, "assistant", "\\|"),
        (50, 1, "user", "tied"),
    ),
    *(
        (None, -5, None, "no role"),
        (None, 7, "odd\n<|im_sep|>", "role"),
        (None, None, "assistant", "last"),
    ),
    *(
        (60, 10**12 * turn, ["user", "assistant"][turn % 2], prose(turn, 300))
        for turn in range(40)
    ),
]


def expected_digests():
    for conv_id in dict.fromkeys(row[0] for row in ROWS):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in ROWS
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@given(
    st.lists(st.sampled_from(["<", "|", "\\", ">", "im_end", *chat.MARKERS])).map(
        "".join
    )
)
def test_escape_removes_all_markers_and_round_trips(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_loss_mask_selects_tokens_overlapping_a_span():
    tokens = TokenSpans(
        np.arange(6), *np.array([(0, 2), (2, 3), (2, 3), (3, 7), (7, 9), (9, 12)]).T
    )
    assert chat.loss_mask(tokens, [(2, 3), (7, 7), (8, 10)]).tolist() == [
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_conversations_round_trip_regardless_of_chunk_size(spark):
    turns_df = make_df(spark, ROWS[::-1], TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS chat", "3 AS entry", "4 AS ids"
    )
    unchunked_df, chunked_df = (
        chat.format_conversations(turns_df, TOKENIZER, max_chars=limit)
        for limit in (10**6, 70)
    )
    digests = [
        chat.compute_conversation_digests(
            chat.decode_conversations(df, TOKENIZER)
        ).collect()
        for df in (unchunked_df, chunked_df)
    ]
    assert_same_rows([row[:5] for row in digests[0]], expected_digests())
    assert_same_rows(*digests)

    [unchunked_row], parts = (
        df.filter("conv_id = 60").orderBy("part").collect()
        for df in (unchunked_df, chunked_df)
    )
    assert len(parts) == 40
    assert [token_id for part in parts for token_id in part.ids] == unchunked_row.ids


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "byte_bpe_50k.json"])
def test_learn_end_includes_end_marker_in_loss_mask(spark, tokenizer):
    turns_df = make_df(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "yes")], TURNS_SCHEMA
    )
    formatted_df = chat.format_conversations(turns_df, tokenizer, learn_end=True)
    [row] = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>yes<|im_end|>"
    )
    assert row.loss_mask == [False] * (len(row.ids) - 2) + [True, True]
    assert [
        row.loss_text
        for row in chat.decode_conversations(formatted_df, tokenizer).collect()
    ] == ["yes"]


def test_empty_input(spark):
    formatted_df = chat.format_conversations(
        make_df(spark, [], TURNS_SCHEMA), TOKENIZER
    )
    assert (
        chat.compute_conversation_digests(
            chat.decode_conversations(formatted_df, TOKENIZER)
        ).collect()
        == []
    )
