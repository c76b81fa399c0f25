import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import packing
from starsift.llm.corpus import read_vocabulary
from starsift.llm.packing import (
    DocumentEncoder,
    BestFitPacker,
    assemble_sequences,
    pack_documents,
)
from tests.compare import assert_same_rows
from tests.llm.samples import FRAGMENTS, documents, make_document_rows, prose

BY_WORD = "word_bpe_49k.json"
BY_TEXT = "byte_bpe_50k.json"


def first_fit_decreasing(sizes, capacity):
    """Return the number of bins used by offline first-fit-decreasing packing."""
    free_spaces = []
    for size in sorted(sizes, reverse=True):
        if max(free_spaces, default=0) < size:
            free_spaces.append(capacity)
        free_spaces[
            next(bin_id for bin_id, space in enumerate(free_spaces) if space >= size)
        ] -= size
    return len(free_spaces)


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_packer_uses_best_fit_and_closes_fullest_bin_at_limit(limit):
    rng, packer, free_spaces, used_by_bin = (
        random.Random(limit),
        BestFitPacker(100, limit),
        [],
        defaultdict(int),
    )
    for size in rng.choices(range(1, 101), k=2000):
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=100
        )
        if best_fit_space < 100:
            free_spaces.remove(best_fit_space)
        elif size < 100 and len(free_spaces) == limit:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - size] * (best_fit_space > size)

        bin_id, offset = packer.place(size)
        assert offset == used_by_bin[bin_id] == 100 - best_fit_space
        assert packer.open == len(free_spaces) <= limit
        used_by_bin[bin_id] += size


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(packing, "WORD_CACHE_BYTES", 20_000)
    vocabulary = read_vocabulary(BY_WORD)
    rng = random.Random(0)
    encoder = DocumentEncoder(vocabulary)
    tokenizer = Tokenizer.from_buffer(vocabulary)
    for _ in range(300):
        text = "".join(
            rng.choices([*FRAGMENTS, *"\t\v\f\r\x1c ΣAÉÞß×!,"], k=rng.randrange(40))
        )
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BY_WORD, BY_TEXT])
def test_packs_all_documents_with_little_unused_capacity(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    rows = make_document_rows(
        [
            *(prose(seed, rng.randrange(1, 120)) for seed in range(300)),
            prose("long", 20_000),
            "a " * 255,
        ]
    )
    packed_df = pack_documents(
        documents(spark, rows).coalesce(2), name, end_id=1, capacity=256
    )
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(256, len(ids), 256))
        expected += [
            (doc_id, index, 256 * index, len(chunk), chunk.tobytes())
            for index, chunk in enumerate(chunks)
        ]
    assert_same_rows([piece[:5] for piece in pieces], expected)

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * 256
    assert (
        len(sequences)
        <= 1.01 * first_fit_decreasing([piece.length for piece in pieces], 256) + 2
    )
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_packing_is_independent_of_input_order(spark):
    rows = make_document_rows(prose(seed, 20) for seed in range(60))
    forward_df, reversed_df = (
        pack_documents(documents(spark, r).coalesce(1), BY_WORD, 1, 128)
        for r in (rows, rows[::-1])
    )
    assert_same_rows(forward_df, reversed_df)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), BY_WORD, 1).collect() == []
