import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.corpus import read_vocabulary
from starsift.llm.token_counts import (
    SentencePieceEncoder,
    PretokenEncoder,
    count_tokens,
    encode_documents,
    spliced_ids,
)
from tests.compare import assert_same_rows
from tests.llm.samples import FRAGMENTS, documents, make_document_rows, prose

TOKENIZERS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def load_reference_encoder(name):
    """Return a function that encodes a full text directly with the underlying tokenizer library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=read_vocabulary(name)).encode
    tokenizer = Tokenizer.from_buffer(read_vocabulary(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_encoder(name):
    return (SentencePieceEncoder if name.endswith(".model") else PretokenEncoder)(
        read_vocabulary(name)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = build_encoder(name)
    reference_encode = load_reference_encoder(name)
    rng = random.Random(0)
    for _ in range(150):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(120)))
        chunks = spliced_ids(encoder, text, rng.randint(1, 150), rng.randint(1, 80))
        assert [token_id for chunk in chunks for token_id in chunk] == reference_encode(
            text
        )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_overlap_grows_only_without_stable_token_boundary(name, monkeypatch):
    encoder, input_lengths = build_encoder(name), []
    original_encode = encoder.with_offsets
    monkeypatch.setattr(
        encoder,
        "with_offsets",
        lambda text: input_lengths.append(len(text)) or original_encode(text),
    )
    text = f"{prose(1, 3000)} {'a' * 2501} {prose(2, 3000)}"
    assert [
        token_id for chunk in spliced_ids(encoder, text, 500, 100) for token_id in chunk
    ] == load_reference_encoder(name)(text)
    assert sorted(input_lengths)[len(input_lengths) // 2] == 700
    assert 2500 < max(input_lengths) < 4500


@pytest.mark.parametrize("name", TOKENIZERS[:2])
def test_counts_and_encodes_every_row(spark, name):
    rows = make_document_rows([prose(0, 50), prose(1, 30_000), "<s> <|endoftext|>"])
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), name), expected)
    assert_same_rows(
        encode_documents(documents(spark, rows), name),
        [(i, encode(text or "")) for i, text in rows],
    )


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), TOKENIZERS[0]).collect() == []
