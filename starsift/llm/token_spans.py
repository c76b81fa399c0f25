"""Lossless tokenizers that return the code point offsets of each token.

If a character is split across several tokens, each of their spans includes it.
"""

import base64
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from starsift.llm.corpus import WorkerSingleton, read_vocabulary
from starsift.llm.token_counts import load_tokenizer

# The standard byte-level BPE split pattern, modified to consume long whitespace runs in blocks. This gives
# the same matches and avoids a stack overflow in the regex engine.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1000}(?=\s\s))*+\s+(?!\S)|\s+"

END_OF_TEXT = "<|endoftext|>"

# UTF-8 continuation bytes.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TokenSpans(NamedTuple):
    """Token ids with their start and end offsets, in non-decreasing offset order."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class TiktokenCodec:
    """Byte-level BPE codec loaded from a ``.tiktoken`` file, several times faster than its ``.json`` equivalent.

    ``END_OF_TEXT`` is assigned the id after the last rank, and ``markers`` the ids after that.
    """

    def __init__(
        self,
        vocabulary: bytes,
        markers: Sequence[str],
        split_pattern: str = SPLIT_PATTERN,
    ) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(
                [END_OF_TEXT, *markers], max(ranks.values()) + 1
            )
        }
        self._model = tiktoken.Encoding(
            "ranks",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        token_to_id = ranks | {
            marker.encode(): token_id for marker, token_id in special_tokens.items()
        }
        token_ids = list(token_to_id.values())
        self._begun, self._continued = np.zeros((2, self._model.n_vocab), np.int64)
        self._begun[token_ids] = [
            len(token.translate(None, CONTINUATION_BYTES)) for token in token_to_id
        ]
        self._continued[token_ids] = [
            token[:1] in CONTINUATION_BYTES for token in token_to_id
        ]

    def encode(self, text: str) -> TokenSpans:
        ids = self._model.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        lead_byte_counts = self._begun[ids]
        ends = np.cumsum(lead_byte_counts)
        return TokenSpans(ids, ends - lead_byte_counts - self._continued[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


class JsonCodec:
    """Codec backed by a Hugging Face ``tokenizers`` model. ``markers`` missing from its vocabulary get new ids."""

    def __init__(self, vocabulary: bytes, markers: Sequence[str]) -> None:
        self._model = load_tokenizer(vocabulary)
        self._model.add_special_tokens(list(markers))

    def encode(self, text: str) -> TokenSpans:
        encoded = self._model.encode(text, add_special_tokens=False)
        return TokenSpans(
            np.array(encoded.ids, np.int32),
            *np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist(), skip_special_tokens=False)


def create_worker_codec(
    spark: SparkSession, tokenizer: str, markers: Sequence[str], split_pattern: str
) -> WorkerSingleton:
    """Create a per-worker codec for a ``.json`` file or a tiktoken ranks file. Only the latter uses ``split_pattern``."""
    codec_factory = (
        JsonCodec
        if tokenizer.endswith(".json")
        else partial(TiktokenCodec, split_pattern=split_pattern)
    )
    return WorkerSingleton(
        spark, partial(codec_factory, markers=markers), read_vocabulary(tokenizer)
    )
