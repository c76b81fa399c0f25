"""Exact token counts for documents of any length, using overlapping chunks.

A tokenizer uses roughly a hundred times as much memory as its input text, so large documents are
encoded in overlapping chunks. Tokens near a chunk's edges may be wrong, so adjacent chunks are spliced
at a stable boundary: one that appears in both chunks and that no token can cross in any context.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.corpus import (
    WorkerSingleton,
    apply_text_kernel,
    read_vocabulary,
    sanitize_text,
)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# Maximum lookahead of a normaliser or split pattern past the end of a token.
LOOKAHEAD_CHARS = 8


class ChunkEncoding(NamedTuple):
    """Token ids, their spans in the chunk, and a predicate for whether the boundary before a token is stable."""

    ids: list[int]
    spans: list[tuple[int, int]]
    is_stable: Callable[[int], bool]


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model.

    A boundary is stable if the two characters around it are not adjacent in any vocabulary piece.
    No merge can then cross it, so the two sides are encoded independently.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=vocabulary)
        self._pieces = [
            (
                ""
                if model.is_byte(token_id) or model.is_unknown(token_id)
                else model.id_to_piece(token_id)
            )
            for token_id in range(len(model))
        ]
        self._joinable = {pair for piece in self._pieces for pair in pairwise(piece)}
        self.margin = max(map(len, self._pieces)) + LOOKAHEAD_CHARS

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def with_offsets(self, text: str) -> ChunkEncoding:
        encoded = self._model.encode_as_offset_mapping(text)
        ids, spans = encoded["ids"], encoded["offsets"]

        def is_stable(index: int) -> bool:
            position = spans[index][0]
            left_piece = self._pieces[ids[index - 1]] or text[position - 1]
            right_piece = self._pieces[ids[index]] or text[position]
            return (left_piece[-1], right_piece[0]) not in self._joinable

        return ChunkEncoding(ids, spans, is_stable)


class PretokenEncoder:
    """Encoder backed by a Hugging Face ``tokenizers`` model.

    A boundary is stable if it separates two pre-tokens: the model encodes each one independently, and
    the split pattern restarts after each.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self._model = load_tokenizer(vocabulary)
        added_tokens = [
            token.content for token in self._model.get_added_tokens_decoder().values()
        ]
        self.margin = max(map(len, added_tokens), default=0) + LOOKAHEAD_CHARS

    def ids(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def with_offsets(self, text: str) -> ChunkEncoding:
        encoded = self._model.encode(text, add_special_tokens=False)
        pretoken_ids = encoded.word_ids
        return ChunkEncoding(
            encoded.ids,
            encoded.offsets,
            lambda index: pretoken_ids[index - 1] != pretoken_ids[index],
        )


Encoder = SentencePieceEncoder | PretokenEncoder


def load_tokenizer(vocabulary: bytes) -> Tokenizer:
    """Load a ``tokenizers`` model without truncation, padding or post-processing (added tokens, offset trimming)."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def spliced_ids(
    encoder: Encoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[list[int]]:
    """Yield one list of token ids per chunk; concatenated, they equal the encoding of the whole ``text``.

    If two chunks share no stable boundary, their overlap is doubled until they do or the left chunk
    reaches the end of the text. A long text is only encoded in one piece if it has no stable boundary.
    """
    if len(text) <= chunk_chars + overlap_chars:
        yield encoder.ids(text)
        return
    left_start = 0
    first_token = 0
    overlap = overlap_chars
    right_start = chunk_chars
    left = encoder.with_offsets(text[: right_start + overlap])
    while right_start + overlap < len(text):
        next_start = right_start + overlap + chunk_chars
        right = encoder.with_offsets(text[right_start : next_start + overlap_chars])
        search_range = range(
            right_start + encoder.margin, right_start + overlap - encoder.margin
        )
        left_bounds = _find_stable_boundaries(left, left_start, search_range)
        right_bounds = _find_stable_boundaries(right, right_start, search_range)
        if common := left_bounds.keys() & right_bounds.keys():
            yield left.ids[first_token : left_bounds[min(common)]]
            left = right
            left_start = right_start
            first_token = right_bounds[min(common)]
            right_start, overlap = next_start, overlap_chars
        else:
            overlap *= 2
            left = encoder.with_offsets(text[left_start : right_start + overlap])
    yield left.ids[first_token:]


def _find_stable_boundaries(
    chunk: ChunkEncoding, start: int, search_range: range
) -> dict[tuple[int, int, int], int]:
    """Map each stable boundary in ``search_range``, as ``(position, left id, right id)``, to the next token's index."""
    low, high = (
        bisect_left(chunk.spans, (bound - start,))
        for bound in (search_range.start, search_range.stop)
    )
    return {
        (start + chunk.spans[index][0], chunk.ids[index - 1], chunk.ids[index]): index
        for index in range(max(low, 1), high)
        if chunk.spans[index - 1][0]
        < chunk.spans[index - 1][1]
        <= chunk.spans[index][0]
        and chunk.is_stable(index)
    }


def _make_chunked_encoder(
    spark: SparkSession, tokenizer: str, chunk_chars: int, overlap_chars: int
) -> Callable[[str], Iterator[list[int]]]:
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    encoder_cls = (
        PretokenEncoder if tokenizer.endswith(".json") else SentencePieceEncoder
    )
    encoder = WorkerSingleton(spark, encoder_cls, read_vocabulary(tokenizer))
    encode_chunks = partial(
        spliced_ids, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    return lambda text: encode_chunks(encoder.get(), text)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row, including duplicates; null or empty text counts as zero.

    ``tokenizer`` is a ``.json`` file for ``tokenizers`` or a SentencePiece model. No BOS or EOS tokens
    are added, and special token strings in the text follow the library's default handling. Chunk and
    overlap sizes bound memory use and never affect the counts. Other columns are ignored, null ids are
    preserved, and empty input returns no rows.
    """
    encode_chunks = _make_chunked_encoder(
        documents.sparkSession, tokenizer, chunk_chars, overlap_chars
    )
    n_tokens = apply_text_kernel(
        lambda texts: [
            sum(map(len, encode_chunks(text))) for text in texts.to_pylist()
        ],
        pa.int64(),
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def encode_documents(
    documents: DataFrame,
    tokenizer: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id, ids`` for each row, using the same tokenization as :func:`count_tokens`."""
    encode_chunks = _make_chunked_encoder(
        documents.sparkSession, tokenizer, chunk_chars, overlap_chars
    )

    def encode(texts: pa.Array) -> list[list[int]]:
        return [
            [token_id for chunk_ids in encode_chunks(text) for token_id in chunk_ids]
            for text in texts.to_pylist()
        ]

    return documents.select(
        "doc_id", apply_text_kernel(encode, pa.list_(pa.int32())).alias("ids")
    )
