"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition in a streaming pass, so no shuffle is needed. The
trade-off is about one underfilled sequence per task.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from starsift.llm.corpus import (
    WorkerSingleton,
    read_vocabulary,
    iter_text_slices,
    sanitize_text,
)
from starsift.llm.token_counts import PretokenEncoder, load_tokenizer, spliced_ids

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)

# Number of low bits of a sequence id that hold the bin id; the high bits hold the partition id.
SEQUENCE_BITS = 32

# Per-worker memory budget for the word-to-token-ids cache, and the overhead per cache entry.
WORD_CACHE_BYTES = 96 * 2**20
CACHE_ENTRY_BYTES = 130

# A plain word is Latin letters plus trailing punctuation. The probes test whether per-word encoding is safe.
PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
PROBE_WORDS = (
    "One",
    "unfathomable",
    "word's",
    "12",
    "ENDS.",
    "Éclair?!",
    "so,",
    "to;:%)-",
    "(é)",
)


class BestFitPacker:
    """Best-fit bin packer with at most ``limit`` open bins, closing the fullest bin first.

    Bit ``f`` of a bitset is set if some open bin has exactly ``f`` free slots. The best fit is the
    lowest set bit at or above the item's size, and the fullest bin is the lowest set bit overall
    (the BBF rule of Csirik and Johnson, Algorithmica 2001).
    """

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self.open = self.used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return the bin id and the item's offset in it."""
        if fit_mask := self._bitset >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self.used, self._capacity
            self.used += 1
        if free_space > size:
            if self.open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            self._by_free_space[free_space - size].append(bin_id)
            self._bitset |= 1 << free_space - size
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _WordIdCache(dict):
    """Cache of serialized token ids by UTF-8 word, stored as Latin-1 strings because those join fastest.

    A plain word is split into a lowercase stem and trailing punctuation. The stem is mapped to the model's
    alphabet and passed directly to the tokenizer's model. Other words use the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spent = 0
        pre_tokenizer = tokenizer.pre_tokenizer or WhitespaceSplit()
        self._alphabet = [
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(chr(code)))
            for code in range(256)
        ]

    def __missing__(self, word: bytes) -> str:
        text = word.decode()
        plain_match = PLAIN_WORD_PATTERN.fullmatch(text)
        if plain_match and plain_match[1].lower() != text:
            serialized_ids = (
                self[plain_match[1].lower().encode()] + self[plain_match[2].encode()]
            )
        else:
            if plain_match:
                ids = [
                    token.id
                    for token in self._model.tokenize(text.translate(self._alphabet))
                ]
            else:
                ids = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            serialized_ids = struct.pack(f"<{len(ids)}I", *ids).decode("latin-1")
        self[word] = serialized_ids
        self._spent += len(word) + len(serialized_ids) + CACHE_ENTRY_BYTES
        if self._spent > WORD_CACHE_BYTES:
            self._forget_the_newest()
        return serialized_ids

    def _forget_the_newest(self) -> None:
        """Evict entries in LIFO order, since words first seen later tend to be the rarest."""
        while self._spent > 0.75 * WORD_CACHE_BYTES:
            self._spent -= sum(map(len, self.popitem())) + CACHE_ENTRY_BYTES

    def encode(self, text: bytes) -> bytes:
        return "".join(map(self.__getitem__, text.split())).encode("latin-1")


class DocumentEncoder:
    """Encode UTF-8 texts as serialized token ids.

    A tokenizer that ignores whitespace and case encodes each word independently of its context. Such a tokenizer
    is only called on misses in the worker's word cache, which is several times faster than encoding every text.
    """

    def __init__(self, vocabulary: bytes) -> None:
        tokenizer = load_tokenizer(vocabulary)
        self._texts = PretokenEncoder(vocabulary)
        self._words = _WordIdCache(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = (
            separator.join(["", *PROBE_WORDS, *added_tokens, "", ""])
            for separator in " \t\n\v\f\r"
        )
        self._by_word = all(
            self._words.encode(probe.encode()) == self._whole(probe) for probe in probes
        )

    def encode(self, text: bytes) -> bytes:
        return self._words.encode(text) if self._by_word else self._whole(text.decode())

    def _whole(self, text: str) -> bytes:
        return b"".join(
            np.array(chunk, TOKEN_ID_DTYPE).tobytes()
            for chunk in spliced_ids(self._texts, text)
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_open_bins: int = 8192,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack it into sequences of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, into full-length pieces and a remainder. A null or
    empty text produces just ``end_id``, and duplicate rows are each packed. Every partition is sorted by
    descending text length, then by id and text, so short documents fill the gaps and task retries are
    deterministic.

    Args:
        tokenizer_path: path to a ``.json`` file for the ``tokenizers`` library.
        max_open_bins: maximum number of sequences a task keeps open for further pieces.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` and ``length`` in the
        document, its ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``, and its
        ``offset`` in that sequence. Pieces are contiguous from offset 0.
    """
    if min(capacity, max_open_bins) < 1:
        raise ValueError("capacity and open_bins must be positive")
    encoder = WorkerSingleton(
        documents.sparkSession, DocumentEncoder, read_vocabulary(tokenizer_path)
    )
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def iter_pieces(batch: pa.RecordBatch, packer: BestFitPacker) -> Iterator[tuple]:
        for doc_id, text, partition_id in zip(*batch.to_pydict().values(), strict=True):
            ids = np.frombuffer(encoder.get().encode(text) + end_bytes, TOKEN_ID_DTYPE)
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece_ids = ids[start : start + capacity]
                bin_id, offset = packer.place(len(piece_ids))
                yield doc_id, piece_index, start, len(
                    piece_ids
                ), piece_ids.tobytes(), partition_id << SEQUENCE_BITS | bin_id, offset

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, max_open_bins)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    list(zip(*iter_pieces(batch[row_slice], packer), strict=True)),
                    schema=PIECES_SCHEMA,
                )

    return (
        documents.select(
            F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
        )
        .sortWithinPartitions(F.length("text").desc(), "doc_id", "text")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
