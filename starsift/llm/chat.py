"""Format conversations for fine-tuning, with loss masks aligned by token offsets.

Each conversation is rendered in full and encoded once, so its tokens match what the model will see. The
spans of the turns that contribute to the loss are then mapped to token spans by binary search.

The turn format is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three markers are single tokens, so no
token crosses a text boundary. Roles and texts are escaped by inserting a backslash between ``<`` and ``|``,
in addition to any already there. This prevents marker injection and is reversible.
"""

import hashlib
import re
from collections.abc import Callable, Collection, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.corpus import sanitize_text
from starsift.llm.token_spans import SPLIT_PATTERN, TokenSpans, create_worker_codec
from starsift.plans.ordering import with_prefix_sums
from starsift.plans.scratch import materialize_with_size
from starsift.plans.skew import lookup_join

START, SEPARATOR, END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)

PART_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "is_cut": pa.bool_()}
FORMATTED_SCHEMA = pa.schema(
    PART_FIELDS
    | {
        "text": pa.string(),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
DECODED_SCHEMA = pa.schema(
    PART_FIELDS
    | {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

# Number of conversations held in memory as Python objects at a time.
ROWS_PER_BATCH = 32


def escape(text: str) -> str:
    """Escape control sequences in ``text`` so they cannot be parsed as markers."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def render_conversation(
    turns: list[dict], loss_roles: Collection[str], learn_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered conversation and the sorted character spans that contribute to the loss."""
    parts, loss_spans, offset = [], [], 0
    for turn in turns:
        header = START + escape(turn["role"]) + SEPARATOR
        text = escape(turn["text"])
        start = offset + len(header)
        offset = offset + len(header) + len(text) + len(END)
        if turn["role"] in loss_roles:
            loss_spans.append((start, offset if learn_end else start + len(text)))
        parts += [header, text, END]
    return "".join(parts), loss_spans


def loss_mask(tokens: TokenSpans, turn_spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the sorted spans."""
    mask = np.zeros(len(tokens.ids), bool)
    for start, end in turn_spans:
        mask[
            tokens.ends.searchsorted(start, side="right") : tokens.starts.searchsorted(
                end
            )
        ] = True
    return mask


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over the rows of a batch as dicts, converting lists of primitives to NumPy arrays."""

    def convert_column(column: pa.Array) -> Collection:
        is_primitive_list = pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        )
        return (
            column.to_numpy(zero_copy_only=False)
            if is_primitive_list
            else column.to_pylist()
        )

    names = batch.schema.names
    return (
        dict(zip(names, row, strict=True))
        for row in zip(*map(convert_column, batch.columns), strict=True)
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Stream the rows of each partition through ``func`` in batches of ``ROWS_PER_BATCH``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        results = func(row for chunk in chunks for row in _iter_rows(chunk))
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _group_turns(turns: DataFrame, max_chars: int) -> DataFrame:
    """Group turns into ``conv_id, part, is_cut, turns``. Oversized conversations are range-sorted and split between turns."""
    role, text = (sanitize_text(name).alias(name) for name in ("role", "text"))
    entry = F.struct(F.isnull("turn").alias("is_last"), "turn", role, text)
    entries_df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        entry.alias("entry"),
    )
    entries_df = entries_df.selectExpr(
        "*",
        f"bigint(length(entry.role)) + length(entry.text) + {len(''.join(MARKERS))} AS chars",
    )
    sizes_df = entries_df.groupBy("chat").agg(F.sum("chars").alias("chars"))
    oversized = materialize_with_size(sizes_df.where(f"chars > {max_chars:d}"))

    parts_df = entries_df.selectExpr("chat", "entry", "0L AS part", "false AS is_cut")
    if oversized.size:
        offsets_df = with_prefix_sums(
            lookup_join(entries_df, oversized, "chat", "semi"),
            "chat",
            "entry",
            ["chars"],
        )
        split_df = offsets_df.selectExpr(
            "chat",
            "entry",
            f"earlier_chars div {max_chars:d} AS part",
            "true AS is_cut",
        )
        parts_df = lookup_join(parts_df, oversized, "chat", "anti").unionByName(
            split_df
        )
    return parts_df.groupBy("chat.conv_id", "part", "is_cut").agg(
        F.sort_array(F.collect_list("entry")).alias("turns")
    )


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    loss_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    max_chars: int = 1_000_000,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Render, encode and mask the conversations in ``conv_id, turn, role, text`` rows.

    Each row is one turn, and duplicates are kept. Turns are ordered by number, nulls last, with ties broken
    by role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer: a ``.json`` file for the ``tokenizers`` library, or a ``.tiktoken`` rank file.
            Markers missing from the vocabulary are assigned new ids.
        loss_roles: roles whose texts contribute to the loss.
        learn_end: whether the end marker of those turns also contributes to the loss.
        max_chars: longer conversations are split into multiple rows at turn boundaries. Concatenating
            the parts gives the same text, ids and mask as a single row would.
        split_pattern: the pre-tokenization regex to use with a rank file.

    Returns:
        ``conv_id``, ``part`` (increasing from 0), ``is_cut`` (true if the conversation exceeds
        ``max_chars``), the formatted ``text``, its token ``ids`` and their ``loss_mask``.
    """
    encoder = create_worker_codec(turns.sparkSession, tokenizer, MARKERS, split_pattern)

    def encode_rows(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            text, loss_spans = render_conversation(row["turns"], loss_roles, learn_end)
            tokens = encoder.get().encode(text)
            yield *map(row.get, PART_FIELDS), text, tokens.ids, loss_mask(
                tokens, loss_spans
            )

    return _map_rows(_group_turns(turns, max_chars), encode_rows, FORMATTED_SCHEMA)


def decode_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Decode the token ids of formatted conversations. Requires a lossless ``tokenizer``.

    Returns ``conv_id, part, is_cut``, the ``turns`` as ``role, text``, the unescaped text selected by the
    loss mask as ``loss_text``, and the length of the decoded text as ``formatted_chars``.
    """
    decoder = create_worker_codec(
        formatted.sparkSession, tokenizer, MARKERS, SPLIT_PATTERN
    )

    def decode_rows(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            text = decoder.get().decode(row["ids"])
            turns = [
                (unescape(role), unescape(content))
                for role, content in TURN_PATTERN.findall(text)
            ]
            loss_spans = np.flatnonzero(
                np.diff(row["loss_mask"], prepend=False, append=False)
            ).reshape(-1, 2)
            loss_texts = (
                decoder.get().decode(row["ids"][start:stop]).removesuffix(END)
                for start, stop in loss_spans
            )
            yield *map(row.get, PART_FIELDS), turns, "".join(
                map(unescape, loss_texts)
            ), len(text)

    return _map_rows(
        formatted.select(*PART_FIELDS, "ids", "loss_mask"), decode_rows, DECODED_SCHEMA
    )


def compute_conversation_digests(decoded: DataFrame) -> DataFrame:
    """Return one digest row per conversation from :func:`decode_conversations`, for auditing against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and ``loss_sha256``
    hashes the loss text. Single-part conversations are hashed map-side, so only their digests are shuffled.
    Hashing is order-dependent, so all parts of a split conversation are streamed through one task.
    """

    def digest_rows(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, is_cut), parts in groupby(rows, itemgetter("conv_id", "is_cut")):
            yield (
                (conv_id, *_digest_parts(parts))
                if is_cut
                else tuple(next(parts).values())[: len(DIGEST_SCHEMA)]
            )

    def hash_unless_cut(text: Column) -> Column:
        return F.when(F.col("is_cut"), text).otherwise(F.sha2(text, 256))

    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts_df = decoded.select(
        "conv_id",
        F.size("turns").alias("n_turns"),
        hash_unless_cut(F.array_join(serialized_turns, "")).alias("turns"),
        F.length("loss_text").alias("loss_chars"),
        hash_unless_cut(F.col("loss_text")).alias("loss"),
        "formatted_chars",
        "part",
        "is_cut",
    )
    return _map_rows(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        digest_rows,
        DIGEST_SCHEMA,
    )


def _digest_parts(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
