"""Exact substring deduplication: remove every long byte string that occurs more than once, by suffix sorting.

A suffix array of the whole corpus is too large to build, and only suffixes that could match need to be
sorted together. Each window of ``min_bytes`` selects a content-defined *anchor* (a minimizer): the
lowest-hashing substring of three quarters of its length. Equal windows therefore have equal anchors.
Consecutive windows with the same anchor form a *segment*, and Spark shuffles segments into buckets by anchor.

Each task compares the anchors in its buckets byte by byte and encodes equal ones as the same short id.
It builds the collection BWT and LCP array (:mod:`collection_bwt`) of the flanks around those ids.
A window is repeated if its suffix shares the whole window as a prefix with an adjacent suffix. Hashes are
used to partition segments and to filter out those with a unique anchor. They also reduce any number of equal
segments to two copies: segments count as equal if the 64-bit hashes of both their anchors and their full
contents match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from starsift.llm.collection_bwt import SENTINEL, CollectionBwt, longest_repeats
from starsift.llm.corpus import (
    SLICE_BYTES,
    row_key,
    materialize_and_clean_shuffle,
    iter_text_slices,
    sanitize_text,
)
from starsift.llm.words import utf8_bytes, hash_windows
from starsift.plans.scratch import (
    materialize_with_size,
    release_materialized,
    create_scratch_dir,
)
from starsift.plans.skew import HotKeys, lookup_join, skew_join, estimate_task_count
from starsift.sources.filesystem import resolve_arrow_uri

# The maximum number of window bytes outside the anchor, and the number of bytes hashed to select an anchor.
MAX_FLANK = 96
ANCHOR_HASH_BYTES = 12

# In a collection, an anchor is encoded as this marker byte, which never occurs in UTF-8, plus a two-byte id.
ANCHOR_MARKER = 0xFE
ANCHOR_SYMBOLS = 3

# Buckets with more distinct segments than this are repartitioned using longer anchors.
MAX_BUCKET = 512

# The target number of strings per collection (buckets are never split), and the number of collections per file.
STRINGS_PER_COLLECTION = 1024
COLLECTIONS_PER_FILE = 64


def _extract_segments(
    data: np.ndarray, offsets: np.ndarray, chunk_start: int, min_bytes: int, flank: int
) -> dict:
    """Extract the segments of up to ``SLICE_BYTES`` windows of concatenated texts, from byte ``chunk_start``."""
    chunk = data[chunk_start : chunk_start + SLICE_BYTES + min_bytes - 1]
    n_windows = len(chunk) - min_bytes + 1
    hashes = hash_windows(
        chunk.astype(np.uint32), min(ANCHOR_HASH_BYTES, min_bytes - flank)
    )[: n_windows + flank]
    minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width <= flank:
        step = min(width, flank + 1 - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[
        np.clip(
            np.concatenate([offsets, offsets - min_bytes + 1]) - chunk_start,
            0,
            n_windows,
        )
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = (
        np.searchsorted(offsets, chunk_start + boundaries[:-1], side="right") - 1
    )
    in_text = chunk_start + boundaries[:-1] + min_bytes <= offsets[text_indices + 1]
    text_indices = text_indices[in_text]
    starts = boundaries[:-1][in_text]
    ends = boundaries[1:][in_text] + min_bytes - 1
    anchor_starts = minimizers[starts] & 2**31 - 1

    def hash_spans(
        lows: np.ndarray, highs: np.ndarray, content: bytes = chunk.tobytes()
    ) -> np.ndarray:
        spans = zip(lows.tolist(), highs.tolist(), strict=True)
        return np.array(
            [xxh3_64_intdigest(content[low:high]) for low, high in spans], np.uint64
        ).view(np.int64)

    return {
        "key": text_indices,
        "start": (chunk_start + starts - offsets[text_indices]).astype(np.int32),
        "length": (ends - starts).astype(np.int32),
        "lead": (anchor_starts - starts).astype(np.int32),
        "anchor": hash_spans(anchor_starts, anchor_starts + min_bytes - flank),
        "digest": hash_spans(starts, ends),
    }


def _cut(
    batches: Iterator[pa.RecordBatch], min_bytes: int, flank: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["data"]):
            data, offsets = utf8_bytes(batch["data"][row_slice])
            for chunk_start in range(0, len(data) - min_bytes + 1, SLICE_BYTES):
                columns = _extract_segments(
                    data, offsets, chunk_start, min_bytes, flank
                )
                yield pa.record_batch(
                    columns | {"key": batch["key"][row_slice].take(columns["key"])}
                )


def _build_collections(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[CollectionBwt, np.ndarray]]:
    """Batch whole buckets into collections, each with the ``string index, anchor, digest`` of its distinct segments."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    strings, metadata = [], []
    for _, bucket in groupby(rows, itemgetter(4)):
        anchor_id = bytes([ANCHOR_MARKER, *divmod(len(strings), SENTINEL)])
        for anchor, digest, copies, before, _, after in bucket:
            metadata.append((len(strings), anchor, digest))
            strings += [before + anchor_id + after] * copies
        if len(strings) >= STRINGS_PER_COLLECTION:
            yield CollectionBwt(strings), np.array(metadata)
            strings, metadata = [], []
    if strings:
        yield CollectionBwt(strings), np.array(metadata)


def _search_buckets(
    batches: Iterator[pa.RecordBatch], flank: int, folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``anchor, digest, low, high`` for each run of repeated windows in the segments of sorted buckets."""
    pending = _build_collections(batches)
    while group := list(islice(pending, COLLECTIONS_PER_FILE)):
        collections, all_metadata = zip(*group, strict=True)
        for repeat_lengths, metadata in zip(
            longest_repeats(collections, folder_uri), all_metadata, strict=True
        ):
            is_repeated = repeat_lengths[metadata[:, 0]] >= flank + ANCHOR_SYMBOLS
            segment_indices, bounds = np.nonzero(
                np.diff(is_repeated, prepend=False, append=False)
            )
            _, anchors, digests = metadata[segment_indices[::2]].T
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "digest": digests,
                    "low": bounds[::2],
                    "high": bounds[1::2],
                }
            )


def _attach_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``, sliced from the text at its ``key, start, length``."""
    segments_by_key = segments.groupBy("key").agg(
        F.collect_list(F.struct(*segments.drop("key").columns)).alias("wanted")
    )
    # The outer lambda reads the text once; a plain column reference would copy it for every segment.
    slice_lambda = "text -> transform(wanted, it -> struct(it, substr(text, it.start + 1, it.length) AS data))"
    joined = texts.dropDuplicates(["key"]).join(segments_by_key, "key")
    return joined.selectExpr(
        f"inline(transform(array(data), {slice_lambda})[0])"
    ).select("it.*", "data")


def _find_repeated_windows(texts: DataFrame, min_bytes: int, flank: int) -> DataFrame:
    """Find repeated windows in ``key, data`` rows, as ``key, low, high`` ranges of start offsets ``[low, high)``."""
    spark = texts.sparkSession
    segment_keys = ["anchor", "digest"]
    fields = StructType.fromDDL(
        "start INT, length INT, lead INT, anchor BIGINT, digest BIGINT"
    )
    segment_fn = partial(_cut, min_bytes=min_bytes, flank=flank)
    segments = materialize_and_clean_shuffle(
        texts.mapInArrow(segment_fn, StructType([texts.schema["key"], *fields]))
    )
    shared_anchors = materialize_and_clean_shuffle(
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    hot_keys = HotKeys.of(segments, "anchor", segment_keys)
    candidates = materialize_and_clean_shuffle(
        hot_keys.join(segments, shared_anchors, "anchor", "semi")
    )
    release_materialized(segments, shared_anchors)

    representative = F.min(F.struct("key", "start", "length", "lead")).alias("example")
    distinct_segments = candidates.groupBy(*segment_keys).agg(
        F.expr("int(least(count(*), 2)) AS copies"), representative
    )
    distinct_segments = materialize_and_clean_shuffle(
        distinct_segments.select(*segment_keys, "copies", "example.*")
    )
    oversized_buckets = materialize_with_size(
        distinct_segments.groupBy("anchor").count().filter(f"count > {MAX_BUCKET}")
    )
    segment_bytes = materialize_and_clean_shuffle(
        _attach_segment_bytes(
            lookup_join(distinct_segments, oversized_buckets, "anchor", "left"), texts
        ).selectExpr(
            *segment_keys,
            "copies",
            "substr(data, 1, lead) AS before",
            f"substr(data, lead + 1, {min_bytes - flank}) AS anchor_bytes",
            f"substr(data, lead + {min_bytes - flank + 1}) AS after",
            "if(count IS NULL, NULL, data) AS crowded",
        )
    )
    search_fn = partial(
        _search_buckets,
        flank=flank,
        folder_uri=resolve_arrow_uri(spark, create_scratch_dir(spark, "transforms")),
    )
    runs = materialize_and_clean_shuffle(
        segment_bytes.filter("crowded IS NULL")
        .drop("crowded")
        .repartition(
            estimate_task_count(
                spark, segment_bytes.count() * (flank + ANCHOR_SYMBOLS)
            ),
            "anchor",
        )
        .sortWithinPartitions("anchor", "anchor_bytes")
        .mapInArrow(search_fn, "anchor BIGINT, digest BIGINT, low BIGINT, high BIGINT")
    )
    if oversized_buckets.size:
        overflow_segments = segment_bytes.filter("crowded IS NOT NULL").selectExpr(
            "struct(anchor, digest) AS key",
            "explode(array_repeat(crowded, copies)) AS data",
        )
        runs = runs.union(
            _find_repeated_windows(overflow_segments, min_bytes, flank // 4).select(
                "key.*", "low", "high"
            )
        )
    release_materialized(distinct_segments, oversized_buckets.rows, segment_bytes)
    return hot_keys.join(candidates, runs, segment_keys).selectExpr(
        "key", "start + low AS low", "start + high AS high"
    )


def _merge_windows_into_spans(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each text's repeated windows into maximal byte ranges, returning ``key, spans``."""
    return (
        windows.groupBy("key")
        .agg(
            F.expr("sort_array(collect_list(low)) AS starts"),
            F.expr(f"sort_array(collect_list(high + {min_bytes - 1})) AS ends"),
        )
        .selectExpr(
            "key",
            "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start",
            "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1)) AS end",
        )
        .selectExpr("key", "arrays_zip(start, end) AS spans")
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere in the input.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross a document boundary. Duplicate rows count as repeats. Null text is treated as empty, and
    texts shorter than ``min_bytes`` are left unchanged.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start, end``
        in UTF-8 bytes, and the ``kept`` bytes. A span may split a character; ``make_valid_utf8`` repairs that.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(row_key(), sanitize_text().cast("binary").alias("data"))
    windows = _find_repeated_windows(texts, min_bytes, min(min_bytes // 4, MAX_FLANK))
    spans = materialize_and_clean_shuffle(_merge_windows_into_spans(windows, min_bytes))
    slice_lambda = "(low, high) -> string(substr(text, low + 1, high - low))"
    kept_parts_lambda = f"text -> zip_with(array(0L) || spans.end, spans.start || array(n_bytes), {slice_lambda})"
    return (
        skew_join(texts, spans, "key", "left")
        .selectExpr(
            "key.doc_id",
            "bigint(length(data)) AS n_bytes",
            "nvl(spans, array()) AS spans",
            "data",
        )
        .withColumn(
            "kept",
            F.expr(
                f"binary(array_join(transform(array(data), {kept_parts_lambda})[0], ''))"
            ),
        )
        .drop("data")
    )
