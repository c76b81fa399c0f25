"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of ``m`` characters and a text within ``k`` edits of it share at least
``m + 1 - q * (k + 1)`` q-grams, all on ``k + 1`` adjacent diagonals of their alignment matrix
(Jokinen and Ukkonen, 1991; Rasmussen, Stoye and Myers, 2006). A passage may start anywhere in an item,
so each band is scanned with a sliding window. Only windows that reach this threshold are aligned, which
causes no false negatives. Both sides are normalised first, so case, punctuation and spacing are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import (
    WorkerSingleton,
    apply_text_kernel,
    row_key,
    row_struct,
    sanitize_text,
)
from starsift.llm.words import SPACE, normalise, concat_ranges, hash_windows
from starsift.plans.scratch import materialize, materialize_with_size
from starsift.plans.skew import lookup_join, skew_join

MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "coverage": pa.float64()})
)

# With longer q-grams, the lemma's lower bound is too weak to filter on at a 10% edit rate.
MAX_Q = 8

# Batch sizes for counting q-gram hits and for aligning bands.
HITS_AT_ONCE = 2**21
BANDS_AT_ONCE = 2**14


class MatchRule(NamedTuple):
    """Thresholds for matching a benchmark item in a document. Lengths are in normalised characters.

    A passage is any substring of an item of length ``passage_chars`` or ``long_passage_chars``, or the
    whole item if it is shorter. One matching passage is sufficient, with an edit distance of up to
    ``edit_percent`` of its length. Short passages detect brief quotes, while long ones tolerate more
    clustered edits. Items shorter than ``min_chars`` are skipped because they would match by chance.
    """

    passage_chars: int = 60
    edit_percent: int = 10
    min_chars: int = 20
    long_passage_chars: int = 96

    def lengths(self, item_chars: int) -> tuple[int, int]:
        """Return the short and long passage lengths for an item."""
        return min(item_chars, self.passage_chars), min(
            item_chars, max(self.passage_chars, self.long_passage_chars)
        )


def _iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``sizes`` into contiguous slices that each sum to about ``limit``."""
    boundaries = np.searchsorted(
        np.cumsum(sizes), np.arange(0, sizes.sum(), limit), side="right"
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*np.unique(boundaries), len(sizes)])
    )


class QGramIndex:
    """Hash index with one entry per q-gram position in the items. Collisions can only add candidates."""

    def __init__(
        self, items: list[tuple[int, np.ndarray]], q: int, rule: MatchRule
    ) -> None:
        self.q, self.edit_percent = q, rule.edit_percent
        self.items = np.array([item for item, _ in items])
        self.codes = np.concatenate([codes for _, codes in items])
        self.chars = np.array([len(codes) for _, codes in items])
        self.starts = np.cumsum(self.chars) - self.chars
        self.lengths = np.array(
            [rule.lengths(chars) for chars in self.chars.tolist()]
        ).T
        self.main_diagonal = self.chars.max()

        qgram_counts = self.chars - q + 1
        item_indices = np.repeat(np.arange(len(items)), qgram_counts)
        offsets = concat_ranges(0, qgram_counts)
        self.shift = 32 - (16 * len(item_indices)).bit_length()
        buckets = (
            hash_windows(self.codes, q)[self.starts[item_indices] + offsets]
            >> self.shift
        )
        self.sizes = np.bincount(buckets, minlength=2 ** (32 - self.shift)).astype(
            np.int32
        )
        self.firsts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.occupied = self.sizes > 0
        # Adding a text position to an entry gives the item index in the high 32 bits and the diagonal in the low 32.
        self.entries = (item_indices << 32 | self.main_diagonal - offsets)[
            np.argsort(buckets)
        ]

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of ``item, offset, length, edits, end`` rows for passages that match within their edit budget."""
        for hits, positions in self._hits(text):
            for lengths in self.lengths:
                for bands, offsets in self._dense_windows(hits, positions, lengths):
                    item_indices, diagonals = np.divmod(bands, 2**32)
                    starts = diagonals - self.main_diagonal + offsets
                    passage_lengths = lengths[item_indices]
                    edits, ends = self._align(
                        text,
                        starts,
                        self.starts[item_indices] + offsets,
                        passage_lengths,
                    )
                    candidates = np.column_stack(
                        [
                            self.items[item_indices],
                            offsets,
                            passage_lengths,
                            edits,
                            ends,
                        ]
                    )
                    yield candidates[edits <= self._budgets(passage_lengths)]

    def _budgets(self, lengths: np.ndarray) -> np.ndarray:
        return lengths * self.edit_percent // 100

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of sorted q-gram hits (packed item and diagonal) and their text positions.

        Batches overlap by enough to cover a full match.
        """
        buckets = hash_windows(text, self.q) >> self.shift
        positions = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets[positions]
        sizes = self.sizes.take(buckets)
        for batch in _iter_batch_slices(sizes, HITS_AT_ONCE):
            extended_batch = slice(
                batch.start,
                np.searchsorted(
                    positions, positions[batch.stop - 1] + 2 * self.lengths.max()
                ),
            )
            hit_positions = np.repeat(positions[extended_batch], sizes[extended_batch])
            hits = (
                self.entries.take(
                    concat_ranges(
                        self.firsts.take(buckets[extended_batch]), sizes[extended_batch]
                    )
                )
                + hit_positions
            )
            order = np.argsort(hits)
            yield hits.take(order), hit_positions.take(order)

    def _dense_windows(
        self, hits: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the band (packed item and lowest diagonal) and offset of each passage that meets the q-gram threshold."""
        budgets = self._budgets(lengths)
        min_hits = lengths + 1 - self.q * (budgets + 1)
        last_hit = np.arange(len(hits)) + min_hits.take(hits >> 32) - 1
        is_dense = hits.take(last_hit, mode="clip") - hits <= budgets.take(hits >> 32)
        bands = np.unique(hits[is_dense & (last_hit < len(hits))])
        band_starts = np.searchsorted(hits, bands)
        band_sizes = (
            np.searchsorted(hits, bands + budgets[bands >> 32], side="right")
            - band_starts
        )

        for batch in _iter_batch_slices(band_sizes, BANDS_AT_ONCE):
            hit_indices = concat_ranges(band_starts[batch], band_sizes[batch])
            band_indices = np.repeat(
                np.arange(batch.start, batch.stop), band_sizes[batch]
            )
            item_indices, diagonals = np.divmod(hits[hit_indices], 2**32)
            # Sort the q-gram offsets within each item, with the band index in the high bits to keep bands separate.
            band_bases = band_indices << 32
            qgram_offsets = np.sort(
                band_bases + positions[hit_indices] + self.main_diagonal - diagonals
            )
            # For each q-gram, find the passages that start after the previous one and contain enough hits from it onward.
            last_hit = np.arange(len(qgram_offsets)) + min_hits[item_indices] - 1
            min_starts = np.maximum(
                qgram_offsets.take(last_hit, mode="clip")
                + self.q
                - lengths[item_indices],
                band_bases,
            )
            min_starts[1:] = np.maximum(min_starts[1:], qgram_offsets[:-1] + 1)
            max_starts = np.minimum(
                qgram_offsets,
                band_bases + self.chars[item_indices] - lengths[item_indices],
            )
            counts = np.maximum(max_starts + 1 - min_starts, 0) * (
                last_hit < len(qgram_offsets)
            )
            for chunk in _iter_batch_slices(counts, BANDS_AT_ONCE):
                candidate_indices, offsets = np.divmod(
                    concat_ranges(min_starts[chunk], counts[chunk]), 2**32
                )
                yield bands[candidate_indices], offsets

    def _align(
        self,
        text: np.ndarray,
        text_starts: np.ndarray,
        passage_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the banded edit distance of each passage in ``codes`` to the text near its start, and the match end."""
        max_edits = self._budgets(lengths).max()
        window = text.take(
            text_starts - max_edits + np.arange(lengths.max() + 2 * max_edits)[:, None],
            mode="clip",
        )
        costs = np.zeros((2 * max_edits + 1, len(passage_starts)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                window[row : row + len(costs)]
                != self.codes.take(passage_starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for left, right in pairwise(next_costs):
                np.minimum(right, left + 1, out=right)
            np.copyto(costs, next_costs, where=row < lengths)
        return costs.min(0), text_starts + lengths + costs.argmin(0) - max_edits


class BenchmarkBlock:
    """A block of benchmark items, each indexed with the largest ``q`` for which the lemma requires at least ``q`` hits."""

    def __init__(self, items: list[tuple[int | None, str]], rule: MatchRule) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        self.passage_counts = {}
        self.padding = (
            max(rule.passage_chars, rule.long_passage_chars) * rule.edit_percent // 100
            + 1
        )
        normalised = normalise([text for _, text in items])
        items_by_q = defaultdict(list)
        for item_idx, (start, end) in enumerate(pairwise(normalised.offsets.tolist())):
            if end > start and normalised.codes[end - 1] == SPACE:
                end -= 1
            if end - start < max(rule.min_chars, 1):
                continue
            lengths = set(rule.lengths(end - start))
            q = min(
                MAX_Q,
                *(
                    (length + 1) // (length * rule.edit_percent // 100 + 2)
                    for length in lengths
                ),
            )
            items_by_q[q].append((item_idx, normalised.codes[start:end]))
            self.passage_counts[item_idx] = sum(
                end - start - length + 1 for length in lengths
            )
        self.indexes = [QGramIndex(group, q, rule) for q, group in items_by_q.items()]

    def matches(self, texts: list[str]) -> list[list[tuple[int | None, int, float]]]:
        """Return the ``item_id, edits, coverage`` matches for each text. Padding prevents matches across texts."""
        codes, _, offsets = normalise(texts)
        padded = np.insert(codes, np.repeat(offsets, self.padding), 0)
        starts = offsets + self.padding * np.arange(1, len(offsets) + 1)
        min_edits = defaultdict(dict)
        for index in self.indexes:
            for rows in index.search(padded):
                rows[:, -1] = np.searchsorted(starts, rows[:, -1]) - 1
                for item_idx, offset, length, edits, text_idx in rows.tolist():
                    passage_edits = min_edits[text_idx, item_idx]
                    passage_edits[offset, length] = min(
                        edits, passage_edits.get((offset, length), edits)
                    )
        results = [[] for _ in texts]
        for (text_idx, item_idx), passage_edits in min_edits.items():
            results[text_idx].append(
                (
                    self.item_ids[item_idx],
                    min(passage_edits.values()),
                    len(passage_edits) / self.passage_counts[item_idx],
                )
            )
        return results


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Return ``key, item_id, edits, coverage`` rows. The corpus is scanned once per block, without a shuffle."""
    if rule.passage_chars < 1 or not 0 <= rule.edit_percent < 100:
        raise ValueError(
            "passages need a character, and edit_percent must be from 0 to 99"
        )
    items_df = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    num_blocks = max(
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
        ),
        1,
    )

    def scan_block(block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()
        block = WorkerSingleton(
            documents.sparkSession,
            partial(BenchmarkBlock, rule=rule),
            list(map(tuple, block_items)),
        )
        matches_col = apply_text_kernel(
            lambda texts: block.get().matches(texts.to_pylist()), MATCHES_TYPE
        )
        matches_df = materialize(
            documents.select(row_key(), matches_col.alias("found")).select(
                "key", F.inline("found")
            )
        )
        block.destroy()
        return matches_df

    return reduce(DataFrame.union, map(scan_block, range(num_blocks)))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 500_000,
) -> DataFrame:
    """Report which ``item_id, text`` rows of ``benchmark`` each document contains.

    Null and empty texts on either side never match. Benchmark items are deduplicated, and items with a
    null id are treated as one item. Only about ``block_chars`` characters of the benchmark are collected
    and broadcast at a time. Duplicate documents and null ids are preserved, and other columns are ignored.
    An empty benchmark flags no documents, and empty input returns no rows.

    Returns:
        ``doc_id``, ``contaminated``, and ``matches`` sorted by ``item_id``. Each match has ``edits``, the
        minimum edit distance of any passage, and ``coverage``, the fraction of the item's passages matched.
    """
    matches_df = (
        _find_matches(documents, benchmark, rule, block_chars)
        .groupBy("key", "item_id")
        .agg(F.min("edits").alias("edits"), F.max("coverage").alias("coverage"))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("item_id", "edits", "coverage"))
            ).alias("matches")
        )
    )
    return skew_join(
        materialize(documents.select(row_key())), matches_df, "key", "left"
    ).selectExpr(
        "key.doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = 500_000,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    contaminated = materialize_with_size(
        _find_matches(documents, benchmark, rule, block_chars)
        .select("key.*")
        .distinct()
    )
    contaminated_keys = contaminated.view(
        contaminated.rows.select(F.struct("*").alias("key"))
    )
    return lookup_join(
        documents.select(row_key(), row_struct()), contaminated_keys, "key", "anti"
    ).select("row.*")
