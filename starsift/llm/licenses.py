"""Detect licence notices using the Dice coefficient over word bigrams of normalised text.

Two multisets of ``a`` and ``b`` bigrams with ``s`` in common have the coefficient ``2s / (a + b)``. It can
reach a threshold ``t`` only if each multiset is at least ``t / (2 - t)`` times the size of the other. This
bound prunes most templates for a document and limits the passages compared with the remaining candidates.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.corpus import WorkerSingleton, apply_text_kernel
from starsift.llm.license_templates import build_default_templates
from starsift.llm.words import normalise, concat_ranges, split_words, hash_windows

NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "license": pa.string(),
            "dice": pa.float64(),
        }
    )
)

# Number of high hash bits the prefilter uses to quickly reject bigrams that appear in no template.
PREFILTER_BITS = 20


class Passage(NamedTuple):
    """Bigrams ``first`` through ``last`` of a text slice, of which ``shared`` also appear in the template."""

    first: int
    last: int
    template: int
    shared: int
    dice: float


class TemplateIndex:
    """Inverted index from each bigram to the templates that contain it."""

    def __init__(self, templates: Sequence[tuple[str, str]], percent: int) -> None:
        self.names = [name for name, _ in templates]
        self.percent = percent
        codes, _, offsets = normalise([text or "" for _, text in templates])
        words = split_words(codes, offsets)
        self.bags = [
            Counter(hash_windows(words.hashes[start:stop], 2).tolist())
            for start, stop in pairwise(words.offsets)
        ]
        self.sizes = np.array([bag.total() for bag in self.bags], np.int64)

        postings = sorted(
            (bigram, template_id, n)
            for template_id, bag in enumerate(self.bags)
            for bigram, n in bag.items()
        )
        self.bigrams, template_ids, counts = (
            np.array(postings, np.uint64).reshape(-1, 3).T.copy()
        )
        self.holders = template_ids.astype(np.int64)
        self.repeats = counts.astype(np.int64)
        self.sieve = np.zeros(2**PREFILTER_BITS, bool)
        self.sieve[self.bigrams >> 64 - PREFILTER_BITS] = True

    def notices(self, texts: list[str]) -> list[list[tuple[int, int, str, float]]]:
        """Return ``start, end, license, dice`` for the notices in each text."""
        codes, source_offsets, offsets = normalise(texts)
        words = split_words(codes, offsets)
        bigrams = hash_windows(words.hashes, 2)
        hit_positions = np.flatnonzero(self.sieve[bigrams >> 64 - PREFILTER_BITS])

        def to_notice(passage: Passage) -> tuple[int, int, str, float]:
            start = source_offsets[words.starts[passage.first]]
            end = source_offsets[words.ends[passage.last + 1] - 1] + 1
            return int(start), int(end), self.names[passage.template], passage.dice

        results = []
        for first, stop in pairwise(words.offsets):
            positions = hit_positions[
                np.searchsorted(hit_positions, first) : np.searchsorted(
                    hit_positions, stop - 1
                )
            ]
            hits = list(
                zip(positions.tolist(), bigrams[positions].tolist(), strict=True)
            )
            passages = []
            for template_id in self._candidates(bigrams[positions]):
                passages += _drop_overlapping_passages(
                    self._passages(template_id, hits), lambda passage: passage.dice
                )
            best_passages = _drop_overlapping_passages(
                passages, lambda passage: passage.shared * passage.dice
            )
            results.append([to_notice(passage) for passage in sorted(best_passages)])
        return results

    def _candidates(self, bigrams: np.ndarray) -> list[int]:
        """Return the ids of templates that share enough bigrams with the whole text to meet the lower size bound."""
        unique_bigrams, counts = np.unique(bigrams, return_counts=True)
        posting_starts = np.searchsorted(self.bigrams, unique_bigrams)
        posting_lengths = (
            np.searchsorted(self.bigrams, unique_bigrams, side="right") - posting_starts
        )
        posting_indices = concat_ranges(posting_starts, posting_lengths)
        overlap_counts = np.minimum(
            self.repeats[posting_indices], np.repeat(counts, posting_lengths)
        )
        shared = np.bincount(
            self.holders[posting_indices], overlap_counts, len(self.sizes)
        )
        return np.flatnonzero(
            (shared > 0) & (shared * (200 - self.percent) >= self.sizes * self.percent)
        ).tolist()

    def _passages(
        self, template_id: int, text_hits: list[tuple[int, int]]
    ) -> Iterator[Passage]:
        """Yield the best-scoring passage starting at each run of template bigrams, if it meets the Dice threshold."""
        bag = self.bags[template_id]
        size = int(self.sizes[template_id])
        max_length = size * (200 - self.percent) // self.percent
        hits = [(position, bigram) for position, bigram in text_hits if bigram in bag]
        for i, (first, _) in enumerate(hits):
            if i and hits[i - 1][0] == first - 1:
                continue
            counts = Counter()
            shared = 0
            best = Passage(first, first, template_id, 0, 0.0)
            for last, bigram in hits[i : i + max_length]:
                if last - first >= max_length:
                    break
                counts[bigram] += 1
                shared += counts[bigram] <= bag[bigram]
                if (dice := 2 * shared / (last - first + 1 + size)) > best.dice:
                    best = Passage(first, last, template_id, shared, dice)
            if best.dice >= self.percent / 100:
                yield best


def _drop_overlapping_passages(
    passages: Iterable[Passage], score_fn: Callable[[Passage], float]
) -> Iterator[Passage]:
    covered_positions = set()
    for passage in sorted(
        passages,
        key=lambda passage: (-score_fn(passage), passage.template, passage.first),
    ):
        positions = range(passage.first, passage.last + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield passage


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice_percent: int = 80,
) -> DataFrame:
    """Return ``doc_id, notices`` for every row, without a shuffle. Null or empty text gives an empty list.

    Notices may appear anywhere and span lines; case, punctuation and comment markers are ignored. Each
    notice is a ``start, end, license, dice`` struct with offsets in code points, listed in text order.
    Overlapping matches are resolved by the highest product of shared bigrams and Dice coefficient, with
    ties going to the earlier template. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.

    Args:
        templates: ``license, text`` pairs, defaulting to :func:`build_default_templates`. Templates with
            fewer than two words never match.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("min_dice_percent must be from 1 to 100")
    resolved_templates = (
        build_default_templates() if templates is None else list(map(tuple, templates))
    )
    index = WorkerSingleton(
        documents.sparkSession,
        partial(TemplateIndex, percent=min_dice_percent),
        resolved_templates,
    )
    notices_col = apply_text_kernel(
        lambda texts: index.get().notices(texts.to_pylist()), NOTICES_TYPE
    )
    return documents.select("doc_id", notices_col.alias("notices"))
