"""Exact Jaccard similarity join on word shingles, with prefix filtering under multiple global orderings.

Under any global ordering of shingles, two sets with similarity ``t`` or more share at least one of the
first ``n - ceil(t * n) + 1`` shingles of each. Since this holds for every ordering, several prefix filters
can be combined without false negatives (Rong et al., IEEE TKDE 2013). The orderings used here are:

1. by hash, to prune sets whose prefix has too few shingles in common with other sets;
2. by ascending frequency, which puts boilerplate last; these prefixes are joined to generate candidates;
3. by additional hashes, each giving a filter that a candidate must pass before it is verified.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import (
    apply_text_kernel,
    row_key,
    materialize_and_clean_shuffle,
    row_struct,
)
from starsift.llm.words import splitmix64, split_words, utf8_bytes, hash_windows
from starsift.operators.graph.components import connected_components
from starsift.plans.scratch import materialize_with_size, release_materialized
from starsift.plans.skew import HotKeys, lookup_join, skew_join, tiled_join
from starsift.sources.tables import empty_table

SHINGLES_TYPE = pa.list_(pa.int64())
SKETCH_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": SHINGLES_TYPE,
        "spare": pa.int64(),
    }
)

# The hash-ordered prefix is extended by size // this value, and its required overlap grows accordingly.
EXTRA_PREFIX_DIVISOR = 20

# Shingles that occur in at most this many sets are treated as equally rare, avoiding a frequency lookup.
SMALL_POSTING_LIST_SIZE = 8

# Pivot rounds continue while the unresolved pairs per posting exceed PAIRS_PER_POSTING
# and each round resolves at least the fraction MIN_PROGRESS of them.
PAIRS_PER_POSTING = 32
MIN_PROGRESS = 0.1

# Selects the representative document of a group: lowest id, nulls last.
MIN_KEY_EXPR = "min(struct(key.doc_id IS NULL, key)).key AS key"


@dataclass(frozen=True)
class SimilarityRule:
    """Match documents whose ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle becomes a
    single shingle; a text without words has none and never matches. ``filter_orders`` is the number of
    additional hash orderings; it affects performance only, never the result.
    """

    words: int = 5
    percent: int = 80
    filter_orders: int = 2

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text, sorted by hash."""
        words = split_words(*utf8_bytes(pc.ascii_lower(texts)))
        shingles = splitmix64(hash_windows(words.hashes, self.words)).view(np.int64)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop == start:
                yield shingles[:0]
            elif stop - start < self.words:
                yield splitmix64(
                    hash_windows(words.hashes[start:stop], stop - start)
                ).view(np.int64)
            else:
                doc_shingles = np.sort(shingles[start : stop - self.words + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]

    def sketch(self, shingles: np.ndarray) -> tuple[int, bytes, np.ndarray, int]:
        """Return a set's size, fingerprint, hash-ordered prefix and maximum number of unshared prefix shingles.

        Prefixes of similar sets that are extended by ``e`` share ``e + 1`` shingles (Wang, Li and Feng,
        SIGMOD 2012). A matching set is at least as large as the minimum overlap, which gives a lower
        bound on its extension.
        """
        size = len(shingles)
        min_overlap = -(-size * self.percent // 100)
        prefix = shingles[: size - min_overlap + 1 + size // EXTRA_PREFIX_DIVISOR]
        max_unshared = len(prefix) - 1 - min_overlap // EXTRA_PREFIX_DIVISOR
        return size, xxhash.xxh3_128_digest(shingles.tobytes()), prefix, max_unshared

    def is_enough(self, overlap_expr: str) -> str:
        """Return a SQL predicate for whether sets of ``size_a`` and ``size_b`` with this overlap meet the threshold."""
        return f"100 * {overlap_expr} >= {self.percent} * (size_a + size_b - {overlap_expr})"


def _deduplicate_shingle_sets(
    documents: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, size, fingerprint`` for every row, and a table of the distinct non-empty shingle sets.

    Each set has a ``set_id``, the ``key`` of its representative document, and ``is_alone``, which is true
    if the hash-ordered prefix filter already rules out any match with another set.
    """
    sketch = apply_text_kernel(
        lambda texts: list(map(rule.sketch, rule.shingle_sets(texts))), SKETCH_TYPE
    )
    sketched_docs = documents.select(row_key(), sketch.alias("sketch"))
    sketches = materialize_and_clean_shuffle(
        sketched_docs.selectExpr(
            "key", "sketch.*", "monotonically_increasing_id() AS set_id"
        )
    )
    unshared_counts = _count_unshared_shingles(
        _count_shingle_frequencies(sketches, "prefix")
    )
    doc_fingerprints = materialize_and_clean_shuffle(
        sketches.join(unshared_counts, "set_id", "left").selectExpr(
            "key",
            "size",
            "fingerprint",
            "set_id",
            "nvl(unshared, 0) > spare AS is_alone",
        )
    )
    release_materialized(sketches)
    distinct_sets = (
        doc_fingerprints.filter("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("set_id").alias("set_id"),
            F.expr(MIN_KEY_EXPR),
            F.bool_or("is_alone").alias("is_alone"),
        )
    )
    return doc_fingerprints.select(
        "key", "size", "fingerprint"
    ), materialize_and_clean_shuffle(distinct_sets)


def _count_shingle_frequencies(sets: DataFrame, column: str) -> DataFrame:
    """Return each shingle in ``column`` with the number of sets containing it (``crowd``) and their lowest id."""
    postings = sets.select("set_id", F.explode(column).alias("shingle"))
    return postings.groupBy("shingle").agg(
        F.count("*").alias("crowd"), F.min("set_id").alias("set_id")
    )


def _count_unshared_shingles(frequencies: DataFrame) -> DataFrame:
    return (
        frequencies.filter("crowd = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unshared"))
    )


def _build_prefix_index(
    documents: DataFrame, distinct_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``set_id, size, unshared, shingles`` and the prefixes of each set that may have a match.

    ``prefix`` is ordered by ascending frequency, and ``filters`` holds one prefix per additional hash ordering.
    """
    candidate_docs = (
        documents.select(row_key(), "text")
        .dropDuplicates(["key"])
        .join(distinct_sets.filter("NOT is_alone"), "key")
    )
    shingles = apply_text_kernel(
        lambda texts: list(rule.shingle_sets(texts)), SHINGLES_TYPE
    )
    shingle_sets = materialize_and_clean_shuffle(
        candidate_docs.select("set_id", shingles.alias("shingles"))
    )

    # A single pass over the frequencies yields one row per frequent shingle and one per set with unshared shingles.
    counts = materialize_and_clean_shuffle(
        _count_shingle_frequencies(shingle_sets, "shingles")
        .filter(f"crowd = 1 OR crowd > {SMALL_POSTING_LIST_SIZE}")
        .selectExpr(
            "if(crowd = 1, set_id, NULL) AS set_id",
            "if(crowd = 1, NULL, shingle) AS shingle",
            "crowd",
        )
        .groupBy("set_id", "shingle")
        .agg(F.sum("crowd").alias("tally"))
    )
    unshared_counts = counts.filter("set_id IS NOT NULL").selectExpr(
        "set_id", "tally AS unshared"
    )
    frequent_shingles = materialize_with_size(
        counts.filter("set_id IS NULL").selectExpr("shingle", "tally AS crowd")
    )
    frequent_by_set = (
        lookup_join(
            shingle_sets.select("set_id", F.explode("shingles").alias("shingle")),
            frequent_shingles,
            "shingle",
        )
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(crowd, shingle))).shingle AS common")
        )
    )

    prefix_length = f"size - (size * {rule.percent} + 99) div 100 + 1"
    filter_exprs = (
        f"slice(sort_array(transform(shingles, shingle -> xxhash64({seed}, shingle))), 1, {prefix_length})"
        for seed in range(rule.filter_orders)
    )
    index = materialize_and_clean_shuffle(
        shingle_sets.join(unshared_counts, "set_id", "left")
        .selectExpr(
            "set_id",
            "shingles",
            "bigint(size(shingles)) AS size",
            "nvl(unshared, 0) AS unshared",
        )
        .filter(f"100 * (size - unshared) >= {rule.percent} * size")
        .join(frequent_by_set, "set_id", "left")
        .selectExpr(
            "* EXCEPT (common)",
            f"slice(nvl(array_except(shingles, common) || common, shingles), 1, {prefix_length}) AS prefix",
            f"CAST(array({', '.join(filter_exprs)}) AS ARRAY<ARRAY<BIGINT>>) AS filters",
        )
    )
    release_materialized(shingle_sets, counts, frequent_shingles.rows)
    return index


def _build_postings(index: DataFrame) -> DataFrame:
    """Explode prefixes into postings. ``reach`` is the set's maximum overlap if no earlier shingle is shared."""
    return index.selectExpr(
        "set_id", "size", "unshared", "posexplode(prefix) AS (place, shingle)"
    ).selectExpr(
        "shingle",
        "set_id",
        "size",
        "unshared",
        "size - greatest(place, unshared) AS reach",
        "set_id AS label",
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(
        *(name if name == "shingle" else f"{name}_{suffix}" for name in df.columns)
    )


def _verify_pairs(
    pairs: DataFrame, index: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the pairs that pass the additional prefix filters and meet the threshold, with their ``jaccard``.

    ``pairs`` must already be materialized.
    """
    shingle_sets = index.select("set_id", "size", "filters", "shingles")
    hot_keys = HotKeys.of(pairs, "set_id_a", "set_id_b")
    return (
        hot_keys.join(
            hot_keys.join(pairs, _add_column_suffix(shingle_sets, "a"), "set_id_a"),
            _add_column_suffix(shingle_sets, "b"),
            "set_id_b",
        )
        .filter(
            "forall(zip_with(filters_a, filters_b, (a, b) -> arrays_overlap(a, b)), passed -> passed)"
        )
        .selectExpr(
            "*",
            "explode(array(bigint(size(array_intersect(shingles_a, shingles_b))))) AS overlap",
        )
        .filter(rule.is_enough("overlap"))
        .selectExpr(
            "set_id_a", "set_id_b", "overlap / (size_a + size_b - overlap) AS jaccard"
        )
    )


def _candidates(
    left: DataFrame, right: DataFrame, condition: str, rule: SimilarityRule
) -> DataFrame:
    """Join postings on shingle and return the distinct set pairs whose overlap bound meets the threshold."""
    joined = tiled_join(
        _add_column_suffix(left, "a"), _add_column_suffix(right, "b"), "shingle"
    ).filter(condition)
    return (
        joined.filter(rule.is_enough("least(reach_a, reach_b)"))
        .select("set_id_a", "set_id_b")
        .distinct()
    )


def _generate_pivot_pairs(
    postings: DataFrame, priority_expr: str, rule: SimilarityRule
) -> DataFrame:
    """Pair each set with at most one of its shingles' pivots, choosing the lowest by ``priority_expr``."""
    pivot_agg = F.expr(
        f"min(struct({priority_expr} AS priority, set_id, size, reach, label)) AS pivot"
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(pivot_agg, F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    return (
        skew_join(
            _add_column_suffix(postings, "a"),
            _add_column_suffix(pivots.select("shingle", "pivot.*"), "b"),
            "shingle",
        )
        .filter(f"label_a != label_b AND {rule.is_enough('least(reach_a, reach_b)')}")
        .groupBy("set_id_a")
        .agg(F.expr("min(struct(priority_b, set_id_b)).set_id_b AS set_id_b"))
    )


def _find_cross_group_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of shingles that occur in more than one group.

    ``home`` is the group with the most postings for the shingle, and ``strangers`` is the number of the
    shingle's postings outside that group.
    """
    dominant_groups = (
        postings.groupBy("shingle", "label")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, label)).label AS home"),
            F.expr("sum(count) - max(count) AS strangers"),
        )
    )
    return materialize_and_clean_shuffle(
        skew_join(postings, dominant_groups.filter("strangers > 0"), "shingle")
    )


def _find_components(index: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``set_id, component`` for the sets that have at least one match.

    Sets already known to be connected need no comparison, so each set is first compared with a single
    pivot, which connects a cluster of near-duplicates in linear time. This repeats with different pivots
    while it makes enough progress. All remaining cross-group candidate pairs are then verified, so no
    edge between two groups is missed.
    """
    postings = _build_postings(index)
    unresolved_pairs = math.inf
    edges = empty_table(index.sparkSession, "set_id_a BIGINT, set_id_b BIGINT")
    previous_tables = []
    for iteration in count():
        pairs = materialize_and_clean_shuffle(
            _generate_pivot_pairs(
                postings,
                f"xxhash64({iteration}, set_id)" if iteration else "unshared",
                rule,
            )
        )
        components = connected_components(
            edges.union(_verify_pairs(pairs, index, rule).drop("jaccard"))
        )
        component_lookup = materialize_with_size(components.toDF("set_id", "component"))
        labelled = lookup_join(postings, component_lookup, "set_id", "left").withColumn(
            "label", F.nvl("component", "label")
        )
        cross_group_postings = _find_cross_group_postings(
            labelled.select(*postings.columns)
        )
        release_materialized(pairs, *previous_tables)
        previous_tables = [component_lookup.rows, cross_group_postings]
        edges = component_lookup.rows
        postings = cross_group_postings.select(*postings.columns)
        previous_unresolved = unresolved_pairs
        num_postings, unresolved_pairs = cross_group_postings.selectExpr(
            "count(*)", "nvl(sum(double(strangers)), 0)"
        ).first()
        if (
            unresolved_pairs <= PAIRS_PER_POSTING * num_postings
            or unresolved_pairs > (1 - MIN_PROGRESS) * previous_unresolved
        ):
            break

    cross_group_condition = "label_b = home_b OR label_a < label_b"
    pairs = materialize_and_clean_shuffle(
        _candidates(
            cross_group_postings.filter("label != home"),
            cross_group_postings,
            cross_group_condition,
            rule,
        )
    )
    edges = edges.union(_verify_pairs(pairs, index, rule).drop("jaccard"))
    return connected_components(edges).toDF("set_id", "component")


def _assign_groups(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``key, size, first`` for every row, where ``first`` is the key of its group's representative."""
    doc_fingerprints, distinct_sets = _deduplicate_shingle_sets(documents, rule)
    index = _build_prefix_index(documents, distinct_sets, rule)
    members = materialize_and_clean_shuffle(
        distinct_sets.join(_find_components(index, rule), "set_id")
    )
    release_materialized(index)
    representatives = (
        members.groupBy("component")
        .agg(F.expr(MIN_KEY_EXPR))
        .toDF("component", "first")
    )
    matched_sets = skew_join(members, representatives, "component").select(
        "fingerprint", "first"
    )
    set_representatives = distinct_sets.join(
        matched_sets, "fingerprint", "left"
    ).selectExpr("fingerprint", "nvl(first, key) AS first")
    return skew_join(
        doc_fingerprints, set_representatives, "fingerprint", "left"
    ).selectExpr("key", "size", "nvl(first, key) AS first")


def find_duplicate_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row, labelling each connected component by its lowest id.

    A null text or one without words has no shingles and forms a singleton group. Rows with a null id are
    matched like any other; ``component_id`` is null only if the group has no non-null id. Rows with the same
    id but different text are separate documents, and duplicate rows are preserved in the output. Other
    columns are ignored, and empty input produces no rows.
    """
    return _assign_groups(documents, rule).selectExpr(
        "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_duplicate_groups`, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    representative_keys = materialize_and_clean_shuffle(
        _assign_groups(documents, rule).filter("key = first").select("key").distinct()
    )
    distinct_docs = documents.select(row_key(), row_struct()).dropDuplicates(["key"])
    return distinct_docs.join(representative_keys, "key", "semi").select("row.*")


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return every matching pair of distinct shingle sets as ``doc_id_a <= doc_id_b`` and ``jaccard`` similarity.

    Documents with identical shingle sets are represented by their lowest id. The number of pairs is quadratic
    in the size of a near-duplicate cluster; :func:`find_duplicate_groups` avoids enumerating them.
    """
    _, distinct_sets = _deduplicate_shingle_sets(documents, rule)
    index = _build_prefix_index(documents, distinct_sets, rule)
    postings = _build_postings(index)
    pairs = materialize_and_clean_shuffle(
        _candidates(postings, postings, "set_id_a < set_id_b", rule)
    )
    matches = materialize_and_clean_shuffle(_verify_pairs(pairs, index, rule))
    release_materialized(pairs, index)
    for side in "ab":
        matches = skew_join(
            matches,
            _add_column_suffix(distinct_sets.select("set_id", "key"), side),
            f"set_id_{side}",
        )
    return matches.selectExpr(
        "least(key_a, key_b).doc_id AS doc_id_a",
        "greatest(key_a, key_b).doc_id AS doc_id_b",
        "jaccard",
    )
