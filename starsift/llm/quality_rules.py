"""Quality rules based on count heuristics and the likelihood ratio of trusted text to the raw corpus.

Unigrams and bigrams are hashed into buckets, and one multinomial is fitted to the trusted documents
and another to the whole corpus (Xie et al., NeurIPS 2023). A document's score is its log-likelihood
ratio under the two, normalised by length. Only built-in SQL expressions are used.
"""

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import bounded_sample, row_struct, sanitize_text

# Word delimiters, and the characters that count as symbols.
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Base rules: a minimum word count, and a maximum percentage of words in repeated word windows.
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Weights are fixed-point integers (thousandths of a nat), so sums do not depend on the order of addition.
WEIGHT_SCALE = 1000

# Pseudocounts per bucket for smoothing the trusted multinomial, distributed by corpus frequency.
PRIOR_PER_BUCKET = 1

# Number of zero-weight n-grams added to every text's length, which stabilises the scores of short texts.
NEUTRAL_NGRAMS = 40

# One in this many trusted documents is held out of the multinomial to tune the threshold.
HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket weights and the minimum score to keep a document. The bucket count must be a power of two."""

    weights: tuple[int, ...]
    threshold: float = -math.inf

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + term(value)
    )


def _replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. Chained literal replacements work on bytes, several times faster than a regex."""
    return reduce(
        lambda result, character: F.replace(
            result, F.lit(character), F.lit(replacement)
        ),
        characters,
        text,
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_replace_chars(text, WHITESPACE[1:], " "), " "), "")


def _hash_bigram(word_hash: Column, next_hash: Column, bits: int) -> Column:
    """Combine two word hashes, with the first word's bucket in the low ``bits`` and the bigram's in the next ``bits``."""
    return word_hash.bitwiseXOR(F.shiftleft(next_hash, bits))


def _extract_buckets(bigram_hash: Column, bits: int) -> list[Column]:
    return [
        part.bitwiseAND(2**bits - 1)
        for part in (bigram_hash, F.shiftright(bigram_hash, bits))
    ]


def _hash_bigrams(words: Column, bits: int) -> Column:
    """Return one bigram hash per word. The last word is paired with a null, which also has a hash."""
    hashes = F.transform(
        F.array_append(words, F.lit(None).cast("string")), lambda word: F.xxhash64(word)
    )

    def combine_adjacent(word_hashes: Column) -> Column:
        current_hashes, next_hashes = (
            F.slice(word_hashes, start, F.size(words)) for start in (1, 2)
        )
        return F.zip_with(
            current_hashes,
            next_hashes,
            lambda word_hash, next_hash: _hash_bigram(word_hash, next_hash, bits),
        )

    return _let(hashes, combine_adjacent)


def _count_repeated_words(bigram_hashes: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Windows are compared by 64-bit hashes."""

    def hash_window(bigram_hash: Column, start: Column) -> Column:
        shifted_hashes = (
            F.shiftleft(F.get(bigram_hashes, start + offset), offset)
            for offset in range(2, WINDOW_WORDS - 1)
        )
        return reduce(
            lambda left, right: left.bitwiseXOR(right), shifted_hashes, bigram_hash
        )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, index - 1).window,
                F.get(sorted_entries, index + 1).window,
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return _total(gaps, lambda gap: F.least(gap, F.lit(WINDOW_WORDS)))

    def count_repeats(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, index: F.struct(
                window.alias("window"), index.alias("start")
            ),
        )
        repeated_word_count = _let(
            _let(F.sort_array(entries), find_repeated_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), repeated_word_count
        ).otherwise(0)

    windows = F.transform(
        F.slice(bigram_hashes, 1, F.size(bigram_hashes) - (WINDOW_WORDS - 1)),
        hash_window,
    )
    return F.when(
        F.size(bigram_hashes) > WINDOW_WORDS, _let(windows, count_repeats)
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return _let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _score(bigram_hashes: Column, model: LikelihoodRatioModel) -> Column:
    weights = F.split(F.lit(",".join(map(str, model.weights))), ",").cast(
        "array<bigint>"
    )
    log_ratio = _total(
        bigram_hashes,
        lambda bigram_hash: add(
            *(
                F.get(weights, bucket.cast("int"))
                for bucket in _extract_buckets(bigram_hash, model.bits)
            )
        ),
    )
    return log_ratio / (WEIGHT_SCALE * (2.0 * F.size(bigram_hashes) + NEUTRAL_NGRAMS))


def _evaluate_rules(
    documents: DataFrame, model: LikelihoodRatioModel, passthrough_col: Column | str
) -> DataFrame:
    """Return ``passthrough_col`` with the metrics and rule results. A generator computes the metrics once per row."""

    def build_metrics(text: Column, words: Column, bigram_hashes: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(_replace_chars(text, SYMBOLS, "")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(bigram_hashes),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, _score(bigram_hashes, model).alias("log_ratio"))

    def compute_from_text(text: Column) -> Column:
        def compute_from_words(words: Column) -> Column:
            return _let(
                _hash_bigrams(words, model.bits),
                lambda bigram_hashes: build_metrics(text, words, bigram_hashes),
            )

        return _let(_words(text), compute_from_words)

    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        documents.select(
            passthrough_col,
            F.inline(F.transform(F.array(sanitize_text()), compute_from_text)),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= model.threshold)
        )
    )


def fit_likelihood_ratio(
    documents: DataFrame,
    labels: DataFrame,
    bucket_bits: int = 15,
    max_labels: int = 200_000,
    false_reject_cost: float = 4.0,
    threshold: float | None = None,
) -> LikelihoodRatioModel:
    """Count the n-grams of all ``documents`` and of the trusted subset in one pass, then tune the threshold.

    Args:
        labels: ``doc_id, trusted``. Nulls are ignored, and a document with conflicting labels is untrusted.
        bucket_bits: n-grams are hashed into ``2**bucket_bits`` buckets.
        max_labels: maximum number of labelled documents to use. Their ids are broadcast.
        false_reject_cost: cost of rejecting a trusted document, relative to keeping an untrusted one.
        threshold: a fixed threshold. By default it is chosen to minimise misclassification cost on held-out
            labels; if no threshold does better than keeping them all, only the base rules reject documents.
    """
    labels_by_doc = labels.select("doc_id", "trusted").dropna().groupBy("doc_id")
    sample = bounded_sample(
        labels_by_doc.agg(F.bool_and("trusted").alias("trusted")), max_labels
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left"
    )
    in_target = F.col("trusted") & (F.pmod(F.xxhash64("doc_id"), HOLDOUT_MODULUS) > 0)

    bigram_hash = _hash_bigram(
        F.xxhash64("word"), F.xxhash64(F.get("words", F.col("place") + 1)), bucket_bits
    )
    counts = (
        labelled.select(
            in_target.alias("in_target"),
            F.explode(F.array(_words(sanitize_text()))).alias("words"),
        )
        .selectExpr("*", "posexplode(words) AS (place, word)")
        .select("in_target", bigram_hash.alias("pair"))
        .select(
            "in_target",
            F.explode(F.array(*_extract_buckets(F.col("pair"), bucket_bits))).alias(
                "bucket"
            ),
        )
        .groupBy("bucket")
        .agg(F.count_if("in_target").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    target_total = sum(row.target for row in counts)
    raw_total = sum(row.raw for row in counts)
    prior = PRIOR_PER_BUCKET * 2**bucket_bits
    weights = [0] * 2**bucket_bits
    for bucket, target_count, raw_count in counts:
        ratio = (target_count * raw_total / raw_count + prior) / (target_total + prior)
        weights[bucket] = round(WEIGHT_SCALE * math.log(ratio))

    model = LikelihoodRatioModel(tuple(weights))
    if threshold is None:
        held_out = labelled.filter(F.isnotnull("trusted") & ~in_target)
        threshold = _find_min_cost_threshold(
            _evaluate_rules(held_out, model, "trusted"), false_reject_cost
        )
    return replace(model, threshold=threshold)


def _find_min_cost_threshold(held_out: DataFrame, false_reject_cost: float) -> float:
    """Return the midpoint between adjacent scores that minimises misclassification cost, taking the lowest on ties."""
    quantized_score = F.floor(F.col("log_ratio") * WEIGHT_SCALE)
    costs = Counter()
    for score, trusted, num_docs in (
        held_out.filter("NOT base_failed")
        .groupBy(quantized_score, "trusted")
        .count()
        .collect()
    ):
        costs[score] += num_docs * (false_reject_cost if trusted else -1)
    scores = sorted(costs)
    candidate_thresholds = [
        (low + 1 + high) / (2 * WEIGHT_SCALE) for low, high in pairwise(scores)
    ]
    return min(
        [
            (0, -math.inf),
            *zip(
                accumulate(map(costs.get, scores[:-1])),
                candidate_thresholds,
                strict=True,
            ),
        ]
    )[1]


def apply_quality_rules(documents: DataFrame, model: LikelihoodRatioModel) -> DataFrame:
    """Compute metrics and rule results for every row without a shuffle. A null or empty text has no words and fails.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
        ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line; ``n_repeat_words``, the
        number of words in repeated five-word windows; the score ``log_ratio``; ``base_failed``; and
        ``kept``, which is true if the base rules pass and the score is at or above the threshold.
    """
    return _evaluate_rules(documents, model, "doc_id")


def filter_quality_documents(
    documents: DataFrame, model: LikelihoodRatioModel
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with all their original columns."""
    return (
        _evaluate_rules(documents, model, row_struct()).filter("kept").select("row.*")
    )
