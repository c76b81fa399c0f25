"""Grade documents using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each document a score ``z``. Ordered thresholds
divide the score range into grades: ``P(grade > grades[k]) = sigmoid(z - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import bounded_sample, apply_text_kernel
from starsift.llm.words import splitmix64, split_words, utf8_bytes

FEATURE_BITS = 18
FEATURES_TYPE = pa.struct(
    {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)

# Number of L-BFGS updates to retain, and the relative loss improvement at which the optimiser stops.
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-5


class SparseFeatures(NamedTuple):
    """Sparse matrix with one row per text. Row ``i`` has ``sizes[i]`` entries; ``slots`` holds their column indices."""

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        row_starts = np.cumsum(self.sizes) - self.sizes
        scores[non_empty] = np.add.reduceat(
            weights.take(self.slots) * self.values, row_starts[non_empty]
        )
        return scores

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.slots,
            np.repeat(row_weights, self.sizes) * self.values,
            2**FEATURE_BITS,
        )


@dataclass(frozen=True)
class OrdinalModel:
    """The observed ``grades`` in ascending order, the ``thresholds`` between them, and the shared ``weights``."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray


def _extract_features(texts: pa.Array) -> SparseFeatures:
    """Return log-scaled, L2-normalised hashed counts of words, their last bytes, and consecutive word repeats."""
    data, offsets = utf8_bytes(texts)
    words = split_words(data, offsets)
    word_rows = words.owners()
    repeat_rows = word_rows[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    hashes = np.concatenate(
        [
            words.hashes,
            splitmix64(data[words.ends - 1]),
            np.zeros(len(repeat_rows), np.uint64),
        ]
    )
    flat_indices = np.concatenate(
        [word_rows, word_rows, repeat_rows]
    ) << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(int)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, indices = np.divmod(flat_indices, 2**FEATURE_BITS)
    values = 1 + np.log(counts)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    return SparseFeatures(
        np.bincount(rows, minlength=len(texts)),
        indices.astype(np.int32),
        values.astype(np.float32),
    )


def _extract_feature_rows(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes, indices, values = _extract_features(texts)
    split_points = np.cumsum(sizes)[:-1]
    return list(
        zip(
            np.split(indices, split_points), np.split(values, split_points), strict=True
        )
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex function that is infinite outside its domain, using L-BFGS with backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= history[-1][2] / (history[-1][1] @ history[-1][1])
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - grad_diff @ direction / curvature) * step

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        grad_diff = trial[1] - gradient
        if loss - trial[0] <= TOLERANCE * loss or direction @ grad_diff <= 0:
            return params + direction
        history.append((direction, grad_diff, direction @ grad_diff))
        params, (loss, gradient) = params + direction, trial


def _fit_ordinal_regression(
    blocks: list[SparseFeatures], ranks: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the L2-penalised likelihood of the grade ``ranks``."""
    num_thresholds = ranks.max()
    block_ends = np.cumsum([len(block.sizes) for block in blocks])[:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bounds = np.concatenate([[-np.inf], params[:num_thresholds], [np.inf]])
        weights = params[num_thresholds:]
        if np.any(np.diff(bounds) <= 0):
            return np.inf, params
        scores = np.concatenate([block.times(weights) for block in blocks])
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        lower = bounds[ranks] - scores
        upper = bounds[ranks + 1] - scores
        lower_loss = np.logaddexp(0, lower)
        upper_loss = np.logaddexp(0, -upper)
        gap_factor = -np.expm1(lower - upper)
        grad_lower = 1 / gap_factor - np.exp(-lower_loss)
        grad_upper = np.exp(-upper_loss) - 1 / gap_factor
        grad_bounds = np.bincount(ranks, grad_lower, num_thresholds + 2) + np.bincount(
            ranks + 1, grad_upper, num_thresholds + 2
        )
        grad_weights = l2_penalty * weights
        for block, neg_grad_scores in zip(
            blocks, np.split(grad_lower + grad_upper, block_ends), strict=True
        ):
            grad_weights -= block.transposed_times(neg_grad_scores)
        loss = np.sum(lower_loss + upper_loss - np.log(gap_factor)) + l2_penalty / 2 * (
            weights @ weights
        )
        return loss, np.concatenate([grad_bounds[1:-1], grad_weights])

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    solution = _minimise_lbfgs(
        objective,
        np.concatenate(
            [
                np.log(cumulative_probs / (1 - cumulative_probs)),
                np.zeros(2**FEATURE_BITS),
            ]
        ),
    )
    return solution[:num_thresholds], solution[num_thresholds:]


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rated: int = 10_000,
    l2_penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a model to the integer grades of at most ``max_rated`` documents, sampled by hash.

    ``ratings`` has columns ``doc_id, grade``. Nulls and ids with no matching document are ignored. A document
    with multiple ratings gets its lowest grade, and an id with multiple texts uses the first in byte order.
    Training runs in a single task; only the fitted model is collected to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, labels = [], []
        for batch in batches:
            indices, values = batch["slots"], batch["values"]
            arrays = (
                indices.value_lengths(),
                indices.flatten().cast(pa.int64()),
                values.flatten(),
            )
            blocks.append(SparseFeatures(*(array.to_numpy() for array in arrays)))
            labels += batch["grade"].to_pylist()
        if labels:
            grades, ranks = np.unique(labels, return_inverse=True)
            thresholds, weights = _fit_ordinal_regression(blocks, ranks, l2_penalty)
            yield pa.record_batch(
                {"grades": [grades], "thresholds": [thresholds], "weights": [weights]}
            )

    lowest_grades = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    model_rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(bounded_sample(lowest_grades, max_rated)), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            F.col("grade").cast("long"),
            apply_text_kernel(_extract_feature_rows, FEATURES_TYPE).alias("features"),
        )
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .select("grade", "features.*")
        .mapInArrow(
            fit_partition,
            "grades ARRAY<BIGINT>, thresholds ARRAY<DOUBLE>, weights ARRAY<DOUBLE>",
        )
        .collect()
    )
    if not model_rows:
        return OrdinalModel([], [], np.zeros(2**FEATURE_BITS))
    return OrdinalModel(
        model_rows[0].grades, model_rows[0].thresholds, np.array(model_rows[0].weights)
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Grade every row without a shuffle. A null or empty text has no features and scores 0.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces no rows.

    Returns:
        ``doc_id``, the ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and
        ``kept``, which is true if that probability is at least ``min_probability``. A model fitted
        without any ratings returns null predictions and keeps every row.
    """
    scores = apply_text_kernel(
        lambda texts: _extract_features(texts).times(model.weights).tolist(),
        pa.float64(),
    )
    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col("score")))
            for threshold in model.thresholds
        ),
    ]
    if model.grades:
        increments = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            increment * prob
            for increment, prob in zip(increments, tail_probs, strict=True)
        )
        tail_probability = [*tail_probs, F.lit(0.0)][
            np.searchsorted(model.grades, min_grade)
        ]
    else:
        expected_grade = tail_probability = F.lit(None).cast("double")
    return documents.select("doc_id", scores.alias("score")).select(
        "doc_id",
        expected_grade.alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        F.coalesce(tail_probability >= min_probability, F.lit(True)).alias("kept"),
    )
