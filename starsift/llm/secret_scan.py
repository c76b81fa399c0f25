"""Detect secrets using known patterns and a model that distinguishes random strings from identifiers.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long run of key characters is flagged as a secret if it is much more likely
under the first chain than under the second.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import bounded_sample, apply_text_kernel, sanitize_text
from starsift.llm.words import concat_ranges

# Known secret kinds, each as (regex, capture group, minimum length of that group).
KNOWN_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SECRET_KINDS = (*KNOWN_PATTERNS, "random")
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Characters used in keys and identifiers, grouped by class. The space is the start-of-string state.
CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
)
ALPHABET = "".join(CHARACTER_CLASSES)
BYTE_TO_STATE = bytes(max(ALPHABET.find(chr(byte)), 0) for byte in range(256))

# Interpolation weight of the class-level estimate in each transition probability.
CLASS_SMOOTHING = 0.2

# Alphabets commonly used to encode keys.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words common in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account adapter add array async attribute backup base block buffer build byte cache
    callback check class click client close column command config connection context copy count create
    data debug default delete display document download element error event exception execute factory
    field file filter find format function get group handler hash header helper http image index input
    item job json key layout length library line link list load lock log manager map max message method
    module name network next node number object offset open option output package parse path policy
    process property proxy public query queue read remove request response result row schema security
    server service session set size socket source start state string subject sync system table task
    test text thread timeout type update user util value version view window worker wrapper write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Classifier that distinguishes random strings from ordinary identifiers.

    ``log_ratios[a, b]`` is the log-likelihood ratio of ``b`` following ``a`` in a random string versus an
    identifier. A run of key characters is reported if it is at least ``min_length`` long, contains a
    letter, and has a total log-likelihood ratio of at least ``threshold``.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    threshold: float = 8.0

    def random_runs(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end, in code points, of each run classified as random."""
        states = np.frombuffer(
            text.encode("ascii", "replace").translate(BYTE_TO_STATE), np.uint8
        )
        run_bounds = np.flatnonzero(
            np.diff(states > 0, prepend=False, append=False)
        ).reshape(-1, 2)
        starts, ends = run_bounds[
            run_bounds[:, 1] - run_bounds[:, 0] >= self.min_length
        ].T
        if not len(starts):
            return []
        lengths = ends - starts
        run_offsets = np.cumsum(lengths) - lengths
        current = states[concat_ranges(starts, lengths)]
        previous = np.roll(current, 1)
        previous[run_offsets] = 0
        scores = np.add.reduceat(self.log_ratios[previous, current], run_offsets)
        is_random = (scores >= self.threshold) & (
            np.minimum.reduceat(current, run_offsets) < ALPHABET.index("0")
        )
        return list(
            zip(starts[is_random].tolist(), ends[is_random].tolist(), strict=True)
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both chains on all ``value, is_random`` rows. Only transition counts are collected to the driver.

    Rows with a null are ignored. With no samples, the chains are identical and the model reports nothing.
    """
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), "value"), f"[^{re.escape(ALPHABET)}]", " "
    )
    transitions = F.explode(
        F.regexp_extract_all(normalised, F.lit("(?=(.[^ ]))"), 1)
    ).alias("pair")
    bigrams = samples.filter("is_random IS NOT NULL").select("is_random", transitions)
    counts = np.zeros((2, len(ALPHABET), len(ALPHABET)))
    for is_random, (prev_char, next_char), count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), ALPHABET.index(prev_char), ALPHABET.index(next_char)] = (
            count
        )
    return RandomnessModel(
        np.log(
            _estimate_transition_probabilities(counts[1])
            / _estimate_transition_probabilities(counts[0])
        )
    )


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate character transition probabilities, with backoff to character-class transitions."""
    membership = np.array(
        [[char in chars for chars in CHARACTER_CLASSES] for char in ALPHABET], float
    )
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(1, keepdims=True))
        @ (membership / membership.sum(0)).T
    )
    char_probs = (counts + class_probs) / (counts.sum(1, keepdims=True) + 1)
    return (1 - CLASS_SMOOTHING) * char_probs + CLASS_SMOOTHING * class_probs


def bootstrap_samples(
    documents: DataFrame, max_documents: int = 500, generated: int = 20_000
) -> DataFrame:
    """Generate labelled ``value, is_random`` training samples for an unlabelled corpus.

    Real keys should not be stored as training data, and are not needed: keys are uniform draws from a few
    alphabets, so they can be synthesised. The negative samples are words from up to ``max_documents``
    documents, identifiers built from common code words in the usual naming conventions, and placeholders
    such as ``xxxx``. ``generated`` is both the number of keys and the combined number of identifiers and
    placeholders.
    """

    def choose_by_hash(options: list[Column]) -> Column:
        return F.array(*options)[F.pmod(F.xxhash64("id"), len(options))]

    def sample_key_char(position: Column) -> Column:
        return F.substr(
            "alphabet",
            F.pmod(F.xxhash64("id", position), F.length("alphabet")) + 1,
            F.lit(1),
        )

    def sample_code_word(position: Column) -> Column:
        return F.split(F.lit(" ".join(CODE_WORDS)), " ")[
            F.pmod(F.xxhash64("id", position), len(CODE_WORDS))
        ]

    def build_string(
        count: int, make_part: Callable[[Column], Column], separator: str
    ) -> Column:
        return F.array_join(
            F.transform(F.sequence(F.lit(1), F.lit(count)), make_part), separator
        )

    seed_rows = documents.sparkSession.range(generated).withColumns(
        {
            "alphabet": choose_by_hash([F.lit(chars) for chars in KEY_ALPHABETS]),
            "name": build_string(3, sample_code_word, " "),
        }
    )
    negative_exprs = [
        *(f"replace(name, ' ', '{separator}')" for separator in ("", "_", "-", "/")),
        "upper(replace(name, ' ', '_'))",
        "replace(initcap(name), ' ')",
        "left(name, 1) || substr(replace(initcap(name), ' '), 2)",
        "replace(initcap(name), ' ') || id % 100",
        "replace(initcap(name), ' ', id % 65)",
        "replace(name, ' ', '_') || '_' || id % 2100",
        "repeat(substr(alphabet, id % length(alphabet) + 1, 1), 16)",
        "concat_ws('/', id % 2100, id % 13, replace(name, ' ', '-'))",
    ]
    texts = bounded_sample(
        documents.select("doc_id", sanitize_text().alias("text")), max_documents
    )
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Z]?[a-z]{4,}\b"), 0)).alias(
            "word"
        )
    )
    word_samples = words.distinct().selectExpr(
        "if(pmod(xxhash64(word), 4) = 0, upper(word), word)", "false"
    )
    return (
        seed_rows.select(
            build_string(24, sample_key_char, "").alias("value"),
            F.lit(True).alias("is_random"),
        )
        .union(
            seed_rows.select(
                choose_by_hash([F.expr(expr) for expr in negative_exprs]), F.lit(False)
            )
        )
        .union(word_samples)
    )


def _find_spans(
    texts: pa.Array, model: RandomnessModel
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield each text with its secret spans, using Arrow's fast regex matching as a prefilter for each pattern."""
    matchers = [
        (
            kind,
            re.compile(pattern, re.ASCII),
            group,
            min_length,
            pc.match_substring_regex(texts, pattern).to_pylist(),
        )
        for kind, (pattern, group, min_length) in KNOWN_PATTERNS.items()
    ]
    for text_index, text in enumerate(texts.to_pylist()):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length, has_match in matchers
            if has_match[text_index]
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        spans += [("random", start, end) for start, end in model.random_runs(text)]
        yield text, sorted(spans, key=lambda span: span[1])


def scan_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``doc_id, spans`` for each row; null or empty text yields an empty list.

    Each span is ``kind, start, end`` in code points, with an exclusive end. Spans of one kind are leftmost,
    non-overlapping matches, but different kinds may report the same secret. Spans are sorted by start, with
    ties in ``SECRET_KINDS`` order. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    spans = apply_text_kernel(
        lambda texts: [text_spans for _, text_spans in _find_spans(texts, model)],
        SPANS_TYPE,
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping secret spans with one ``placeholder``, keeping all rows and columns.

    Text without secrets, including null text, is left unchanged.
    """

    def redact(text: str, spans: list[tuple[str, int, int]]) -> str | None:
        parts, position = [], 0
        for _, start, end in spans:
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if spans else None

    redacted_text = apply_text_kernel(
        lambda texts: [redact(*result) for result in _find_spans(texts, model)],
        pa.string(),
    )
    return documents.withColumn("text", F.coalesce(redacted_text, "text"))
