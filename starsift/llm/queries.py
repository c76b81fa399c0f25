"""Predefined corpus jobs: functions of ``(spark, data_dir)`` that apply one operator to a whole table.

Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import chat, quality_rules, secret_scan
from starsift.llm.decontamination import find_contamination
from starsift.llm.licenses import scan_licenses
from starsift.llm.near_duplicates import find_duplicate_groups
from starsift.llm.packing import pack_documents
from starsift.llm.quality_classifier import fit_ordinal_model, grade_documents
from starsift.llm.repeats import remove_repeats
from starsift.llm.token_counts import count_tokens

CORPUS_TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Ordinal grades derived from a document's quality and toxic labels.
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def trust_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id, trusted``, where a document is trusted if it is labelled as good quality."""
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS trusted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of known-pattern spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.fit_randomness_model(secret_scan.bootstrap_samples(documents))
    return secret_scan.scan_secrets(documents, model).select(
        "doc_id",
        *map(count_spans, secret_scan.KNOWN_PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scan.KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality_rules.fit_likelihood_ratio(documents, trust_labels(spark, data_dir))
    return quality_rules.apply_quality_rules(documents, model).selectExpr(
        "* EXCEPT (log_ratio)", "log_ratio"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, PACKING_TOKENIZER, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the count and ids of the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(matches)) AS n_items",
        "array_join(CAST(matches.item_id AS ARRAY<STRING>), ',') AS items",
        "array_min(matches.edits) AS fewest_edits",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, the best Dice score, and the spans of the notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(notices)) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
        "array_max(notices.dice) AS best_dice",
        "array_join(transform(notices, it -> concat_ws(':', it.license, it.start, it.end)), ',') AS spans",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (junk < toxic prose < clean prose) and whether it is selected."""
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 THEN {CLEAN_PROSE} - toxic END AS grade"
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_ordinal_model(
        documents,
        read_corpus_table(spark, data_dir, "labels").selectExpr("doc_id", grade_expr),
    )
    return grade_documents(documents, model, min_grade=CLEAN_PROSE)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, and report each document's removed bytes and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def audit_chat_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations, decode their tokens, and compute digests of the turns and the training target text."""
    formatted = chat.format_conversations(turns, CHAT_TOKENIZER)
    return chat.compute_conversation_digests(
        chat.decode_conversations(formatted, CHAT_TOKENIZER)
    )
