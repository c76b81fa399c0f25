"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, regardless of their names. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.corpus import materialize_and_clean_shuffle
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.packing import pack_documents
from starsift.llm.quality_rules import fit_likelihood_ratio, filter_quality_documents
from starsift.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    trust_labels,
)
from starsift.llm.secret_scan import (
    bootstrap_samples,
    fit_randomness_model,
    redact_secrets,
)
from starsift.plans.scratch import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_quality_documents(
        docs, fit_likelihood_ratio(docs, trust_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster. A text with no words forms its own cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null texts stay null."""
    redacted_df = redact_secrets(docs, fit_randomness_model(bootstrap_samples(docs)))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences. A null or empty text yields only the end token."""
    chunks_df = pack_documents(
        docs, PACKING_TOKENIZER, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )
    return chunks_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor only
    reruns that executor's tasks. Intermediate output is deleted once the next stage has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
