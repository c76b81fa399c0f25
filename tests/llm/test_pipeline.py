"""Tests for the built-in corpus jobs and the pipeline. The injected password is fake."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starsift.llm import queries
from starsift.llm.corpus import bounded_sample, materialize_and_clean_shuffle
from tests.compare import assert_same_rows, collect_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose, replace_random_words
from tests.samples import make_arrow_table


def make_data_dir(folder, **tables):
    folder.mkdir()
    for name, schema in queries.CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def check_each_stage_handles_injected_cases(spark, folder, small_data):
    benchmark_item = prose("item", 30)
    clean = [(100 + i, prose(i, 150)) for i in range(200)]
    low_quality = [(400 + i, prose(-i, 150).replace(" ", "$$$ ")) for i in range(1, 30)]
    duplicates = [
        (500, clean[0][1]),
        (501, replace_random_words(clean[1][1], 1, 0)),
        clean[2],
    ]
    contaminated = (502, f"{prose('leak', 80)} {benchmark_item}")
    secret = (503, f"{prose('secret', 150)} password=made-up-123")
    labels = [(i, 1, 0) for i, _ in clean[:120]] + [
        (i, 0, 0) for i, _ in low_quality[:15]
    ]
    data_dir = make_data_dir(folder, labels=labels, benchmark=[(0, benchmark_item)])

    docs_df = documents(
        spark,
        [
            *clean,
            *low_quality,
            *duplicates,
            contaminated,
            secret,
            *make_document_rows([])[:-1],
        ],
    )
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, data_dir))
        stage_dfs.append(docs_df)
    redacted = (503, secret[1].replace("password=made-up-123", "[REDACTED]"))
    for df, extra_rows in zip(
        stage_dfs,
        [
            [*duplicates, contaminated, secret],
            [contaminated, secret],
            [secret],
            [redacted],
        ],
        strict=True,
    ):
        assert_same_rows(df, documents(spark, clean + extra_rows))
    assert (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .select("doc_id")
        .distinct()
        .count()
        == 201
    )


def check_end_to_end_run(spark, folder, small_data):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, small_data).select("doc_id")
        )
    }
    rejected_df = (
        queries.quality_verdicts(spark, small_data).filter("NOT kept").select("doc_id")
    )
    contaminated_df = (
        queries.benchmark_contamination(spark, small_data)
        .filter("contaminated")
        .select("doc_id")
    )
    assert len(packed_ids) > 100
    assert packed_ids.isdisjoint(
        doc_id for (doc_id,) in collect_rows(rejected_df.union(contaminated_df))
    )


def check_empty_tables(spark, folder, small_data):
    assert corpus_pipeline.run(spark, make_data_dir(folder)).collect() == []


def check_digests(spark, folder, small_data):
    rows = collect_rows(
        queries.read_corpus_table(spark, small_data, "documents").select(
            "doc_id", "text"
        )
    )
    removals = zip(
        rows, naive.find_repeated_spans([text for _, text in rows], 400), strict=True
    )
    assert_same_rows(
        queries.repeat_removal(spark, small_data).drop("n_bytes"),
        [
            (
                i,
                len(text.encode()) - len(kept),
                len(spans),
                hashlib.sha256(kept).hexdigest(),
            )
            for (i, text), (spans, kept) in removals
        ],
    )
    serialized_spans = [
        (
            i,
            ",".join(
                "{}:{}:{}".format(*span) for span in naive.find_known_secrets(text)
            ),
        )
        for i, text in rows
    ]
    assert_same_rows(
        queries.secret_spans(spark, small_data).select("doc_id", "base_sha256"),
        [
            (i, hashlib.sha256(serialized.encode()).hexdigest())
            for i, serialized in serialized_spans
        ],
    )


def check_every_document_gets_a_row(spark, folder, small_data):
    ids_df = queries.read_corpus_table(spark, small_data, "documents").select("doc_id")
    for query in (
        queries.token_counts,
        queries.license_notices,
        queries.quality_grades,
    ):
        assert_same_rows(
            [row[:1] for row in query(spark, small_data).collect()], ids_df
        )
    assert_same_rows(
        queries.packed_pieces(spark, small_data).filter("piece = 0").select("doc_id"),
        ids_df,
    )


@pytest.mark.parametrize(
    "check",
    [check for name, check in list(globals().items()) if name.startswith("check_")],
)
def test_jobs(check, request, side_by_side, spark, tmp_path, small_data):
    side_by_side(
        request, lambda check: check(spark, tmp_path / check.__name__, small_data)
    )


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(5000, numPartitions=n), 40) for n in (1, 7)
    )
    assert single_partition_df.count() == 40
    assert_same_rows(single_partition_df, multi_partition_df)
