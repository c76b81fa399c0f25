import math
import random

import pytest

from starsift.llm.quality_rules import (
    apply_quality_rules,
    fit_likelihood_ratio,
    filter_quality_documents,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose
from tests.samples import make_df

LABELS_SCHEMA = "doc_id BIGINT, trusted BOOLEAN"


def corpus():
    """Return document rows where every fifth text is corrupted in a way the base rules do not detect."""
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.replace(" ", " | "),
    ]
    return [
        (i, corruptions[i % 3](prose(i, 120)) if i % 5 == 0 else prose(i, 120))
        for i in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, i % 5 > 0) for i in range(300)] + [
        (None, True),
        (400, None),
        (5, True),
        (9999, True),
    ]
    return fit_likelihood_ratio(
        documents(spark, corpus()), make_df(spark, labels, LABELS_SCHEMA)
    )


def test_counts_match_brute_force(spark, model):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#é| ", "\n", "\r\n", "\t", "🍪<>"]
    texts = [
        "".join(rng.choices(fragments, [9, 5, 2, 1, 1, 1, 1, 1], k=rng.randrange(60)))
        for _ in range(150)
    ]
    boundary_text = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    rows = make_document_rows(
        [
            *texts,
            boundary_text,
            boundary_text.replace(" 7 ", " "),
            "x " * 6,
            prose(0, 20_000),
        ]
    )
    metrics_df = apply_quality_rules(documents(spark, rows), model)
    assert_same_rows(
        metrics_df.drop("log_ratio", "kept"),
        [(i, *naive.quality_counts(text)) for i, text in rows],
    )
    assert metrics_df.filter("kept AND base_failed").isEmpty()


def test_filter_drops_only_low_quality_unlabeled_documents(spark, model):
    docs_df = documents(spark, corpus()[300:])
    filtered_df = filter_quality_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(300, 600) if i % 5
    ]


def test_score_is_mean_log_ratio(spark):
    """Only the first of two equal-length texts is trusted, so its n-grams are twice as likely in the trusted set as overall."""
    docs_df = documents(spark, [(2, "good " * 50_000), (3, "bad " * 50_000)])
    fitted_model = fit_likelihood_ratio(
        docs_df,
        make_df(spark, [(2, True)], LABELS_SCHEMA),
        bucket_bits=6,
        threshold=0.0,
    )
    expected = [(2, math.log(2), True), (3, math.log(64 / 100_064), False)]
    scores_df = apply_quality_rules(docs_df, fitted_model).selectExpr(
        "doc_id", "log_ratio", "log_ratio >= 0"
    )
    assert_same_rows(scores_df, expected, tolerance=2e-3)


def test_filter_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    filter_quality_documents(documents(spark, corpus()[:3]), model).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Exchange"))


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(spark, make_document_rows(text for _, text in corpus()[:10]))
    result_df = apply_quality_rules(
        docs_df, fit_likelihood_ratio(docs_df, make_df(spark, [], LABELS_SCHEMA))
    )
    assert set(collect_rows(result_df.select("base_failed", "kept"))) == {
        (True, False),
        (False, True),
    }


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        apply_quality_rules(
            docs_df,
            fit_likelihood_ratio(docs_df, make_df(spark, [(1, True)], LABELS_SCHEMA)),
        ).collect()
        == []
    )
