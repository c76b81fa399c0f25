"""All keys and passwords in these tests are fake."""

import random
import string

import pytest

from starsift.llm.secret_scan import (
    bootstrap_samples,
    fit_randomness_model,
    redact_secrets,
    scan_secrets,
)
from tests.compare import assert_same_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose
from tests.samples import make_df

IDENTIFIERS = [
    *(
        "getElementsByClassName",
        "MAXIMUM_RETRY_ATTEMPTS",
        "internationalization",
        "spark_partition_id",
    ),
    *(
        "IllegalArgumentException",
        "usr/local/share/fonts",
        "content-security-policy",
        "quarterly_report_2019",
    ),
    *(
        "XMLHttpRequestUpload",
        "Donaudampfschifffahrt",
        "convertUtf8ToUtf16String",
        "4111111111111111",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        bootstrap_samples(
            documents(spark, make_document_rows(prose(i, 200) for i in range(20)))
        )
    )


def test_known_secret_types_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "apikey",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        "abc",
        "12345",
        " ",
        "\n",
    ]
    fragments += ["AKIA", "ABCD2345", "0123456789ab", "🍪", "secret="]
    rows = make_document_rows(
        ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
        + ["f" * 300_000]
    )
    results = scan_secrets(documents(spark, rows), model).collect()
    known_secrets = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in results
    ]
    assert_same_rows(
        known_secrets,
        [(doc_id, naive.find_known_secrets(text)) for doc_id, text in rows],
    )
    assert {kind for _, spans in known_secrets for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys(model, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(model.random_runs(f"é {key}, so") == [(2, 34)] for key in keys) >= 294


def test_does_not_flag_unseen_identifiers_or_prose(model):
    assert [name for name in IDENTIFIERS if model.random_runs(name)] == []
    assert model.random_runs(prose("unseen", 3000).replace(" th", "th")) == []


def test_randomness_model_learns_from_labels(spark):
    samples = [
        ("abab" * 20, True),
        ("aabb" * 20, False),
        (None, True),
        ("zz", None),
        ("", False),
    ]
    fitted_model = fit_randomness_model(
        make_df(spark, samples, "value STRING, is_random BOOLEAN")
    )
    assert fitted_model.random_runs(f"{'aabb' * 10} {'ab' * 20}") == [(41, 81)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    rows = make_document_rows(["plain"])
    secret_rows = [(20, f"é token = {'3fa9c1' * 6} and Zk8Qw2LxP0vB7nRt5YcH1sJd.")]
    redacted_df = redact_secrets(documents(spark, rows + secret_rows), model)
    assert_same_rows(
        redacted_df, documents(spark, [*rows, (20, "é [REDACTED] and [REDACTED].")])
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        scan_secrets(
            docs_df, fit_randomness_model(bootstrap_samples(docs_df, generated=0))
        ).collect()
        == []
    )
