import random

import numpy as np
import pytest

from starsift.llm.quality_classifier import fit_ordinal_model, grade_documents
from tests.compare import assert_same_rows
from tests.llm.samples import documents, make_document_rows, prose
from tests.samples import make_df

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"
GRADES = [1, 2, 4, 5]


def make_graded_text(doc_id):
    """Generate text in which lower grades have a higher fraction of corrupted words."""
    rng = random.Random(doc_id)
    noise_rate = [0.9, 0.4, 0.1, 0.0][doc_id % 4]
    return " ".join(
        word + "$#%"[rng.randrange(3)] * (rng.random() < noise_rate)
        for word in prose(doc_id, 150).split()
    )


def test_predicts_grades_of_held_out_documents(spark):
    docs_df = documents(spark, [(i, make_graded_text(i)) for i in range(1000)])
    model = fit_ordinal_model(
        docs_df,
        make_df(spark, [(i, GRADES[i % 4]) for i in range(800)], RATINGS_SCHEMA),
        max_rated=700,
    )
    assert model.grades == GRADES and model.thresholds == sorted(model.thresholds)

    held_out_pdf = grade_documents(
        docs_df.where("doc_id >= 800"), model, min_grade=4
    ).toPandas()
    true_grades = np.array(GRADES)[held_out_pdf.doc_id % 4]
    assert np.abs(held_out_pdf.expected_grade - true_grades).mean() < 0.3
    assert (held_out_pdf.kept == (true_grades >= 4)).mean() >= 0.97
    assert held_out_pdf.sort_values(
        "expected_grade"
    ).tail_probability.is_monotonic_increasing


def test_thresholds_reproduce_grade_distribution_without_features(spark):
    ratings = [
        *enumerate([0] * 2 + [1] * 5 + [3] * 3),
        (0, 3),
        (None, 1),
        (1, None),
        (77, 9),
    ]
    docs_df = documents(spark, [(i, None if i % 2 else "") for i in [*range(10), 0, 0]])
    graded_df = grade_documents(
        docs_df,
        fit_ordinal_model(docs_df, make_df(spark, ratings, RATINGS_SCHEMA)),
        min_grade=2,
    )
    assert_same_rows(
        graded_df, [(i, 1.4, 0.3, False) for i in [*range(10), 0, 0]], tolerance=1e-4
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(0, 3)], (3.0, 1.0, True)),
        ([(0, 1)], (1.0, 0.0, False)),
    ],
)
def test_edge_case_rows_with_single_grade_or_no_ratings(spark, ratings, expected):
    rows = make_document_rows([prose(0, 20), prose(1, 60_000)])
    model = fit_ordinal_model(
        documents(spark, rows), make_df(spark, ratings, RATINGS_SCHEMA)
    )
    assert_same_rows(
        grade_documents(documents(spark, rows), model, 2),
        [(i, *expected) for i, _ in rows],
    )
    assert grade_documents(documents(spark, []), model, 2).collect() == []


def test_fits_and_grades_edge_case_rows(spark):
    rows = make_document_rows([prose(0, 20), prose(1, 60_000)])
    model = fit_ordinal_model(
        documents(spark, rows),
        make_df(spark, [(i, i % 3) for i in range(11)], RATINGS_SCHEMA),
    )
    graded_pdf = grade_documents(documents(spark, rows), model, 1).toPandas()
    assert (
        len(graded_pdf) == len(rows) and graded_pdf.expected_grade.between(0, 2).all()
    )
