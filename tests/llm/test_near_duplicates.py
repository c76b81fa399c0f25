import random

import pytest

from starsift.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import naive
from tests.llm.samples import documents, make_document_rows, prose, replace_random_words


def make_sample_texts():
    """Return near-threshold clusters, a transitive chain, shared boilerplate, short texts, and a pair with Jaccard exactly 0.8."""
    rng = random.Random(0)
    clusters = [
        replace_random_words(
            prose(seed, 40 + 30 * seed), rng.randrange(2 + seed), rng.random()
        )
        for seed in 14 * [*range(6)]
    ]
    chain = [prose("chain", 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    boilerplate = [
        f"{prose('footer', 60)} {prose(i + 0.5, rng.randrange(3, 25))}"
        for i in range(25)
    ]
    boundary_cases = [
        " ".join(f"w{n}" for n in range(length)) for length in (104, 84, 67)
    ]
    return [
        *clusters,
        *chain,
        *boilerplate,
        *boundary_cases,
        "A b",
        "a\n B ",
        "É",
        "é",
        "x " * 5,
        "x " * 90,
        prose(1, 9000),
    ]


def expected_groups(rows, rule=SimilarityRule()):
    shingle_sets = [naive.shingles(text, rule.words) for _, text in rows]
    min_ids = naive.component_min_ids(
        [doc_id for doc_id, _ in rows], list(naive.links(shingle_sets, rule.percent))
    )
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    ]


def check_groups(session):
    rows = make_document_rows(make_sample_texts())
    assert_same_rows(
        find_duplicate_groups(documents(session, rows)), expected_groups(rows)
    )


def check_other_settings(session):
    rows = make_document_rows(make_sample_texts())
    rule = SimilarityRule(words=2, percent=55, filter_orders=0)
    assert_same_rows(
        find_duplicate_groups(documents(session, rows), rule),
        expected_groups(rows, rule),
    )


def check_pairs(session):
    distinct = list(
        {naive.shingles(text): text for text in make_sample_texts()}.items()
    )
    expected = [
        (*pair, jaccard)
        for pair, jaccard in naive.links([shingles for shingles, _ in distinct]).items()
    ]
    rows = list(enumerate(2 * [text for _, text in distinct]))
    assert_same_rows(find_similar_pairs(documents(session, rows)), expected)


def check_keeps_one_document_per_group(session):
    rows = make_document_rows(
        [
            prose(0, 100),
            prose(1, 100),
            replace_random_words(prose(1, 100), 1, 0),
            prose(0, 100).upper().lower(),
        ]
    )
    expected = [
        row
        for row in dict.fromkeys(rows)
        if row[0] not in (2, 3) and row != (None, rows[0][1])
    ]
    assert_same_rows(
        drop_near_duplicates(documents(session, rows)), documents(session, expected)
    )


def check_large_cluster_avoids_pair_explosion(session):
    """Group a cluster that would yield 200 million similar pairs if they were all enumerated."""
    cluster_df = session.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{prose(0, 30)}', ' ', id) AS text"
    )
    assert collect_rows(
        find_duplicate_groups(cluster_df).groupBy("component_id").count()
    ) == [(0, 20_000)]


def check_empty_table(session):
    assert drop_near_duplicates(documents(session, [])).collect() == []


CASES = [
    (check, True)
    for name, check in list(globals().items())
    if name.startswith("check_")
]


@pytest.mark.parametrize(("check", "broadcasts"), [*CASES, (check_groups, False)])
def test_near_duplicates_match_brute_force(
    check, broadcasts, request, side_by_side, spark, spread_spark
):
    side_by_side(
        request, lambda check, broadcasts: check(spark if broadcasts else spread_spark)
    )
