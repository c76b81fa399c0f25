import random

import pytest

from starsift.jobs.requests import serve_recommend_requests
from starsift.operators.ranking import bayesian_scores
from starsift.operators.recommend import single
from starsift.plans.scratch import scratch_scope
from starsift.sources.reports import read_report
from tests.compare import assert_same_rows
from tests.samples import SAMPLE_REVIEWS, Review, make_df, random_reviews


@pytest.mark.parametrize(
    ("user", "settings", "expected"),
    [
        pytest.param(
            "ann", {"neighbors": 1}, [("P3", 5.0)], id="ties go to the higher id"
        ),
        pytest.param(
            "ann",
            {"min_common": 2},
            [("P3", 5.333333)],
            id="repeats overlap and nothing is clamped",
        ),
        pytest.param(
            "dan", {}, [("P4", 3.168507), ("P2", 2.994218)], id="own repeats multiply"
        ),
    ],
)
def test_recommendations_match_expected_predictions(spark, user, settings, expected):
    assert_same_rows(
        single.recommend_products(make_df(spark, SAMPLE_REVIEWS), user, **settings),
        expected,
        1e-6,
    )


def test_unknown_users_are_reported_without_failing_other_requests(spark, tmp_path):
    schema = "request_id BIGINT, user_id STRING"
    requests_df = make_df(
        spark, enumerate(["ann", None, "Ann", "ann", "#oc-eve"]), schema
    )
    results_df = serve_recommend_requests(
        make_df(spark, SAMPLE_REVIEWS), requests_df, str(tmp_path)
    )
    assert_same_rows(
        results_df, [("ann", "P3", 4.910937, 1), ("ann", "P4", 3.493124, 2)], 1e-6
    )
    unknown_users_df = read_report(
        spark, f"{tmp_path}/unknown_users.csv", f"{schema}, reason STRING"
    )
    assert_same_rows(
        unknown_users_df, [(1, None, "null_user"), (2, "Ann", "unknown_user")]
    )


def test_similarity_is_exactly_one_for_single_pair_of_decimal_scores(spark):
    reviews_df = make_df(
        spark, [Review("me", "p", 5.0), Review("a", "p", 4.6), Review("z", "p", 5.0)]
    )
    similar_users_df = single.similar_users(
        reviews_df, single.get_user_history(reviews_df, "me")
    )
    assert_same_rows(
        similar_users_df, [("me", "a", 1, 1.0), ("me", "z", 1, 1.0)], tolerance=0
    )


def make_decimal_score_reviews():
    rng = random.Random(0)
    reviews = [Review(f"u{user}", "p", rng.randint(10, 50) / 10) for user in range(600)]
    return reviews + [
        Review(f"u{user}", f"q{user % 40}", rng.randint(10, 50) / 10)
        for user in range(0, 600, 2)
    ]


def make_reviews_with_two_hot_products():
    rng = random.Random(0)
    repeat_reviews = [
        Review(f"u{user}", product, score)
        for user in range(150)
        for product in "xy"
        for score in (1.0, 4.0)
    ]
    single_reviews = [
        Review(f"v{user}", product, rng.choice([2.0, 5.0]))
        for user in range(400)
        for product in "xy"
    ]
    return (
        repeat_reviews
        + rng.sample(single_reviews, 600)
        + random_reviews(1, 200, 150, 90)
    )
