"""Test that models beat simple baselines on held-out reviews, without data leakage."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from starsift.models import ratings, segments
from starsift.queries.inputs import HOLDOUT_START
from tests import naive, samples
from tests.compare import assert_same_rows
from tests.samples import Review, make_df


def rmse(predicted, actual, weights=None):
    return np.sqrt(np.average((predicted - actual) ** 2, weights=weights))


def check_rating_predictions(result, training, held_out):
    users = {review.user for review in training}
    products = {review.product for review in training}
    pairs = {
        review[:2]
        for review in held_out
        if review.user in users and review.product in products
    }
    assert sorted(zip(result.user_id, result.product_id, strict=True)) == sorted(pairs)
    assert result.predicted_score.between(1, 5).all()
    baseline = rmse(fmean(review.score for review in training), result.actual_score)
    assert rmse(result.predicted_score, result.actual_score) <= 0.9 * baseline


def check_recommendations(result, training, held_out):
    seen = {
        user: {review.product for review in reviews}
        for user, reviews in naive.group_reviews_by_user(training).items()
    }
    held_out_pairs = {review[:2] for review in held_out}
    popular = [
        product
        for product, _ in Counter(review.product for review in training).most_common(
            300
        )
    ]
    recs_by_user = defaultdict(list)
    for row in result.sort_values("place").itertuples():
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == seen.keys()

    hits = baseline_hits = 0
    for user, rows in recs_by_user.items():
        assert len({row.product_id for row in rows} - seen[user]) == len(rows) == 20
        assert rows == sorted(rows, key=lambda row: -row.affinity)
        hits += sum((user, row.product_id) in held_out_pairs for row in rows)
        baseline_hits += sum(
            (user, product) in held_out_pairs
            for product in [p for p in popular if p not in seen[user]][:20]
        )
    assert hits >= 0.5 * baseline_hits > 0


def check_classifier(result, training, held_out):
    assert_same_rows(
        result.iloc[:, :5].itertuples(index=False),
        [(*r[:4], r.helpfulness >= 50) for r in held_out],
    )
    assert result.probability.between(0, 1).all()
    positive_ranks = result.probability.rank()[result.is_helpful]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(result) - len(positive_ranks)
    )
    assert roc_auc >= 0.6


def check_segments(result, training, held_out):
    assert dict(zip(result.user_id, result.review_count, strict=True)) == Counter(
        r.user for r in training + held_out
    )
    features = np.column_stack(
        [np.log(result.review_count), result.mean_score, result.mean_helpfulness]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == result.segment).mean() >= 0.98
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def check_forecast(result, training, held_out):
    assert sorted(result.product_id) == sorted({review.product for review in training})
    counts = Counter(
        review.product
        for review in held_out
        if review.time < HOLDOUT_START + 365 * 86400
    )
    assert list(result.actual_count) == [
        counts[product] for product in result.product_id
    ]
    assert result.forecast_score.between(1, 5).all()
    reviewed = result.dropna()
    baseline = rmse(
        fmean(review.score for review in training),
        reviewed.actual_score,
        reviewed.actual_count,
    )
    assert (
        rmse(reviewed.forecast_score, reviewed.actual_score, reviewed.actual_count)
        <= 0.75 * baseline
    )


@pytest.fixture(scope="module")
def altered_data(tmp_path_factory):
    """Write the edge-case reviews with altered scores and helpfulness in the holdout period."""
    reviews = [
        (
            (user, product, 1.0, time, 100 - helpfulness, loaded_at)
            if None not in (score, time, helpfulness) and time >= HOLDOUT_START
            else (user, product, score, time, helpfulness, loaded_at)
        )
        for user, product, score, time, helpfulness, loaded_at in samples.edge_case_tables()[
            "reviews"
        ]
    ]
    return samples.write_tables(tmp_path_factory.mktemp("altered"), reviews=reviews)


def test_latent_factors_capture_opposing_preferences(spark, tmp_path):
    """Two user groups give opposite ratings, which bias terms alone cannot model."""
    rng = np.random.default_rng(0)
    reviews = [
        Review(
            f"u{user}",
            f"p{product}",
            5.0 if (user + product) % 2 else 1.0,
            int(rng.integers(10)),
        )
        for user, product in np.argwhere(rng.random((80, 30)) < 0.7)
    ]
    reviews_df = make_df(spark, reviews)
    ratings.train_rating_model(
        reviews_df.where("review_time < 9"), str(tmp_path), tune_from=7
    )
    predictions = ratings.predict_scores(
        reviews_df.where("review_time = 9"), str(tmp_path)
    ).toPandas()
    assert rmse(predictions.predicted_score, predictions.score) < 0.5


@pytest.mark.parametrize("users", ["a", "abc"])
def test_identical_users_share_one_segment(spark, users):
    result = segments.user_segments(
        make_df(spark, [Review(user, "p", 0.1) for user in users])
    )
    assert [row.segment for row in result.collect()] == [0] * len(users)
