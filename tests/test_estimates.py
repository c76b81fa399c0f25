"""Test that samples and sketches stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from starsift.errors import InvalidRequest
from starsift.operators import sampling, sketches
from starsift.queries import estimates
from starsift.queries.inputs import load_valid_reviews
from starsift.queries.sql import build_statement
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.samples import SAMPLE_REVIEWS, Review, make_df


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query_name, select_list, clauses=""):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {select_list} FROM ({build_statement(query_name)}) {clauses}")
        .fetchall()
    )


def test_distinct_user_estimates(spark, data_dir):
    grain = "['product_year', 'product', 'year', 'all'][grouping(product_id, review_year) + 1]"
    select_list = f"{grain}, ifnull(product_id, ''), ifnull(review_year, 0), count(*), count(DISTINCT user_id)"
    exact = {
        row[:4]: row[4]
        for row in query_exact_results(
            data_dir,
            "dated_reviews",
            select_list,
            "GROUP BY CUBE (product_id, review_year)",
        )
    }
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(estimates.approx_distinct_reviewers(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_helpfulness_percentiles(spark, data_dir):
    values = sorted(
        round(value, 9)
        for (value,) in query_exact_results(
            data_dir, "user_helpfulness", "user_helpfulness"
        )
    )
    rows = sorted(collect_rows(estimates.approx_helpfulness_quantiles(spark, data_dir)))
    assert [(pct, user_count) for pct, _, user_count in rows] == [
        (pct, len(values)) for pct in range(1, 100)
    ]
    for pct, threshold, user_count in rows:
        below = bisect_left(values, round(threshold, 9))
        at_or_below = bisect_right(values, round(threshold, 9))
        assert below < at_or_below
        assert (
            below - 1 <= (pct / 100 + 0.001) * user_count
            and at_or_below + 1 >= (pct / 100 - 0.001) * user_count
        )


def test_heavy_hitter_products(spark, data_dir):
    select_list = "review_year, product_id, count(*), sum(count(*)) OVER (PARTITION BY review_year)"
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_most_reviewed(spark, data_dir))
    }
    for year, product, count, total in query_exact_results(
        data_dir, "dated_reviews", select_list, "GROUP BY 1, 2"
    ):
        if (year, product) in heavy_hitters:
            estimate, year_reviews = heavy_hitters.pop((year, product))
            assert year_reviews == total and count >= 0.0025 * total >= abs(
                estimate - count
            )
        else:
            assert count < 0.005 * total
    assert not heavy_hitters


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 401 = 0 THEN 'minor' ELSE string(id) END"
    reviews = spark.range(0, 200_000, 1, 7).selectExpr(
        f"{product} AS product_id", "0L AS review_time"
    )
    [(year, product, estimate, total)] = collect_rows(
        sketches.find_heavy_hitter_products(reviews)
    )
    assert (year, product, total) == (1970, "", 200_000)
    assert abs(estimate - 1000) <= 250


def test_sampled_means(spark, data_dir):
    select_list = "product_id, count(*), avg(score), stddev_pop(score)"
    exact = {
        row[0]: row[1:]
        for row in query_exact_results(
            data_dir, "usable_reviews", select_list, "GROUP BY 1"
        )
    }
    rows = collect_rows(estimates.sampled_product_means(spark, data_dir))
    assert_same_rows(estimates.sampled_product_means(spark, data_dir), rows)
    assert {product for product, (count, *_) in exact.items() if count >= 300} <= {
        row[0] for row in rows
    }
    for product, sample_size, sample_mean in rows:
        count, mean, stddev = exact[product]
        assert sample_size >= 30 and abs(sample_size - count / 4) <= 2 * math.sqrt(
            count
        )
        assert abs(sample_mean - mean) <= 4 * stddev / math.sqrt(sample_size)


def test_sample_is_unbiased_and_partition_independent(spark, data_dir):
    reviews = load_valid_reviews(spark, data_dir)
    population = collect_rows(reviews)
    sample = collect_rows(sampling.sample_reviews(reviews, 0.1))
    assert Counter(sample) <= Counter(population)
    for score in {row[2] for row in population}:
        groups = Counter(
            (row[0], row[1], row[3]) for row in population if row[2] == score
        )
        sampled_count = sum(row[2] == score for row in sample)
        assert (
            abs(sampled_count - 0.1 * groups.total())
            <= 1.5 * math.hypot(*groups.values()) + 3
        )
    assert_same_rows(
        sampling.sample_reviews(make_df(spark, population[::-1]).repartition(5), 0.1),
        sample,
    )
    assert Counter(
        collect_rows(sampling.sample_reviews(reviews, 0.1, seed=1))
    ) != Counter(sample)


def test_resize_factors(spark):
    reviews = make_df(spark, SAMPLE_REVIEWS)
    for factor, copies in [(0, 0), (1, 1), (1.9, 1), (3.5, 3)]:
        assert_same_rows(
            sampling.resize_reviews(reviews, factor), SAMPLE_REVIEWS * copies
        )
    for factor in (-1, math.nan, math.inf):
        with pytest.raises(InvalidRequest):
            sampling.resize_reviews(reviews, factor)


def test_random_user_is_weighted_by_review_count_including_duplicates(spark):
    reviews = make_df(
        spark, [Review("busy", "p", 5.0)] * 9 + [Review("quiet", "p", 5.0)]
    ).coalesce(1)
    draws = reduce(
        DataFrame.union,
        (sampling.pick_random_user(reviews, seed) for seed in range(80)),
    )
    assert 64 <= Counter(row.user_id for row in draws.collect())["busy"] < 80
