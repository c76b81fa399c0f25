import re
from datetime import datetime

from starsift.functions.periods import to_epoch_seconds, floor_div
from starsift.jobs.requests import serve_trend_requests
from starsift.operators import trends
from starsift.operators.lookup import get_most_reviewed_ids
from starsift.queries.inputs import load_valid_reviews
from starsift.schemas import INPUT_TABLE_SCHEMAS
from starsift.sources.reports import read_report
from tests.compare import assert_same_rows, collect_rows
from tests.samples import SAMPLE_REVIEWS, EDGE_CASE_TIMESTAMPS, Review, make_df


def test_time_zone_shifts_reviews_across_year_boundary(spark):
    trend_df = trends.yearly_rating_trend(
        make_df(spark, SAMPLE_REVIEWS), ["P1"], zone="America/New_York"
    )
    assert_same_rows(
        trend_df, [("P1", 2008, 1.0), ("P1", 2009, 4.0), ("P1", 2012, 4.0)]
    )


def test_year_filter_uses_requested_time_zone(spark):
    trend_df = trends.monthly_rating_trend(
        make_df(spark, SAMPLE_REVIEWS), ["P1"], 2010, zone="Asia/Tokyo"
    )
    assert_same_rows(trend_df, [("P1", 1, 3.5)])


def test_review_period_drops_timestamps_outside_years_1_to_9999(spark):
    periods_df = trends.with_review_period(
        make_df(spark, [Review("u", "p", 1.0, time) for time in EDGE_CASE_TIMESTAMPS])
    )
    assert_same_rows(
        periods_df.select(trends.MONTH_COLUMNS),
        [(1970, 1), (1969, 12), (1969, 12), (1, 1), (9999, 12)],
    )


def test_floor_division_is_exact_for_boundary_values(spark):
    days_df = make_df(spark, zip(EDGE_CASE_TIMESTAMPS), "time BIGINT").select(
        floor_div("time", 86400)
    )
    assert collect_rows(days_df) == [(time // 86400,) for time in EDGE_CASE_TIMESTAMPS]


def test_epoch_seconds_ignore_dst_in_session_time_zone(spark):
    in_dst_gap = datetime(2013, 9, 29, 3, 0, 1)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    timestamps_df = make_df(spark, [[in_dst_gap], [before_epoch]], "at TIMESTAMP_NTZ")
    assert collect_rows(timestamps_df.select(to_epoch_seconds("at"))) == [
        (1380423601,),
        (-1,),
    ]


def test_product_and_year_filters_are_pushed_down(spark, small_data, capsys):
    reviews_df = load_valid_reviews(spark, small_data)
    trends.yearly_rating_trend(
        reviews_df, get_most_reviewed_ids(reviews_df, "product_id", 2), 2009
    ).explain("formatted")
    [pushed_filters] = re.findall("PushedFilters.*", capsys.readouterr().out)
    assert (
        "In(product_id" in pushed_filters
        and "GreaterThanOrEqual(review_time,1230768000)" in pushed_filters
    )


def test_invalid_requests_are_reported_with_reason(spark, tmp_path):
    requests_by_reason = {
        None: ("year", 2012, None, ["P1", "P1"]),
        "bad_grain": ("week", 2012, None, ["P1"]),
        "missing_year": ("month", None, 2012, ["P1"]),
        "no_products": ("year", None, None, []),
        "null_product": ("year", None, None, ["P1", None]),
        "unknown_product": ("year", None, None, ["P1", "p1"]),
    }
    requests_df = make_df(
        spark,
        [(i, *row) for i, row in enumerate(requests_by_reason.values())],
        INPUT_TABLE_SCHEMAS["trend_requests"],
    )
    results_df = serve_trend_requests(
        make_df(spark, SAMPLE_REVIEWS), requests_df, str(tmp_path)
    )
    assert collect_rows(results_df) == [(0, "P1", 2012, 0, 4.0)]
    invalid_df = read_report(
        spark, f"{tmp_path}/invalid_requests.csv", "request_id BIGINT, reason STRING"
    )
    assert_same_rows(invalid_df, list(enumerate(requests_by_reason))[1:])
