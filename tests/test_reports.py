import csv
import logging
from pathlib import Path

import pytest
from starsift.errors import InvalidRequest, UnknownId
from starsift.jobs.archive import export_reviews
from starsift.jobs.reports import Reports
from starsift.jobs.scripts import run_scripts
from starsift.queries import reports as report_queries
from starsift.queries.inputs import load_dump_reviews
from starsift.sources.reports import read_report, report_path, write_report
from tests import naive
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    SAMPLE_REVIEWS,
    EDGE_CASE_IDS,
    Review,
    dump,
    make_df,
    edge_case_reviews,
)


def read_csv_files(directory):
    """Return the header and rows of each CSV file, parsed without Spark as an external tool would."""
    tables = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            tables.append(list(csv.reader(file)))
    return tables


def read_saved_report(report):
    [[header, *rows]] = read_csv_files(report.path)
    return ",".join(header), [(*keys, round(float(value), 6)) for *keys, value in rows]


@pytest.fixture
def reports(spark, tmp_path):
    return Reports(make_df(spark, SAMPLE_REVIEWS), str(tmp_path))


def test_ranking(reports):
    expected = [
        ("P3", 3.403218),
        ("P1", 3.389053),
        ("P5", 3.388691),
        ("P2", 3.372976),
        ("P4", 3.368823),
    ]
    assert read_saved_report(reports.rank()) == ("productId,score", expected)


def test_recommendations(reports):
    header = "productId,productPrediction"
    assert read_saved_report(reports.recommend("ann")) == (
        header,
        [("P3", 4.910937), ("P4", 3.493124)],
    )
    assert read_saved_report(reports.recommend("#oc-eve")) == (header, [])


def test_yearly_trends_resolve_open_bounds(reports):
    report = reports.yearly_trend(["P1", "P1"], year_to=2011)
    expected = [("P1", "2008", 1.0), ("P1", "2009", 4.666667), ("P1", "2010", 2.0)]
    assert read_saved_report(report) == ("productId,year,avgScore", expected)
    assert report.resolved == {"year_from": 2008, "year_to": 2011}
    assert (
        read_saved_report(reports.yearly_trend(["P1"], 2009, 2010))[1] == expected[1:]
    )
    assert reports.yearly_trend(["P1"], 2020).resolved == {
        "year_from": 2020,
        "year_to": None,
    }


def test_monthly_trends(reports):
    expected = [("P1", "1", 4.5), ("P2", "3", 3.0), ("P1", "12", 5.0)]
    assert read_saved_report(reports.monthly_trend(["P2", "P1"], 2009)) == (
        "productId,month,avgScore",
        expected,
    )
    assert read_saved_report(reports.monthly_trend(["P1"], 2011))[1] == []


def test_helpful_users_threshold_is_exclusive(reports):
    expected = [
        ("dan", 80.277778),
        ("bob", 68.416667),
        ("fay", 50.0),
        ("cat", 42.375),
        ("ann", 37.5),
    ]
    assert read_saved_report(reports.helpful_users()) == (
        "userId,userHelpfulness",
        expected,
    )
    assert read_saved_report(reports.helpful_users(threshold=50))[1] == expected[:2]


def test_unknown_ids_and_invalid_requests_raise(reports):
    with pytest.raises(UnknownId, match="'Ann'"):
        reports.recommend("Ann")
    with pytest.raises(UnknownId, match="'p2'"):
        reports.yearly_trend(["P1", "p2"])
    with pytest.raises(InvalidRequest, match="year"):
        reports.monthly_trend(["P1"], None)
    with pytest.raises(InvalidRequest, match="product"):
        reports.monthly_trend([], 2009)


def test_random_user_recommendations_match_reference_implementation(spark, small_data):
    rows = report_queries.recommend_for_random_user(spark, small_data).collect()
    reviews = [
        Review(*row) for row in collect_rows(load_dump_reviews(spark, small_data))
    ]
    expected = [
        row
        for row in naive.recommendations(reviews, 1000)
        if row[0] == rows[0].requester_id
    ]
    assert_same_rows(
        [(row.requester_id, row.product_id, row.prediction, row.place) for row in rows],
        expected,
    )


def test_script_continues_after_rejected_commands_and_rerun_overwrites_reports(
    spark, tmp_path, caplog
):
    (tmp_path / "dump.txt").write_text(dump(SAMPLE_REVIEWS))
    (tmp_path / "script.txt").write_text(
        "Rank\r\n\r\nevolutionM 2009 P9\r\nrank\r\nrank again\r\n"
    )
    paths = [f"{tmp_path}/{name}" for name in ("dump.txt", "script.txt", "reports")]
    with caplog.at_level(logging.INFO, "starsift"):
        run_scripts(spark, *paths)
        results = run_scripts(spark, *paths, size_factor=2.5)

    expected_rejections = [
        (1, "unknown_command"),
        (3, "unknown_id P9"),
        (4, None),
        (5, None),
    ]
    assert [
        (result.line_no, result.refusal) for result in results
    ] == expected_rejections
    assert read_saved_report(results[-1].report)[1][0] == (
        "P3",
        round((26 + 150 * 44 / 13) / 156, 6),
    )
    assert "refused 'Rank'" in caplog.text
    assert "has 26 reviews" in caplog.text


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    reviews = edge_case_reviews()
    export_reviews(make_df(spark, SAMPLE_REVIEWS), str(tmp_path), files=7)
    assert_same_rows(
        export_reviews(make_df(spark, reviews), str(tmp_path), files=4),
        reviews,
        tolerance=0,
    )

    files = read_csv_files(tmp_path)
    assert [header[0] for header, *_ in files] == ["user_id"] * 4
    for _, *rows in files:
        assert rows == sorted(rows, key=lambda row: (int(row[3]), row[1]))
    assert sorted(row[0] for _, *rows in files for row in rows) == sorted(
        review.user for review in reviews
    )


def test_reports_distinguish_null_from_empty_string(spark, tmp_path):
    rows = [
        ("", None),
        (None, 1),
        ('""', 2),
        ("\\N", 3),
        ("\x00", 4),
        ("\r", 5),
    ]
    schema = "text STRING, n INT"
    write_report(make_df(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_report(spark, str(tmp_path), schema), rows)


def test_report_paths_are_unique_and_stay_within_output_dir():
    ids = [*EDGE_CASE_IDS, "..", "/", "a+b", "*", "long" * 90 + "er"]
    paths = {Path(report_path("reports", "recommend", user_id)) for user_id in ids}
    assert len(paths) == len(ids)
    assert all(
        path.parent == Path("reports") and len(path.name) < 200 for path in paths
    )
