"""Tests that streaming results are independent of arrival order and that jobs recover from failure at any write."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starsift.functions.periods import to_epoch_seconds
from starsift.operators.changes import find_invalid_changes
from starsift.queries.inputs import load_valid_reviews
from starsift.queries.sql import build_statement
from starsift.schemas import REVIEW_SCHEMA
from starsift.sources.dumps import stream_records
from starsift.sources.tables import read_table
from starsift.sources.versioned import VersionedTable
from starsift.streaming.ingest import (
    ReviewDeduplicationJob,
    DumpIngestJob,
    ReviewUpsertJob,
)
from starsift.streaming.products import (
    MonthlyTrendsJob,
    ProductRankingJob,
    TrendingProductsJob,
)
from starsift.streaming.recommendations import RecommendationJob
from starsift.streaming.replay import replay_dumps, replay_table
from starsift.streaming.users import HelpfulUsersJob, ReviewBurstsJob
from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.samples import SAMPLE_REVIEWS, Review, dump, make_df

FAILURE_VERSION = 2


def inject_failures(job):
    """Patch ``job`` to fail after each table write in its second micro-batch and restart after each failure."""
    job.stops = 0

    def fail_after_write(table, write):
        def write_and_fail(*args):
            previous_version = table.version
            write(*args)
            if previous_version < FAILURE_VERSION <= table.version:
                raise InterruptedError("stopped on purpose")

        return write_and_fail

    def catch_up_with_retry(stream):
        try:
            type(job).catch_up(job, stream)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            job.stops += 1
            catch_up_with_retry(stream)

    for table in vars(job).values():
        if isinstance(table, VersionedTable):
            table._write = fail_after_write(table, table._write)
    job.catch_up = catch_up_with_retry
    return job


def replay(job, data_dir, table="reviews", arrival=None):
    df = read_table(job.spark, data_dir, table)
    replay_table(
        inject_failures(job), df, F.hash(*df.columns) if arrival is None else arrival
    )
    assert job.stops


def expected(data_dir, name, select="*"):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {select} FROM ({build_statement(name)})")
        .fetchall()
    )


def check_dump_ingest(spark, folder, data_dir):
    job = inject_failures(DumpIngestJob(spark, folder))
    replay_dumps(job, read_table(spark, data_dir, "review_blocks"))
    assert job.stops == 2
    assert_same_rows(job.reviews.read(), expected(data_dir, "stream_dump_ingest"))
    expected_rejected = expected(
        data_dir, "quarantine_bad_records", "reason, missing_keys, record_text"
    )
    assert_same_rows(job.quarantine.read().drop("dump_name"), expected_rejected)


def check_distinct_reviews(spark, folder, data_dir):
    replay(job := ReviewDeduplicationJob(spark, folder), data_dir)
    assert_same_rows(job.reviews.read(), expected(data_dir, "stream_distinct_reviews"))


def check_upserts(spark, folder, data_dir):
    job = ReviewUpsertJob(spark, folder)
    job.start_from(load_valid_reviews(spark, data_dir))
    replay(job, data_dir, "review_changes")
    job.start_from(load_valid_reviews(spark, data_dir))
    assert_same_rows(job.reviews.read(), expected(data_dir, "stream_review_upserts"))
    invalid_df = find_invalid_changes(read_table(spark, data_dir, "review_changes"))
    assert_same_rows(job.set_aside.read().drop("score"), invalid_df.drop("score"))


def check_ranking(spark, folder, data_dir):
    replay(job := ProductRankingJob(spark, folder), data_dir)
    assert_same_rows(
        job.leaderboard.read(), expected(data_dir, "stream_product_ranking")
    )


def check_monthly_trends(spark, folder, data_dir):
    replay(job := MonthlyTrendsJob(spark, folder), data_dir)
    assert_same_rows(job.trends.read(), expected(data_dir, "stream_monthly_trends"))


def check_trending_products(spark, folder, data_dir):
    replay(
        job := TrendingProductsJob(spark, folder),
        data_dir,
        arrival=to_epoch_seconds("loaded_at"),
    )
    expected_windows = expected(data_dir, "stream_trending_products")
    assert expected_windows
    assert_same_rows(job.windows.read(), expected_windows)
    delays = expected(data_dir, "usable_reviews", "epoch(loaded_at) - review_time")
    expected_reasons = [
        ["late" if delay > 0 else "future_dated"]
        for (delay,) in delays
        if not 0 <= delay <= 604800
    ]
    assert_same_rows(job.set_aside.read().select("reason"), expected_reasons)


def check_helpful_users(spark, folder, data_dir):
    replay(job := HelpfulUsersJob(spark, folder, threshold=65), data_dir)
    assert_same_rows(job.users.read(), expected(data_dir, "stream_user_helpfulness"))


def check_review_bursts(spark, folder, data_dir):
    replay(job := ReviewBurstsJob(spark, folder), data_dir)
    assert_same_rows(job.sprees.read(), expected(data_dir, "stream_review_sprees"))


def check_recommendations(spark, folder, data_dir):
    job = RecommendationJob(spark, folder, load_valid_reviews(spark, data_dir))
    replay(job, data_dir, "recommend_requests")
    assert_same_rows(job.answers.read(), expected(data_dir, "stream_recommendations"))
    assert_same_rows(
        job.unanswerable.read().select("user_id"), zip([None, "nobody", "U1", "ghost"])
    )


CHECKS = [check for name, check in list(globals().items()) if name.startswith("check_")]


def make_sequenced_reviews_df(spark, *reviews):
    return make_df(
        spark,
        [(*review, seq) for seq, review in enumerate(reviews)],
        f"{REVIEW_SCHEMA}, turn INT",
    )


def test_new_peer_review_can_drop_user_below_helpfulness_threshold(spark, tmp_path):
    """With ``star`` as its only peer, ``modest`` is boosted to 70; adding ``dull`` removes the boost."""
    reviews = [
        Review(user, "p", 5.0, helpfulness=helpfulness)
        for user, helpfulness in [("modest", 60), ("star", 100), ("dull", 0)]
    ]
    job = HelpfulUsersJob(spark, str(tmp_path), threshold=65)
    replay_table(job, make_sequenced_reviews_df(spark, *reviews), F.col("turn"))
    assert (job.users.version, collect_rows(job.users.read())) == (
        3,
        [("star", 1, 100.0)],
    )


def test_late_review_merges_two_bursts(spark, tmp_path):
    burst_reviews = [
        Review("u", product, 4.0, time) for time in (3600, 0) for product in "abc"
    ]
    job = ReviewBurstsJob(spark, str(tmp_path))
    replay_table(
        job,
        make_sequenced_reviews_df(
            spark, *burst_reviews, *[Review("u", "a", 1.0, 1800)] * 3
        ),
        F.col("turn"),
    )
    assert (job.sprees.version, collect_rows(job.sprees.read())) == (
        3,
        [("u", 0, 3600, 9, 3, 3.0)],
    )


def test_running_stream_records_source_file_names_of_plain_text_dumps(spark, tmp_path):
    os.mkdir(tmp_path / "landing")
    for name in ("first dump+1.txt", "second.txt"):
        (tmp_path / "landing" / name).write_text(dump(SAMPLE_REVIEWS[:2]))
    job = DumpIngestJob(spark, f"{tmp_path}/job")
    [query] = job.start(
        stream_records(spark, f"{tmp_path}/landing", files_per_batch=1), "1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert job.reviews.version == 2
    assert_same_rows(
        job.reviews.read().groupBy("dump_name").count(),
        [("first dump+1.txt", 2), ("second.txt", 2)],
    )


def test_stream_parses_gzipped_and_irregularly_formatted_dumps_like_batch(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "499")
    reviews = [*SAMPLE_REVIEWS, Review("zoé", "ÿ", 1.0)]
    os.mkdir(tmp_path / "landing")
    (tmp_path / "landing" / "a.gz").write_bytes(
        gzip.compress(dump(reviews).replace("\n", "\r\n").encode("latin-1"))
    )
    (tmp_path / "landing" / "b").write_text(
        dump(reviews).replace("\n\n", "\n\n\n"), encoding="utf-8"
    )
    job = DumpIngestJob(session, f"{tmp_path}/job")
    job.catch_up(stream_records(session, f"{tmp_path}/landing"))
    assert_same_rows(
        job.reviews.read(),
        [(name, *review) for name in ("a.gz", "b") for review in reviews],
    )
    assert job.quarantine.read().isEmpty()


def test_hot_product_review_recomputes_only_affected_peers(spark, tmp_path):
    """The peer mean of about 55 does not boost users at 100 and cannot raise users at 10 above the threshold of 50."""
    peer_reviews = [
        Review(f"u{i}", "bestseller", 5.0, helpfulness=10 + 90 * (i % 2))
        for i in range(200)
    ]
    job = HelpfulUsersJob(spark, str(tmp_path), threshold=50)
    job.store(
        make_df(
            spark,
            [*peer_reviews, Review("borderline", "bestseller", 5.0, helpfulness=48)],
        ),
        1,
    )
    job.store(make_df(spark, [Review("new", "bestseller", 5.0, helpfulness=62)]), 2)
    rewritten_df = spark.read.parquet(str(max((tmp_path / "users").iterdir())))
    assert {row.user_id for row in rewritten_df.collect()} == {"borderline", "new"}
    assert_same_rows(
        job.users.read().filter("user_helpfulness < 100"),
        [("borderline", 1, 51.5), ("new", 1, 62.0)],
    )


def test_micro_batch_reads_only_time_buckets_around_affected_sessions(spark, tmp_path):
    long_session_reviews = [
        Review("bot", f"p{i % 3}", 4.0, 1800 * i) for i in range(500)
    ]
    monthly_reviews = [
        Review(user, "p", 4.0, 10**8 + 30 * 86400 * month)
        for user in ("bot", "ann")
        for month in range(100)
    ]
    job = ReviewBurstsJob(spark, str(tmp_path))
    job.store(job.updates(make_df(spark, long_session_reviews + monthly_reviews)), 1)
    late_updates_df = job.updates(
        make_df(spark, [Review("bot", "q", 4.0, 1800 * 500), monthly_reviews[-1]])
    )
    job.store(late_updates_df, 2)
    assert job.surroundings(late_updates_df)[1].count() == 503
    assert collect_rows(job.sprees.read()) == [("bot", 0, 1800 * 500, 501, 4, 4.0)]
