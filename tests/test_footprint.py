"""Test that jobs return complete results while keeping shuffle size and state small. All IDs are synthetic."""

import tracemalloc
from contextlib import contextmanager, suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starsift.jobs.archive import export_reviews
from starsift.operators import baskets, lookalikes
from starsift.operators.graph import communities
from starsift.streaming import products, users
from tests.compare import assert_same_rows, collect_rows
from tests.samples import Review, make_df


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def shuffling_at_most(session, megabytes):
    """Assert that the shuffle files written inside the block total at most ``megabytes``."""
    local_dirs = (
        session.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    assert total_bytes / 1e6 <= megabytes


def test_frequent_itemsets_are_not_shuffled_per_user(session):
    reviews = session.range(21_000).selectExpr(
        "string(id div 7) AS user_id", "string(id % 7) AS product_id"
    )
    with shuffling_at_most(session, 3):
        itemsets = collect_rows(baskets.frequent_product_sets(reviews))
    assert len({tuple(row[0]) for row in itemsets}) == len(itemsets) == 2**7 - 7 - 1
    assert {row[2:] for row in itemsets} == {(3000, 1.0)}


def test_community_detection_pass_limits_edge_shuffles(session):
    reviews = session.range(20_000).selectExpr(
        "string(id % 500) AS user_id", "string(hash(id) % 500) AS product_id"
    )
    with shuffling_at_most(session, 2):
        nodes = collect_rows(communities.detect_communities(reviews, min_gain=1))
    assert len(nodes) == 500 + 999


def test_bulk_batch_recomputes_helpful_users_without_affected_user_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(users.HelpfulUsersJob, "affected_users")
    job = users.HelpfulUsersJob(spark, str(tmp_path), threshold=65)
    job.store(
        make_df(
            spark,
            [
                Review("ann", "p", 5.0, helpfulness=60),
                Review("bob", "p", 5.0, helpfulness=100),
            ],
        ),
        1,
    )
    assert_same_rows(job.users.read(), [("ann", 1, 70.0), ("bob", 1, 100.0)])
    job.store(make_df(spark, [Review("cy", "p", 5.0, helpfulness=0)]), 2)
    assert_same_rows(job.users.read(), [("bob", 1, 100.0)])


def test_long_session_lookup_fetches_each_review_once(spark, tmp_path, monkeypatch):
    session_reviews = [Review("bot", "p", 4.0, 1800 * i) for i in range(200)]
    job = users.ReviewBurstsJob(spark, str(tmp_path))
    materialize = users.materialize
    fetched_dfs = []
    job.history.append(job.updates(make_df(spark, session_reviews)))
    monkeypatch.setattr(
        users,
        "materialize",
        lambda df: fetched_dfs.append(materialize(df)) or fetched_dfs[-1],
    )
    assert (
        job.surroundings(job.updates(make_df(spark, session_reviews[-1:])))[1].count()
        == 200
    )
    assert sum(df.count() for df in fetched_dfs) == 200


def test_trending_job_keeps_each_review_in_one_state_group(spark, tmp_path):
    reviews = make_df(spark, [Review("ann", "p", 4.0, 10 * products.WEEK)])
    job = products.TrendingProductsJob(spark, str(tmp_path), min_reviews=1)
    batch = job.updates(
        reviews.selectExpr("*", "timestamp_ntz'1970-03-13 00:00:00' AS loaded_at")
    )
    assert batch.count() == 1
    job.store(batch, 1)
    assert_same_rows(
        job.windows.read(),
        [(week * products.WEEK, "p", 1, 4.0) for week in range(7, 11)],
    )


def test_export_sort_parallelism_is_not_limited_by_file_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "11")
    reviews = [
        Review(f"u{i}", f"p{i * 7 % 10}", 4.0, i * 37 % 101) for i in range(1000)
    ]
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "export")
    exported = export_reviews(make_df(session, reviews), str(tmp_path / "csv"), files=2)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(exported, reviews)
    files = [
        [line.split(",") for line in file.read_text().split()[1:]]
        for file in tmp_path.glob("csv/part*")
    ]
    assert len(files) == 2 and all(
        rows == sorted(rows, key=lambda row: (int(row[3]), row[1])) for rows in files
    )
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("export")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert 11 in [tracker.getStageInfo(stage).numTasks for stage in stages]


def test_user_pairs_with_one_common_product_are_not_shuffled(session):
    """Any two of 961 users share at most one of their 30 products. One extra user duplicates one of them."""
    reviews = (
        session.range(962)
        .selectExpr("id", "explode(sequence(0, 29)) AS shelf")
        .selectExpr(
            "md5(string(id)) AS user_id",
            "string(shelf * 31 + (id + shelf * (id div 31)) % 31) AS product_id",
        )
    )
    with shuffling_at_most(session, 3.5):
        assert [
            row[2:] for row in collect_rows(lookalikes.find_similar_user_pairs(reviews))
        ] == [(30, 1.0)]


def test_similarity_search_does_not_materialize_low_activity_users(spark, monkeypatch):
    """Two users share five products, and 500 others have one each."""
    reviews = spark.range(510).selectExpr(
        "if(id < 10, string(id % 2), md5(string(id))) AS user_id",
        "md5(string(id div 2)) AS product_id",
    )
    materialize = lookalikes.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        lookalikes,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    assert_same_rows(lookalikes.find_similar_user_pairs(reviews), [("0", "1", 5, 1.0)])
    assert sum(df.count() for df in materialized_dfs) == 10
