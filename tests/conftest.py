import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starsift.plans import skew
from starsift.session import build_session
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Local session with cross joins disabled and an unusual time zone, which must not affect any result."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starsift-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def spread_spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Session that forces small tables through the large-table code paths: salted joins and no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 0.5)
        patch.setattr(skew, "MIN_PIECE_ROWS", 4)
        patch.setattr(skew, "PIECES_PER_PARTITION", 16)
        yield session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run ``job(**parameters)`` concurrently for all selected cases of a parametrized test.

    Query planning dominates the runtime of jobs on tiny tables, so running them in parallel is much faster.
    The yielded function returns the result for the calling test case.
    """
    pool, futures = ThreadPoolExecutor(6), {}

    def get_result(case_request: pytest.FixtureRequest, job: Callable) -> object:
        if case_request.node not in futures:
            for item in request.session.items:
                if item.function is case_request.function:
                    futures[item] = pool.submit(job, **item.callspec.params)
        return futures[case_request.node].result()

    yield get_result
    pool.shutdown(cancel_futures=True)
