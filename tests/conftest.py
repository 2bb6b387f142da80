from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from visitmart.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-table plans (no auto-broadcast or coalescing), with a DST time zone and ANSI off."""
    session = spark.newSession()
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, started_cases
) -> Callable[[Callable], None]:
    """Run a check concurrently for each parametrized case. The first case submits them all, as small jobs leave most cores idle."""
    pool, futures = started_cases

    def run_check(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[request.node.nodeid].result()

    return run_check
