from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from roadsense import Store, create_session
from tests.messy_data import generate_messy_tables
from tests.support import write_dataset

# Disable automatic broadcast joins and partition coalescing, and split skewed partitions at a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def new_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time; it must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def as_if_large(spark) -> SparkSession:
    """Return a session that plans queries as it would for large tables."""
    return new_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def data_dir(request, dataset) -> str:
    """Return the directory for the test's ``dataset`` parameter."""
    return request.getfixturevalue(f"{dataset}_dir")


@pytest.fixture
def result(running_queries, query, dataset) -> pa.Table:
    """Return the result of running the test's ``query`` parameter on its ``dataset``."""
    return running_queries[query, dataset].result()


@pytest.fixture(scope="module")
def running_queries(request, spark) -> Iterator[dict]:
    """Run the queries for a module's selected tests concurrently, since small jobs spend most of their time waiting."""

    def run_query(query, session: SparkSession, dataset_dir: str) -> pa.Table:
        return query(session, dataset_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in tests
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for query, dataset in cases:
        session = new_session(spark, LARGE_DATA_SETTINGS if dataset == "messy" else {})
        futures[query, dataset] = pool.submit(
            run_query, query, session, request.getfixturevalue(f"{dataset}_dir")
        )
    yield futures
    pool.shutdown(cancel_futures=True)
