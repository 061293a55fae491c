"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelrank.session import create_session
from reelrank.sources.schemas import INPUT_TABLES
from reelrank.sources.store import Store
from tests.support import tables
from tests.support.runs import LOW_LIMITS, DataSet, Job, Outcome, run_job, session_with


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a non-UTC time zone, since no result may depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session that forces salting, slicing and tiling on tiny inputs, with auto-broadcast off."""
    return session_with(spark, LOW_LIMITS)


@pytest.fixture(scope="session", params=["spark", "cramped"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and low-limit sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> DataSet:
    """The realistic sample dataset, with default limits."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return DataSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(cramped: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Skewed edge-case tables, with limits low enough to trigger the large-input code paths."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return DataSet(
        cramped, tables.write_tables(data_dir, **tables.make_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """A dataset in which every input table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    return DataSet(
        spark, tables.write_tables(data_dir, **dict.fromkeys(INPUT_TABLES, []))
    )


@pytest.fixture(scope="session")
def pocket(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Seven videos, a short log and four requests, small enough to check by hand."""
    data_dir = tmp_path_factory.mktemp("pocket")
    return DataSet(spark, tables.write_tables(data_dir, **tables.make_minimal_tables()))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """An empty store, in a directory whose name needs escaping."""
    return Store(spark, str(tmp_path / "a store"))


def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Order tests that wait on a background job last, so the others run in the meantime."""
    items.sort(key=lambda item: "outcome" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def runs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Future[Outcome]]]:
    """Background job futures by test node ID. Small jobs mostly wait, so several run at once."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in (
            item for item in request.session.items if "outcome" in item.fixturenames
        ):
            dataset_name = test.callspec.params["outcome"]
            if dataset_name == "sample" and "TEST_DATA_DIR" not in os.environ:
                continue
            dataset = request.getfixturevalue(dataset_name)
            job, output_dir = test.callspec.params["job"], str(
                tmp_path_factory.mktemp("out")
            )
            futures[test.nodeid] = pool.submit(run_job, job, dataset, output_dir)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def outcome(
    request: pytest.FixtureRequest, job: Job, runs: dict[str, Future[Outcome]]
) -> Outcome:
    """The outcome of the job selected with ``parametrize_jobs``, parametrized by dataset."""
    request.getfixturevalue(request.param)
    return runs[request.node.nodeid].result()
