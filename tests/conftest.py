"""Shared fixtures for the Spark session, test data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from shelfrank.jobs import JOBS
from shelfrank.session import build_session, session_settings
from shelfrank.sources.store import Store
from tests.support.by_hand import ExpectedResults
from tests.support.compare import get_physical_plan
from tests.support.made_up import generate_edge_case_tables, write_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class JobResult(NamedTuple):
    """The output of a job run and the store it published to."""

    dtypes: list
    rows: list
    store: Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use a non-UTC zone with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        # Tiny Arrow batches force the NumPy helpers to carry state across batches.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        # Spark's default streaming checkpoint writer is very slow on a local disk.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four cores and retry a failed task once, to mimic a cluster.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcasts so that joins are planned as they would be for large tables."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def expected(odd_dir):
    """Return the reference results for the edge-case tables in ``odd_dir``."""
    return ExpectedResults(odd_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture(scope="module")
def started_jobs(request, spark, tmp_path_factory):
    """Submit the job for every selected test in the module that uses the ``outcome`` fixture.

    Query planning dominates the runtime on tables this small, so jobs run concurrently. Jobs on
    the sample tables disable automatic broadcasts, so both broadcast and shuffle joins are covered.
    """

    def run_job(name, data_dir, store_dir, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            result_df = JOBS[name](session, data_dir, store_dir)
            return JobResult(
                result_df.dtypes, result_df.collect(), Store(spark, store_dir)
            )

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module and "started_jobs" in item.fixturenames:
            name, folder = item.callspec.params["name"], item.callspec.params["folder"]
            if (name, folder) not in futures:
                data_dir, store_path = request.getfixturevalue(
                    folder
                ), tmp_path_factory.mktemp("store")
                settings = NO_BROADCAST if folder == "sample_dir" else {}
                futures[name, folder] = pool.submit(
                    run_job, name, data_dir, str(store_path), settings
                )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_jobs, name, folder):
    """Return the result of job ``name`` on the data directory fixture named by ``folder``."""
    return started_jobs[name, folder].result()


@pytest.fixture
def rows(outcome):
    return outcome.rows


@pytest.fixture
def store(outcome):
    return outcome.store
