"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockturn import Warehouse, build_session
from tests.odd_data import generate_edge_case_tables, write_dataset

# Excluded from the event log, since tests read only task metrics from it.
BULKY_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "stockturn-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(BULKY_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset directories by name: the sample data, a small edge-case set and an empty set."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Map each (query, dataset) of the module's selected tests to a future of its Arrow result.

    Queries on small data mostly wait for their own stages, so several run concurrently.
    """

    def run_query(query, dataset):
        return query(spark, datasets[dataset]).toArrow()

    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
