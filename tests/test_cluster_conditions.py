"""Tests for exact results with many partitions, no broadcasts, skew joins and lost shuffle data."""

from __future__ import annotations

from threading import Event, Thread

import pytest

from stockturn.queries import allocation, bookings, insights, loading, reports, streams
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_sql,
    settings,
    get_query_sql,
)

QUERIES = [
    loading.normalise_staging,
    reports.lines_by_value,
    bookings.append_purchases_fanout,
    allocation.explain_pending_orders,
    allocation.stock_contention_groups,
    insights.skus_ordered_together,
    insights.customer_identity_groups,
    streams.stream_status_changes,
]


@pytest.fixture(scope="module", autouse=True)
def unreliable_cluster(spark):
    """Simulate executor loss by unregistering all shuffle output up to three times."""
    spark_env = spark._jsc.sc().env()
    finished = Event()

    def simulate_executor_loss():
        for _ in range(3):
            if not finished.wait(3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    failure_thread = Thread(target=simulate_executor_loss)
    with settings(spark, CLUSTER_LIKE_CONF):
        failure_thread.start()
        yield
        finished.set()
        failure_thread.join()


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_query_matches_reference_sql(results, datasets, dataset, query):
    expected = run_sql(get_query_sql(query), datasets[dataset])
    assert_same_rows(results[query, dataset].result(), expected)
