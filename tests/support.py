"""Shared test helpers."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockturn import Warehouse
from stockturn.schemas import SCHEMAS
from stockturn.sources.tables import Tables, small_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Simulate large-scale execution on small data: no broadcasts, many partitions, skew join splitting.
CLUSTER_LIKE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a schema string such as "id bigint, name string"."""
    return small_table(
        spark, dict(column.split() for column in schema.split(", ")), rows
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling omitted columns with nulls."""
    schema = SCHEMAS[name]
    return small_table(
        spark, schema, ([row.get(column) for column in schema] for row in rows)
    )


def make_shop_tables(
    spark: SparkSession, stock: dict[str, int], baskets: list[list[tuple]]
) -> Tables:
    """Build tables where the n-th (sku, quantity) basket is order n of customer n, at price 1."""
    ids = {sku: product_id for product_id, sku in enumerate(stock, 1)}
    orders = list(enumerate(baskets, 1))
    rows_by_table = {
        "products": [{"product_id": ids[sku], "sku": sku, "price": 1} for sku in stock],
        "stock": [
            {"stock_id": ids[sku], "sku": sku, "quantity": stock[sku]} for sku in stock
        ],
        "order_headers": [
            {"order_id": n, "source_order_id": n, "customer_id": n} for n, _ in orders
        ],
        "order_items": [
            {"order_id": n, "product_id": ids[sku], "quantity": quantity}
            for n, basket in orders
            for sku, quantity in basket
        ],
    }
    return Tables(lambda name: table(spark, name, rows_by_table.get(name, [])))


def with_crash_after_publish(warehouse: Warehouse, table_name: str) -> Warehouse:
    """Return a warehouse on the same root that raises after publishing an append to the table."""

    class CrashingWarehouse(Warehouse):
        @contextmanager
        def publish(self, *args, **kwargs):
            with super().publish(*args, **kwargs) as draft:
                yield draft
            if table_name in draft.appended:
                raise RuntimeError("the process died")

    return CrashingWarehouse(warehouse.spark, warehouse.root)


def to_multiset(rows: DataFrame | pa.Table | Iterable[dict | tuple]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(f"{value:.12g}" if isinstance(value, float) else value for value in row)
        for row in values
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, reporting only the first few differences."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]}, missing {missing[:5]}"


def get_query_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of a built-in query, or None if it has none."""
    module = f"{query.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


def run_sql(statement: str, dataset_dir: str) -> pa.Table:
    """Run a statement in an in-process DuckDB, with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for a block: the number of rows `read`, `shuffled` and `written`.

    Also includes `bytes_read`, `bytes_shuffled` and `bytes_returned`. Populated on exit.
    """
    [event_log] = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    listener_bus = spark._jsc.sc().listenerBus()
    metrics = Counter()
    listener_bus.waitUntilEmpty()
    start_offset = event_log.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                if task_metrics := json.loads(line).get("Task Metrics"):
                    metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                    metrics["bytes_read"] += task_metrics["Input Metrics"]["Bytes Read"]
                    metrics["bytes_returned"] += task_metrics["Result Size"]
                    shuffle_metrics = task_metrics["Shuffle Write Metrics"]
                    metrics["shuffled"] += shuffle_metrics["Shuffle Records Written"]
                    metrics["bytes_shuffled"] += shuffle_metrics[
                        "Shuffle Bytes Written"
                    ]
                    metrics["written"] += task_metrics["Output Metrics"][
                        "Records Written"
                    ]
