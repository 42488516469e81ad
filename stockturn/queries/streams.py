"""Queries that run the streaming jobs against a replay of the dataset.

The data is replayed in two chunks. The stream stops after each, so the second run always resumes
from a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stockturn.analytics.demand import DEMAND_KEY
from stockturn.operators.receipts import receipt_totals
from stockturn.plans.normalising import load_products, seed_stock
from stockturn.plans.receiving import receive
from stockturn.primitives.joins import stack
from stockturn.queries.working import (
    RUN_DATE,
    create_empty_warehouse,
    create_warehouse_from_dataset,
)
from stockturn.session import run_concurrently
from stockturn.sources.replay import replay_feed, replay_table
from stockturn.sources.tables import read_tables
from stockturn.streaming.alerts import get_current_alerts, start_stock_alerts
from stockturn.streaming.demand import DAILY_DEMAND, start_daily_demand
from stockturn.streaming.feed import start_fulfilment, start_loading
from stockturn.streaming.receipts import start_receiving
from stockturn.streaming.statuses import STATUS_CHANGES, start_status_log


def stream_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfil orders batch by batch as files arrive, and return each order's final status."""
    tables = read_tables(spark, folder)
    warehouse = create_empty_warehouse(spark)
    for inbox in replay_feed(tables.feed_lines).deliveries():
        query = start_fulfilment(
            warehouse, inbox, lambda: tables.stock_receipts, RUN_DATE
        )
        query.awaitTermination()
    return (
        warehouse.snapshot()
        .by_batch("fulfilments")
        .groupBy("source_order_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("min(batch_id) AS first_batch_id"),
            expr("max(batch_id) AS last_batch_id"),
            expr("max_by(status, batch_id) AS status"),
            expr("max_by(value, batch_id) AS value"),
        )
    )


def stream_feed_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed files as they arrive, and return loaded and quarantined counts per file."""
    warehouse = create_empty_warehouse(spark)
    for inbox in replay_feed(read_tables(spark, folder).feed_lines).deliveries():
        start_loading(warehouse, inbox).awaitTermination()
    return (
        stack([warehouse.table("staging"), warehouse.table("quarantine")])
        .groupBy("file_id", "batch_id")
        .agg(
            expr("count_if(file IS NULL) AS loaded_rows"),
            expr("count(file) AS quarantined_rows"),
            expr("count(DISTINCT source_order_id) AS order_count"),
            expr("coalesce(sum(quantity), 0) AS units"),
        )
    )


def stream_daily_sku_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate daily demand per SKU as staged batches arrive."""
    warehouse = create_empty_warehouse(spark)
    staging_df = read_tables(spark, folder).staging.select("batch_id", *DEMAND_KEY)
    replay, staging_stream = replay_table(staging_df, col("batch_id"))
    for _ in replay.deliveries():
        start_daily_demand(warehouse, staging_stream).awaitTermination()
    return DAILY_DEMAND.read(warehouse.snapshot())


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status change log from ledger entries that arrive out of order."""
    warehouse = create_empty_warehouse(spark)
    hash_bucket = expr("int(xxhash64(fulfilment_id) < 0)")
    replay, ledger_stream = replay_table(
        read_tables(spark, folder).fulfilments, hash_bucket
    )
    for _ in replay.deliveries():
        start_status_log(warehouse, ledger_stream).awaitTermination()
    return STATUS_CHANGES.read(warehouse.snapshot()).drop("revision")


def stream_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag SKUs whose new demand exceeds supply as orders and stock receipts arrive."""
    tables = read_tables(spark, folder)
    warehouse = create_empty_warehouse(spark)
    (feed_replay, feed_stream), (receipts_replay, receipts_stream) = run_concurrently(
        spark,
        lambda: replay_table(tables.feed_lines, col("batch_id")),
        lambda: replay_table(tables.stock_receipts, col("batch_id")),
    )
    for _ in zip(feed_replay.deliveries(), receipts_replay.deliveries()):
        start_stock_alerts(
            warehouse, feed_stream, receipts_stream, tables.stock
        ).awaitTermination()
    return get_current_alerts(warehouse.snapshot())


def stream_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Book receipts that arrive out of order, and return the totals applied to stock.

    Stock rows for newly staged SKUs are created after the stream ends, so their receipts are
    deferred until then.
    """
    warehouse = create_warehouse_from_dataset(spark, folder)
    hash_bucket = expr("int(xxhash64(delta) < 0)")
    replay, receipts_stream = replay_table(
        read_tables(spark, folder).stock_receipts, hash_bucket
    )
    for _ in replay.deliveries():
        start_receiving(warehouse, receipts_stream).awaitTermination()
    with warehouse.publish() as transaction:
        load_products(transaction, transaction.table("staging"))
        seed_stock(transaction)
    unbooked_df = receive(warehouse)
    return receipt_totals(
        warehouse.table("booked_receipts"), unbooked_df, warehouse.table("stock")
    )
