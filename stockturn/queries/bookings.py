"""Individual write steps of a run: stock receipts, debits, status updates and ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from stockturn.operators import ledgers, stock
from stockturn.operators.allocation import allocate
from stockturn.operators.orders import get_open_lines
from stockturn.plans.dispatching import dispatch
from stockturn.plans.receiving import receive
from stockturn.queries.working import (
    RUN_DATE,
    TOP_UP_STOCK_IDS,
    TOP_UP_UNITS,
    create_warehouse_from_dataset,
)
from stockturn.sources.scratch import scratch_path
from stockturn.sources.tables import read_tables


def restock(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all receipts by stock ID and return the stock rows with their received quantities."""
    receipts = read_tables(spark, folder).stock_receipts
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        updated_stock = draft.rewrite(
            "stock", stock.restock(draft.table("stock"), receipts)
        )
    return updated_stock.withColumn("received", expr("coalesce(moved, 0)")).drop(
        "moved"
    )


def restock_listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fixed top-up and return all stock rows, flagging those in `TOP_UP_STOCK_IDS`."""
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        restocked = stock.restock_by_ids(
            draft.table("stock"), TOP_UP_STOCK_IDS, TOP_UP_UNITS
        )
        updated_stock = draft.rewrite("stock", restocked)
    return updated_stock.withColumn("listed", isnotnull("moved")).drop("moved")


def unbooked_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all receipts by SKU and return the unapplied receipts, each with a reason."""
    return receive(
        create_warehouse_from_dataset(spark, folder),
        read_tables(spark, folder).stock_receipts,
    )


def debit_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Debit stock for accepted orders and return each SKU's opening and closing balance."""
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        allocation = allocate(draft.tables)
        debited = stock.debit_stock(
            draft.table("stock"), allocation.lines, allocation.decisions
        )
        updated_stock = draft.rewrite("stock", debited)
    return (
        updated_stock.where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            expr("-coalesce(sum(moved), 0) AS debited"),
            expr("coalesce(sum(quantity), 0) AS closing"),
        )
        .selectExpr("sku", "closing + debited AS opening", "debited", "closing")
    )


def update_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply allocation decisions to the order headers and return their old and new statuses."""
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        decisions = allocate(draft.tables).decisions
        headers = ledgers.update_order_status(draft.table("order_headers"), decisions)
        updated_headers = draft.rewrite("order_headers", headers)
    return updated_headers.select("order_id", "source_order_id", "old_status", "status")


def fulfilment_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Append a fulfilment ledger entry per allocation decision and return the new entries."""
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        decisions = allocate(draft.tables).decisions
        entries = ledgers.build_fulfilment_entries(
            decisions, draft.table("fulfilments"), RUN_DATE
        )
        draft.append("fulfilments", entries)
    return draft.added("fulfilments")


def join_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Join each open order line to its order's earliest purchase date in staging."""
    tables = read_tables(spark, folder)
    return ledgers.join_purchase_dates(get_open_lines(tables), tables.staging).drop(
        "price"
    )


def processed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next run's picking list: lines of orders it would fulfil, with purchase dates."""
    tables = read_tables(spark, folder)
    return ledgers.build_processed_purchases(allocate(tables), tables.staging)


def dispatch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one shipment for each order that the next run would fulfil."""
    return dispatch(read_tables(spark, folder), scratch_path(spark, "dispatch"))


def pending_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of orders that the next run would leave pending, with purchase dates."""
    tables = read_tables(spark, folder)
    return ledgers.build_pending_purchases(allocate(tables), tables.staging)


def append_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Append a purchase entry per line with an allocation decision and return the new entries."""
    return _append_purchases(spark, folder, fanout=False)


def append_purchases_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Like `append_purchases`, but repeat each line for every staged row of its order."""
    return _append_purchases(spark, folder, fanout=True)


def _append_purchases(spark: SparkSession, folder: str, fanout: bool) -> DataFrame:
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        tables = draft.tables
        allocation = allocate(tables).stored()
        entries = ledgers.build_purchase_entries(
            allocation, tables.staging, tables.purchases, fanout
        )
        draft.append("purchases", entries)
    return draft.added("purchases")
