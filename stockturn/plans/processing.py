"""The processing step: allocate stock to open orders and record the results in the ledgers."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from stockturn.functions.status import IS_PROCESSED
from stockturn.operators import ledgers
from stockturn.operators.allocation import allocate
from stockturn.operators.orders import OrderBook, left_out_items, build_order_book
from stockturn.operators.report import order_line_report
from stockturn.operators.stock import debit_stock
from stockturn.plans import history
from stockturn.policy import DEFAULT_POLICY, Policy
from stockturn.schemas import PRIMARY_KEYS
from stockturn.session import run_concurrently, small_broadcasts
from stockturn.sources.scratch import scratch_scope
from stockturn.sources.tables import Tables
from stockturn.sources.warehouse import Draft, Warehouse


class ProcessingInputs(NamedTuple):
    """The order `book` to allocate in a run, and a superset of those orders' `staging` rows."""

    book: OrderBook
    staging: DataFrame


def read_processing_inputs(draft: Draft, policy: Policy) -> ProcessingInputs:
    """Read the order data needed for a run. This does not depend on stock."""
    tables = draft.tables if policy.reprocess else history.read_open_order_tables(draft)
    return ProcessingInputs(build_order_book(tables, policy), tables.staging)


def write_stock(draft: Draft, updated_stock: DataFrame) -> int:
    """Write the result of a restock or debit, and return the number of affected rows."""
    return draft.replace("stock", updated_stock, affected=isnotnull("moved"))


def write_statuses(draft: Draft, decisions: DataFrame, reprocess: bool = False) -> int:
    """Write the statuses from `decisions`, and return the number of affected headers.

    A processed header is final unless orders are reprocessed, so later runs do not rewrite it.
    """
    name = "order_headers"
    has_decision = isnotnull("decision")
    if reprocess:
        headers = ledgers.update_order_status(draft.table(name), decisions)
        return draft.replace(name, headers, affected=has_decision)
    headers = ledgers.update_order_status(draft.unsettled(name), decisions)
    return draft.settle(name, headers, final=expr(IS_PROCESSED), affected=has_decision)


def process(
    draft: Draft, inputs: ProcessingInputs, run_date: date | None, policy: Policy
) -> dict[str, int]:
    """Allocate stock to the orders in `inputs`, write stock and statuses, then append to ledgers.

    Returns the number of affected rows in each of the four tables.
    """
    tables = draft.tables
    allocation = allocate(tables, policy, inputs.book).stored()
    lines = allocation.lines
    decisions = allocation.decisions
    stock_count, header_count, new_purchases = run_concurrently(
        draft.spark,
        lambda: write_stock(draft, debit_stock(tables.stock, lines, decisions)),
        lambda: write_statuses(draft, decisions, policy.reprocess),
        lambda: ledgers.build_purchase_entries(
            allocation,
            inputs.staging,
            history.read_max_id_candidates(draft, "purchases"),
            policy.fanout,
        ),
    )
    latest_fulfilments = history.read_max_id_candidates(draft, "fulfilments")
    new_fulfilments = ledgers.build_fulfilment_entries(
        decisions, latest_fulfilments, run_date
    )
    fulfilment_count, purchase_count = run_concurrently(
        draft.spark,
        lambda: draft.append("fulfilments", new_fulfilments),
        lambda: draft.append("purchases", new_purchases),
    )
    return {
        "stock": stock_count,
        "order_headers": header_count,
        "fulfilments": fulfilment_count,
        "purchases": purchase_count,
    }


def process_orders(
    warehouse: Warehouse, run_date: date | None = None, policy: Policy = DEFAULT_POLICY
) -> dict[str, int]:
    """Run and publish `process` as a standalone job, listing excluded items in `left_out_items`."""
    with scratch_scope(), small_broadcasts(
        warehouse.spark
    ), warehouse.publish() as draft:
        affected_counts, _ = run_concurrently(
            draft.spark,
            lambda: process(
                draft, read_processing_inputs(draft, policy), run_date, policy
            ),
            lambda: _refresh_left_out_items(draft),
        )
        history.update_key_ranges(draft)
        return affected_counts


def materialize_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild the materialized `order_line_report` table and return it."""
    with warehouse.publish() as draft:
        tables = draft.tables
        report = order_line_report(
            tables.order_items, tables.order_headers, tables.products
        )
        draft.replace("order_line_report", report)
    return warehouse.table("order_line_report")


def fulfilment_history(warehouse: Warehouse) -> DataFrame:
    """Return the allocation decisions from all published runs."""
    return warehouse.table("fulfilments")


def _refresh_left_out_items(draft: Draft) -> None:
    """Refresh `left_out_items` incrementally. Only new or previously excluded items can qualify."""
    name, base = "left_out_items", draft.base
    items = base.table("order_items")
    if name in base.marks:
        watermark = base.marks[name]
        recheck_items = history.near(base, "order_items", base.table(name), "item_id")
        new_items = history.read_from_id(base, "order_items", watermark + 1)
        items = new_items.union(recheck_items.where(col("item_id") <= watermark))
    parent_tables = Tables(
        lambda table: history.near(base, table, items, PRIMARY_KEYS[table])
    )
    draft.replace(name, left_out_items(parent_tables, items))
    [max_item_id] = (
        history.read_max_id_candidates(base, "order_items")
        .agg(F.max("item_id"))
        .first()
    )
    if max_item_id is not None:
        draft.marks[name] = max_item_id
