"""What-if allocation scenarios for open orders. No warehouse tables are modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stockturn.functions.money import sum_or_zero
from stockturn.functions.status import IS_PENDING, IS_PROCESSED
from stockturn.operators.allocation import allocate_orders
from stockturn.operators.orders import (
    summarize_orders,
    get_open_lines,
    build_order_book,
    queue_orders,
)
from stockturn.operators.stock import debit_stock, restock
from stockturn.policy import Policy
from stockturn.primitives.joins import stack
from stockturn.schemas import PENDING
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import Tables


def compare_priorities(tables: Tables) -> DataFrame:
    """Compare each customer's served orders and amounts under customer and value priority."""
    lines = materialize(get_open_lines(tables))
    orders = materialize(summarize_orders(lines, tables.order_headers))

    def simulate_allocation(priority: str) -> DataFrame:
        decisions = allocate_orders(queue_orders(orders, priority), lines, tables.stock)
        return decisions.selectExpr(
            "customer_id", "value", f"{IS_PROCESSED} AS {priority}_first"
        )

    allocations = run_concurrently(
        lines.sparkSession,
        partial(simulate_allocation, "customer"),
        partial(simulate_allocation, "value"),
    )
    return (
        stack(allocations)
        .groupBy("customer_id")
        .agg(
            expr("count(customer_first) AS open_orders"),
            expr("count_if(customer_first) AS orders_customer_first"),
            expr("count_if(value_first) AS orders_value_first"),
            sum_or_zero("value", where="customer_first").alias("amount_customer_first"),
            sum_or_zero("value", where="value_first").alias("amount_value_first"),
        )
    )


def retry_after_receipts(tables: Tables, priority: str = "customer") -> DataFrame:
    """Retry open orders after each stock receipt batch and report the batch that fulfils each one.

    Queue positions do not change between attempts, so the queue is sorted only once.
    """
    receipts = tables.stock_receipts
    stock = tables.stock
    batch_ids = sorted(
        row.batch_id for row in receipts.select("batch_id").distinct().collect()
    )
    order_book = build_order_book(tables, Policy(priority=priority))
    queue = order_book.queue.select("source_order_id", "turn")
    pending_lines = order_book.lines

    outcomes = []
    for attempt, batch_id in enumerate(batch_ids, start=1):
        batch_receipts = receipts.where(col("batch_id") == batch_id)
        stock = materialize(restock(stock, batch_receipts).drop("moved"))
        decisions = materialize(allocate_orders(queue, pending_lines, stock))
        outcomes.append(
            decisions.where(IS_PROCESSED).selectExpr(
                "source_order_id",
                f"{attempt}L AS attempts",
                "status",
                f"{batch_id}L AS processed_batch_id",
            )
        )
        stock = debit_stock(stock, order_book.lines, decisions).drop("moved")
        queue = decisions.where(IS_PENDING).drop("status")
        pending_lines = order_book.lines.join(queue, "source_order_id", "left_semi")

    unfulfilled = queue.select(
        "source_order_id",
        lit(len(batch_ids)).cast("bigint").alias("attempts"),
        lit(PENDING if batch_ids else None).cast("string").alias("status"),
        lit(None).cast("bigint").alias("processed_batch_id"),
    )
    return stack([unfulfilled, *outcomes])
