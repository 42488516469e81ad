"""Queries for stock allocation under different policies and for shortage analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.analytics import most_value, scenarios, shortages
from stockturn.operators.allocation import allocate
from stockturn.operators.orders import get_open_lines
from stockturn.policy import Policy
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import read_tables


def allocate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to open orders by ascending customer id, as a dry run that books nothing."""
    decisions = allocate(read_tables(spark, folder)).decisions
    return decisions.select("source_order_id", "turn", "customer_id", "value", "status")


def allocate_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to open orders by descending order value."""
    decisions = allocate(read_tables(spark, folder), Policy(priority="value")).decisions
    return decisions.select("source_order_id", "turn", "value", "status")


def allocate_by_payment_date(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to open orders by ascending payment date."""
    decisions = allocate(
        read_tables(spark, folder), Policy(priority="payment_date")
    ).decisions
    return decisions.select("source_order_id", "turn", "payment_date", "status")


def allocate_counting_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate stock to open orders, treating duplicate lines as repeat purchases."""
    decisions = allocate(read_tables(spark, folder), Policy(distinct=False)).decisions
    return decisions.select("source_order_id", "line_count", "units", "value", "status")


def allocate_for_most_value(spark: SparkSession, folder: str) -> DataFrame:
    """Select open orders to fulfil in full, approximately maximising total value given the stock."""
    tables = read_tables(spark, folder)
    return most_value.allocate_max_value(
        materialize(get_open_lines(tables)), tables.stock
    )


def compare_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Show which customers gain or lose if the highest-value orders are allocated first."""
    return scenarios.compare_priorities(read_tables(spark, folder))


def retry_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the batch of receipts after which each open order can ship."""
    return scenarios.retry_after_receipts(read_tables(spark, folder))


def explain_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the products that had insufficient stock when each pending order was evaluated."""
    tables = read_tables(spark, folder)
    return shortages.explain_pending(allocate(tables), tables.stock)


def reorder_list(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reorder quantities needed to fulfil every order that a run leaves pending."""
    tables = read_tables(spark, folder)
    return shortages.compute_reorder_quantities(allocate(tables), tables.stock)


def blocking_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find the SKUs that are the only shortage blocking a pending order."""
    tables = read_tables(spark, folder)
    return shortages.find_blocking_skus(allocate(tables), tables.stock)


def stock_contention_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the open orders that compete for scarce stock."""
    tables = read_tables(spark, folder)
    return shortages.find_contention_groups(
        materialize(get_open_lines(tables)), tables.stock
    )
