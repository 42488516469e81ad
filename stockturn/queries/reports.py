"""Order line reports: joins, line values, totals, rankings and stock availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.operators import orders, report, stock
from stockturn.plans.processing import materialize_report
from stockturn.queries.working import create_warehouse_from_dataset
from stockturn.sources.tables import Tables, read_tables


def order_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the materialized report of deduplicated order lines at catalogue prices."""
    return materialize_report(create_warehouse_from_dataset(spark, folder))


def join_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Join order items to their headers and products, keeping duplicates."""
    tables = read_tables(spark, folder)
    return report.join_order_lines(
        tables.order_items, tables.order_headers, tables.products
    )


def value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order line's value at the catalogue price, keeping duplicates."""
    return _build_order_line_report(read_tables(spark, folder), distinct=False)


def customers_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers who have at least one order line."""
    return report.get_customers_with_orders(
        _build_order_line_report(read_tables(spark, folder), distinct=False)
    )


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's orders that have at least one line."""
    return report.get_customer_orders(
        _build_order_line_report(read_tables(spark, folder), distinct=False)
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total of each order in the report at catalogue prices."""
    return report.compute_order_totals(
        _build_order_line_report(read_tables(spark, folder))
    )


def customer_line_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with their order totals for the customer with the most order headers."""
    tables = read_tables(spark, folder)
    customer_id = report.find_most_frequent_customer(tables.order_headers)
    lines = report.filter_lines(_build_order_line_report(tables), customer_id)
    return report.with_order_totals(lines.where("customer_id IS NOT NULL"))


def lines_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all report lines by value in descending order."""
    return report.rank_lines_by_value(
        _build_order_line_report(read_tables(spark, folder))
    )


def order_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return open orders with their priority ranks by customer and by value."""
    tables = read_tables(spark, folder)
    columns = ("source_order_id", "customer_id", "line_count", "value")
    open_orders = orders.summarize_orders(
        orders.get_open_lines(tables), tables.order_headers
    ).select(*columns)
    open_orders = orders.priority_by_customer(open_orders, "customer_turn")
    open_orders = orders.priority_by_value(open_orders, "value_turn")
    return open_orders.select(*columns, "customer_turn", "value_turn")


def lookup_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return each open order line with the on-hand quantity of its SKU."""
    tables = read_tables(spark, folder)
    return stock.add_stock_on_hand(orders.get_open_lines(tables), tables.stock).drop(
        "price"
    )


def short_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return open order lines whose quantity exceeds stock on hand, ignoring other demand."""
    tables = read_tables(spark, folder)
    return stock.find_short_lines(orders.get_open_lines(tables), tables.stock).drop(
        "price"
    )


def order_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether stock on hand can fulfil each open order, ignoring other orders."""
    tables = read_tables(spark, folder)
    return stock.check_order_availability(orders.get_open_lines(tables), tables.stock)


def _build_order_line_report(tables: Tables, distinct: bool = True) -> DataFrame:
    return report.order_line_report(
        tables.order_items, tables.order_headers, tables.products, distinct
    )
