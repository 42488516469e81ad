"""Select open orders, aggregate their demand, and rank them for stock allocation.

An *order* is identified by its `source_order_id`. It may have multiple headers, and it is *open*
until any of them is marked processed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from stockturn.functions.money import total
from stockturn.functions.status import IS_PROCESSED
from stockturn.policy import DEFAULT_POLICY, Policy
from stockturn.primitives.joins import semi_join, anti_join
from stockturn.primitives.narrowing import prefilter_by_keys
from stockturn.primitives.numbering import nulls_last, number_rows
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import Tables


@dataclass(frozen=True)
class OrderBook:
    """Orders to allocate in a run: their `lines`, and a `queue` with one ranked row per order."""

    lines: DataFrame
    queue: DataFrame


def build_order_book(tables: Tables, policy: Policy = DEFAULT_POLICY) -> OrderBook:
    """Select and rank orders according to `policy`. Both resulting DataFrames are materialized."""
    if policy.reprocess:
        lines = get_all_lines(tables, policy.distinct)
        headers = tables.order_headers
    else:
        lines = get_open_lines(tables, policy.distinct)
        headers = filter_unprocessed_headers(tables.order_headers)
    lines = materialize(lines)
    return OrderBook(
        lines, queue_orders(summarize_orders(lines, headers), policy.priority)
    )


def build_order_lines(
    items: DataFrame, headers: DataFrame, products: DataFrame, distinct: bool = True
) -> DataFrame:
    """Build allocatable lines from items with an order, a known product and a quantity >= 0.

    Columns: `source_order_id`, `product_id`, `quantity`, `sku`, `price`.
    """
    lines = (
        items.where("quantity >= 0")
        .join(headers.where("source_order_id IS NOT NULL"), "order_id")
        .select("source_order_id", "product_id", "quantity")
    )
    if distinct:
        lines = lines.distinct()
    return lines.join(products, "product_id").selectExpr(*lines.columns, "sku", "price")


def get_all_lines(tables: Tables, distinct: bool = True) -> DataFrame:
    """Return the lines of all orders, regardless of status."""
    return build_order_lines(
        tables.order_items, tables.order_headers, tables.products, distinct
    )


def filter_unprocessed_headers(headers: DataFrame) -> DataFrame:
    """Return headers not marked processed, a superset of the headers of open orders."""
    return headers.where(f"NOT {IS_PROCESSED}")


def get_open_lines(tables: Tables, distinct: bool = True) -> DataFrame:
    """Return the lines of orders that are pending or have no allocation decision yet."""
    unprocessed = filter_unprocessed_headers(tables.order_headers)
    processed = prefilter_by_keys(
        tables.order_headers.where(IS_PROCESSED), unprocessed, "source_order_id"
    )
    items = prefilter_by_keys(tables.order_items, unprocessed, "order_id")
    open_headers = anti_join(unprocessed, processed, "source_order_id")
    return build_order_lines(items, open_headers, tables.products, distinct)


def get_processed_lines(tables: Tables) -> DataFrame:
    """Return the lines of orders with at least one processed header."""
    headers = tables.order_headers
    headers = semi_join(headers, headers.where(IS_PROCESSED), "source_order_id")
    return build_order_lines(tables.order_items, headers, tables.products)


def left_out_items(tables: Tables, items: DataFrame | None = None) -> DataFrame:
    """Return items excluded from the order lines, each with the first applicable `reason`.

    Checks `items` if provided, otherwise the entire `order_items` table.
    """
    items = tables.order_items if items is None else items
    headers = tables.order_headers.selectExpr(
        "order_id", "source_order_id", "true AS has_header"
    )
    products = tables.products.selectExpr("product_id", "true AS has_product")
    reason_expr = """
        CASE WHEN has_header IS NULL THEN 'unknown_header'
             WHEN source_order_id IS NULL THEN 'no_source_order'
             WHEN has_product IS NULL THEN 'unknown_product'
             WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity' END"""
    return (
        items.join(headers, "order_id", "left")
        .join(products, "product_id", "left")
        .selectExpr(
            "item_id", "order_id", "product_id", "quantity", f"{reason_expr} AS reason"
        )
        .where("reason IS NOT NULL")
    )


def aggregate_product_demand(lines: DataFrame) -> DataFrame:
    """Compute the total (`needed`) and maximum (`largest_line`) quantity per order and product."""
    return lines.groupBy("source_order_id", "product_id", "sku", "price").agg(
        expr("sum(quantity) AS needed"), expr("max(quantity) AS largest_line")
    )


def summarize_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the line count, units, value and header attributes of each order that has lines."""
    line_totals = lines.groupBy("source_order_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(quantity) AS units"),
        total("quantity * price").alias("value"),
    )
    header_attributes = headers.groupBy("source_order_id").agg(
        expr("min(order_id) AS order_id"),
        expr("min(customer_id) AS customer_id"),
        expr("min(payment_date) AS payment_date"),
    )
    return line_totals.join(header_attributes, "source_order_id")


def priority_by_customer(orders: DataFrame, name: str = "turn") -> DataFrame:
    """Rank orders by customer id, starting at 1."""
    return number_rows(orders, name, nulls_last("customer_id", "source_order_id"))


def priority_by_value(orders: DataFrame, name: str = "turn") -> DataFrame:
    """Rank orders by descending value, starting at 1."""
    return number_rows(orders, name, [desc_nulls_last("value"), "source_order_id"])


def priority_by_payment_date(orders: DataFrame, name: str = "turn") -> DataFrame:
    """Rank orders by payment date, starting at 1, with unpaid orders last."""
    return number_rows(orders, name, nulls_last("payment_date", "source_order_id"))


def queue_orders(orders: DataFrame, priority: str) -> DataFrame:
    """Assign each order its queue position (`turn`) using the given `Policy` priority."""
    rankers = {
        "customer": priority_by_customer,
        "value": priority_by_value,
        "payment_date": priority_by_payment_date,
    }
    return rankers[priority](orders)
