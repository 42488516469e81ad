"""Check stock availability for orders, and apply restocks and debits.

Orders join to stock on SKU. A SKU's stock on hand is the sum of its rows, or 0 if it has none.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stockturn.functions.status import IS_PROCESSED
from stockturn.operators.orders import aggregate_product_demand
from stockturn.primitives.joins import lookup_join


def stock_by_sku(stock: DataFrame) -> DataFrame:
    """Return the total units `on_hand` and the lowest `stock_id` for each SKU."""
    return (
        stock.where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            expr("min(stock_id) AS stock_id"),
            expr("coalesce(sum(quantity), 0) AS on_hand"),
        )
    )


def add_stock_on_hand(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add an `on_hand` column with the stock level of each row's SKU."""
    joined = lookup_join(df, stock_by_sku(stock).drop("stock_id"), "sku", "left")
    return joined.selectExpr(*df.columns, "coalesce(on_hand, 0) AS on_hand")


def find_short_lines(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Return lines whose quantity exceeds the SKU's stock on hand, with the `shortfall`."""
    short_lines = add_stock_on_hand(lines, stock).where("on_hand < quantity")
    return short_lines.withColumn("shortfall", expr("quantity - on_hand"))


def check_order_availability(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Check whether stock covers each order in full, ignoring demand from other orders."""
    return (
        add_stock_on_hand(aggregate_product_demand(lines), stock)
        .groupBy("source_order_id")
        .agg(
            expr("count(*) AS sku_count"),
            expr("count_if(needed > on_hand) AS short_skus"),
            expr("bool_and(needed <= on_hand) AS available"),
            expr("bool_and(largest_line <= on_hand) AS available_by_line"),
        )
    )


def restock(stock: DataFrame, receipts: DataFrame, by: str = "stock_id") -> DataFrame:
    """Add each receipt's `delta` to stock, matching on `stock_id` or `sku`.

    Receipts matched on SKU apply to the SKU's lowest `stock_id`. Unmatched receipts are ignored.
    Adds a `moved` column with the net change, which is null for rows without a receipt.
    """
    movements = (
        receipts.where("delta IS NOT NULL").groupBy(by).agg(expr("sum(delta) AS moved"))
    )
    if by == "sku":
        movements = movements.join(stock_by_sku(stock), "sku").select(
            "stock_id", "moved"
        )
    new_quantity = expr("coalesce(coalesce(quantity, 0) + moved, quantity)")
    return stock.join(movements, "stock_id", "left").withColumn(
        "quantity", new_quantity
    )


def select_stock(stock: DataFrame, stock_ids: Collection[int]) -> DataFrame:
    """Return the stock rows with the given ids."""
    return stock.where(col("stock_id").isin(*stock_ids))


def restock_by_ids(
    stock: DataFrame, stock_ids: Collection[int], units: int
) -> DataFrame:
    """Add `units` to each row in `stock_ids`. See `restock` for the `moved` column."""
    return restock(
        stock, select_stock(stock, stock_ids).withColumn("delta", lit(units))
    )


def debit_stock(stock: DataFrame, lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduct processed orders' quantities from stock. See `restock` for the `moved` column."""
    processed_lines = lines.join(
        decisions.where(IS_PROCESSED), "source_order_id", "left_semi"
    )
    return restock(
        stock, processed_lines.selectExpr("sku", "-quantity AS delta"), by="sku"
    )
