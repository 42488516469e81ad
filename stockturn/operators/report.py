"""The order line report: order items enriched with order, customer, SKU and catalogue value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from stockturn.functions.money import as_money, total
from stockturn.primitives.joins import lookup_join
from stockturn.primitives.numbering import nulls_last, number_rows


def join_order_lines(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich items with the order and customer from headers and the SKU and price from products.

    Uses inner joins, which drop items without a header or product and headers without items.
    """
    return (
        items.join(
            headers.select("order_id", "source_order_id", "customer_id"), "order_id"
        )
        .join(products.select("product_id", "sku", "price"), "product_id")
        .selectExpr(*items.columns, "source_order_id", "customer_id", "sku", "price")
    )


def compute_line_values(lines: DataFrame) -> DataFrame:
    """Select the report columns, computing `line_value` as quantity * price, ignoring currency."""
    line_value = as_money("quantity * price").alias("line_value")
    return lines.select(
        "source_order_id",
        "sku",
        "quantity",
        "customer_id",
        "price",
        line_value,
        "product_id",
    )


def order_line_report(
    items: DataFrame, headers: DataFrame, products: DataFrame, distinct: bool = True
) -> DataFrame:
    """Return all order lines with their values, deduplicated if `distinct` is true."""
    lines = items.join(headers, "order_id").select(
        "source_order_id", "customer_id", "product_id", "quantity"
    )
    return compute_line_values(
        (lines.distinct() if distinct else lines).join(products, "product_id")
    )


def filter_lines(
    report: DataFrame,
    customer_id: int | None = None,
    source_order_id: int | None = None,
) -> DataFrame:
    """Filter lines by customer, order or both. Predicates are pushed down to the header scan."""
    for column, value in (
        ("customer_id", customer_id),
        ("source_order_id", source_order_id),
    ):
        if value is not None:
            report = report.where(col(column) == value)
    return report


def get_customers_with_orders(report: DataFrame) -> DataFrame:
    """Return the distinct ids of customers with at least one line."""
    return report.select("customer_id").distinct()


def get_customer_orders(report: DataFrame) -> DataFrame:
    """Return the distinct (customer, order) pairs with at least one line."""
    return report.select("customer_id", "source_order_id").distinct()


def compute_order_totals(report: DataFrame) -> DataFrame:
    """Sum the line values of each order."""
    return report.groupBy("source_order_id").agg(
        total("line_value").alias("order_value")
    )


def with_order_totals(report: DataFrame) -> DataFrame:
    """Add the order total to each line as `order_value`."""
    return lookup_join(
        report, compute_order_totals(report), "source_order_id", nulls_match=True
    )


def rank_lines_by_value(report: DataFrame) -> DataFrame:
    """Rank all lines by descending value. The rank is a column, so it survives shuffles."""
    tie_breakers = nulls_last(
        "source_order_id", "sku", "quantity", "customer_id", "product_id"
    )
    return number_rows(
        report, "line_rank", [desc_nulls_last("line_value"), *tie_breakers]
    )


def find_most_frequent_customer(headers: DataFrame) -> int | None:
    """Return the id of the customer with the most headers, breaking ties by lowest id."""
    counts = headers.where("customer_id IS NOT NULL").groupBy("customer_id").count()
    top_customer = counts.orderBy(desc("count"), "customer_id").first()
    return top_customer.customer_id if top_customer else None
