"""Service-level metrics: wait times, fill rates, backlog ageing and processed order value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from stockturn.functions.money import sum_or_zero
from stockturn.functions.status import IS_PENDING, IS_PROCESSED
from stockturn.operators.orders import get_open_lines
from stockturn.sources.tables import Tables


def summarize_order_histories(fulfilments: DataFrame) -> DataFrame:
    """Summarize each order's attempts, days until processed, and whether it reverted to pending."""
    sort_key = "struct(fulfilment_date, fulfilment_id)"
    return (
        fulfilments.where("source_order_id IS NOT NULL AND fulfilment_date IS NOT NULL")
        .groupBy("source_order_id")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"count_if({IS_PENDING}) AS pending_attempts"),
            expr("min(fulfilment_date) AS first_date"),
            expr(f"min({sort_key}) FILTER (WHERE {IS_PROCESSED}) AS first_processed"),
            expr(f"max({sort_key}) FILTER (WHERE {IS_PENDING}) AS last_pending"),
        )
        .selectExpr(
            "source_order_id",
            "attempts",
            "pending_attempts",
            "first_date",
            "first_processed.fulfilment_date AS processed_date",
            "datediff(first_processed.fulfilment_date, first_date) AS days_waited",
            "coalesce(last_pending > first_processed, false) AS reverted",
        )
    )


def compute_fill_rates(fulfilments: DataFrame) -> DataFrame:
    """Compute daily fill rates, with processed and pending counts and values, and retry counts.

    Entries are first aggregated to one row per order and day, so window partition size is bounded
    by the number of days.
    """
    order_days = (
        fulfilments.where(
            f"fulfilment_date IS NOT NULL AND ({IS_PROCESSED} OR {IS_PENDING})"
        )
        .groupBy("source_order_id", "fulfilment_date")
        .agg(
            expr(f"count_if({IS_PROCESSED}) AS processed"),
            expr(f"count_if({IS_PENDING}) AS pending"),
            sum_or_zero("value", where=IS_PROCESSED).alias("processed_value"),
            sum_or_zero("value", where=IS_PENDING).alias("pending_value"),
        )
    )
    pending_date = expr(
        "IF(pending > 0 AND source_order_id IS NOT NULL, fulfilment_date, NULL)"
    )
    first_pending_date = F.min(pending_date).over(Window.partitionBy("source_order_id"))
    return (
        order_days.withColumn("retry", first_pending_date < col("fulfilment_date"))
        .groupBy("fulfilment_date")
        .agg(
            expr("sum(processed) AS processed"),
            expr("sum(pending) AS pending"),
            sum_or_zero("processed_value").alias("processed_value"),
            sum_or_zero("pending_value").alias("pending_value"),
            expr("sum(IF(retry, processed + pending, 0)) AS retries"),
            expr("sum(IF(retry, processed, 0)) AS recovered"),
        )
        .withColumn("fill_rate", expr("processed / (processed + pending)"))
    )


def compute_product_delay_rates(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the fraction of orders that were ever pending, per product and purchase month."""
    return (
        purchases.where("source_order_id IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy("source_order_id", "product_id")
        .agg(
            expr("trunc(min(purchase_date), 'month') AS purchase_month"),
            expr(f"bool_or({IS_PENDING}) AS delayed"),
            expr(f"bool_or({IS_PROCESSED}) AS served"),
        )
        .groupBy("product_id", "purchase_month")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(delayed) AS delayed_orders"),
            expr("count_if(delayed AND NOT served) AS waiting_orders"),
        )
        .join(products, "product_id")
        .selectExpr(
            "product_id",
            "purchase_month",
            "sku",
            "order_count",
            "delayed_orders",
            "waiting_orders",
            "delayed_orders / order_count AS delay_rate",
        )
    )


def compute_backlog_ageing(tables: Tables, as_of_date: date) -> DataFrame:
    """Aggregate open orders by shipping service and age in whole weeks."""
    order_totals = (
        get_open_lines(tables)
        .groupBy("source_order_id")
        .agg(expr("sum(quantity) AS units"), expr("sum(quantity * price) AS value"))
    )
    headers = tables.order_headers.groupBy("source_order_id").agg(
        expr("min_by(ship_service, order_id) AS ship_service"),
        expr("min_by(order_date, order_id) AS order_date"),
        expr(f"bool_or({IS_PENDING}) AS pending"),
    )
    age_weeks = expr(
        f"int(floor(datediff(DATE '{as_of_date}', order_date) / 7)) AS age_weeks"
    )
    return (
        order_totals.join(headers, "source_order_id")
        .groupBy("ship_service", age_weeks)
        .agg(
            expr("count(*) AS open_orders"),
            expr("count_if(pending) AS pending_orders"),
            expr("sum(units) AS units"),
            sum_or_zero("value").alias("value"),
        )
    )


def rollup_processed_value(tables: Tables) -> DataFrame:
    """Roll up processed orders by month, country and state, counting each order once.

    `depth` is the number of grouping columns that apply to a row, from 0 (grand total) to 3.
    """
    first_entries = (
        tables.fulfilments.where(IS_PROCESSED)
        .where("source_order_id IS NOT NULL AND fulfilment_date IS NOT NULL")
        .groupBy("source_order_id")
        .agg(expr("min(struct(fulfilment_date, fulfilment_id, value)) AS entry"))
    )
    order_customers = tables.order_headers.groupBy("source_order_id").agg(
        expr("min_by(customer_id, order_id) AS customer_id")
    )
    locations = tables.customers.selectExpr(
        "customer_id", "customer_id AS found", "country", "state"
    )
    rollup_cols = ("fulfilment_month", "country", "state")
    return (
        first_entries.join(order_customers, "source_order_id", "left")
        .join(locations, "customer_id", "left")
        .withColumn("fulfilment_month", trunc("entry.fulfilment_date", "month"))
        .rollup(*rollup_cols)
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr("count(*) AS order_count"),
            expr("count(DISTINCT found) AS customer_count"),
            sum_or_zero("entry.value").alias("value"),
        )
        .select("depth", *rollup_cols, "order_count", "customer_count", "value")
    )
