"""Service level, product and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.analytics import customers, demand, products, service
from stockturn.operators.orders import get_all_lines, get_processed_lines
from stockturn.queries.working import (
    LAST_WEEK_END,
    RUN_DATE,
    create_warehouse_from_dataset,
)
from stockturn.sources.tables import read_tables


def order_fulfilment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each order's fulfilment attempts and wait time in days."""
    return service.summarize_order_histories(read_tables(spark, folder).fulfilments)


def run_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fill rate and the processed, pending and retry counts per run date."""
    return service.compute_fill_rates(read_tables(spark, folder).fulfilments)


def product_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of delayed orders per product and month."""
    tables = read_tables(spark, folder)
    return service.compute_product_delay_rates(tables.purchases, tables.products)


def backlog_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate open orders by shipping service and age."""
    return service.compute_backlog_ageing(read_tables(spark, folder), RUN_DATE)


def processed_value_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up processed orders by month, country and state, with subtotals."""
    return service.rollup_processed_value(read_tables(spark, folder))


def sku_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product an ABC class based on the value of its processed lines."""
    tables = read_tables(spark, folder)
    return products.classify_abc(get_processed_lines(tables), tables.products)


def skus_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-purchased product pairs, where a stockout of one delays the other."""
    return products.find_co_purchased_pairs(
        get_all_lines(read_tables(spark, folder), distinct=False)
    )


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate days of supply per SKU from on-hand and incoming stock at the recent demand rate."""
    tables = read_tables(spark, folder)
    return demand.compute_days_of_supply(
        tables.staging, tables.stock, tables.stock_receipts, LAST_WEEK_END
    )


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each customer's delivery address history."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    with warehouse.publish() as draft:
        draft.replace(
            "address_history", customers.address_history(draft.table("staging"))
        )
    return warehouse.table("address_history")


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records linked by a shared tax ID, email or phone number."""
    return customers.resolve_customer_identities(read_tables(spark, folder).customers)
