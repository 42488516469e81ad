"""Data quality audits and repair jobs for the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.analytics import loads, reconciliation
from stockturn.operators import constraints, orders
from stockturn.plans import maintenance, takeover
from stockturn.queries.working import create_warehouse_from_dataset
from stockturn.schemas import BUSINESS_KEYS, UNIQUE_KEYS
from stockturn.sources.tables import read_tables


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary, unique and business keys."""
    return constraints.check_all_unique(
        read_tables(spark, folder), UNIQUE_KEYS + BUSINESS_KEYS
    )


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rows that violate a foreign key constraint."""
    tables = read_tables(spark, folder)
    return constraints.check_foreign_keys(tables, tables)


def invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored orders that cannot be allocated or valued safely, with the reasons."""
    return constraints.invalid_orders(read_tables(spark, folder))


def left_out_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored items that are excluded from allocation, with the reason for each."""
    return orders.left_out_items(read_tables(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the orders whose headers are inconsistent with the ledgers."""
    return reconciliation.ledger_reconciliation(read_tables(spark, folder))


def double_debit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the stock that reruns debited more than once."""
    return reconciliation.double_debits(read_tables(spark, folder))


def staging_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging with items to find lines that are missing, extra or not yet normalised."""
    return reconciliation.staging_item_reconciliation(read_tables(spark, folder))


def batch_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how much of each batch was new, reloaded or late-arriving."""
    return loads.profile_batches(read_tables(spark, folder).staging)


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between feed prices and catalogue prices."""
    tables = read_tables(spark, folder)
    return loads.compute_price_drift(tables.staging, tables.products)


def repair_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Update ledger rows to reference the correct order header and return the repaired rows."""
    return maintenance.repair_ledger_keys(create_warehouse_from_dataset(spark, folder))


def collapse_duplicate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate headers by order and customer, then count the rows that reference each header."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    merge_counts = maintenance.collapse_duplicate_headers(warehouse)
    header_usage = reconciliation.header_usage(warehouse.snapshot().tables)
    return header_usage.join(merge_counts, "order_id", "left").selectExpr(
        "order_id",
        "source_order_id",
        "customer_id",
        "status",
        "coalesce(merged_headers, 1) AS merged_headers",
        "item_rows",
        "fulfilment_rows",
        "purchase_rows",
    )


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Repair all key constraint violations, merge duplicate records and log each change."""
    return takeover.repair_warehouse(create_warehouse_from_dataset(spark, folder))


def compact_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite staging without duplicates and return each record with its original copy count."""
    return maintenance.compact_staging(create_warehouse_from_dataset(spark, folder))
