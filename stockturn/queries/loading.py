"""Queries that ingest and validate feed files and normalise staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.operators import feed
from stockturn.operators.stock import stock_by_sku
from stockturn.plans import maintenance, normalising
from stockturn.plans.loading import append_staging, load_files
from stockturn.primitives.joins import lookup_join
from stockturn.queries.working import (
    create_empty_warehouse,
    materialize_feed_files,
    create_warehouse_from_dataset,
)
from stockturn.schemas import FEED_COLUMNS
from stockturn.session import run_concurrently
from stockturn.sources import feed as feed_source
from stockturn.sources.tables import read_tables


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed files into typed records with their batch ID, file ID and line number."""
    records = feed.feed_records(
        feed_source.read_feed(spark, materialize_feed_files(spark, folder))
    )
    return records.selectExpr("batch_id", "file_id", "line_no", *FEED_COLUMNS)


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid feed records to staging, quarantine malformed lines and return staging."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    with warehouse.publish() as draft:
        load_files(draft, materialize_feed_files(spark, folder))
    return warehouse.table("staging")


def load_feed_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load only files with no malformed lines and return the load status of every file."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.publish() as draft:
        append_staging(
            draft,
            feed_source.read_feed(spark, materialize_feed_files(spark, folder)),
            strict=True,
        )
    return warehouse.table("file_loads")


def feed_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed values that violate their declared type or length."""
    return feed.check_types(read_tables(spark, folder).feed_lines)


def normalise_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise all staging rows into the five business tables and return the new order items."""
    with create_warehouse_from_dataset(spark, folder).publish() as draft:
        normalising.normalise(draft, draft.table("staging"))
    new_items = draft.added("order_items")
    return (
        new_items.join(draft.table("order_headers"), "order_id")
        .join(draft.table("products"), "product_id")
        .select(*new_items.columns, "customer_id", "price")
    )


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new customers from staging and return all customers."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    with warehouse.publish() as draft:
        normalising.load_customers(draft, draft.table("staging"))
    return warehouse.table("customers")


def merge_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new orders and customers from staging and return all order headers."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    with warehouse.publish() as draft:
        staging = draft.table("staging")
        _, orders = run_concurrently(
            spark,
            lambda: normalising.load_customers(draft, staging),
            lambda: normalising.number_orders(draft, staging),
        )
        normalising.load_orders(draft, orders)
    return warehouse.table("order_headers")


def merge_products_and_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new SKUs into `products` and `stock`, and return all products with stock on hand."""
    warehouse = create_warehouse_from_dataset(spark, folder)
    with warehouse.publish() as draft:
        normalising.load_products(draft, draft.table("staging"))
        normalising.seed_stock(draft)
    products = warehouse.table("products")
    products_with_stock = lookup_join(
        products, stock_by_sku(warehouse.table("stock")), "sku", "left"
    )
    return products_with_stock.selectExpr(
        *products.columns, "stock_id", "coalesce(on_hand, 0) AS on_hand"
    )


def upsert_customer_details(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest staged customer details and return each customer's upsert outcome."""
    return maintenance.refresh_customers(create_warehouse_from_dataset(spark, folder))
