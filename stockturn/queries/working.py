"""Temporary warehouses, feed folders and fixed dates shared by the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from stockturn.plans.schema import attach_tables
from stockturn.sources.feed import write_feed
from stockturn.sources.scratch import scratch_path
from stockturn.sources.tables import read_tables
from stockturn.sources.warehouse import Warehouse

# Dates are fixed so that query results are reproducible from one day to the next.
RUN_DATE = date(2025, 9, 29)
LAST_WEEK_START = date(2025, 9, 1)
LAST_WEEK_END = date(2025, 9, 7)
TRAINING_CUTOFF_DATE = date(2025, 8, 4)

# Fixed replenishment: the stock rows to top up and the units added to each.
TOP_UP_STOCK_IDS = (1, 2)
TOP_UP_UNITS = 10


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse with no tables."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_warehouse_from_dataset(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse with the dataset's eight tables as its first version."""
    warehouse = create_empty_warehouse(spark)
    attach_tables(warehouse, folder)
    return warehouse


def materialize_feed_files(spark: SparkSession, folder: str) -> str:
    """Rebuild the original feed files from `feed_lines` in a new folder and return its path."""
    feed_path = scratch_path(spark, "feed")
    write_feed(read_tables(spark, folder).feed_lines, feed_path)
    return feed_path
