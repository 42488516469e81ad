"""Sketches, models and fuzzy matching, tested against error bounds and held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.analytics import customers, demand, risk, sketches
from stockturn.operators.orders import get_all_lines
from stockturn.queries.working import LAST_WEEK_START, TRAINING_CUTOFF_DATE
from stockturn.sources.tables import read_tables


def approx_buyers_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer and order counts per SKU across the staging table."""
    return sketches.estimate_buyers_per_sku(read_tables(spark, folder).staging)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per run date and status."""
    return sketches.estimate_order_value_quantiles(
        read_tables(spark, folder).fulfilments
    )


def approx_hot_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent SKUs that appear in at least 0.5% of staged lines."""
    return sketches.find_frequent_skus(read_tables(spark, folder).staging)


def predict_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier runs and predict each later order's probability of being left pending."""
    tables = read_tables(spark, folder)
    return risk.predict_pending(
        get_all_lines(tables), tables.fulfilments, TRAINING_CUTOFF_DATE
    )


def forecast_sku_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast unit demand per SKU for the last staged week from the preceding weeks."""
    return demand.forecast_weekly_demand(
        read_tables(spark, folder).staging, LAST_WEEK_START
    )


def match_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match customers on name and address, excluding pairs that share an identifier."""
    return customers.find_similar_customers(read_tables(spark, folder).customers)
