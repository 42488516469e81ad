"""Data quality reports for loaded batches: duplicates, late-arriving rows and price drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stockturn.functions.money import total
from stockturn.functions.text import digest
from stockturn.operators.normalise import HAS_KEYS
from stockturn.primitives.hot_keys import split_hot_keys
from stockturn.primitives.joins import stack
from stockturn.schemas import FEED_COLUMNS
from stockturn.session import shuffle_partitions


def profile_batches(staging: DataFrame) -> DataFrame:
    """Count the reloaded, missing-key, late-arriving and new rows in each batch.

    Records are compared by order id and a hash of the remaining fields to reduce shuffle size.
    Only hot order keys can have too many duplicates for one window partition, so only their rows
    are pre-aggregated, at the cost of an extra shuffle.
    """

    def seen_in_earlier_batch(*columns: str) -> Column:
        return F.min("batch_id").over(Window.partitionBy(*columns)) < col("batch_id")

    string_cols = {
        name: col(name).cast("string")
        for name in FEED_COLUMNS
        if name != "source_order_id"
    }
    records = staging.withColumns(string_cols).select(
        "batch_id",
        "source_order_id",
        digest(*string_cols).alias("fields"),
        expr(HAS_KEYS).alias("keyed"),
    )
    regular_rows, hot_rows = split_hot_keys(records, "source_order_id")
    hot_counts = hot_rows.groupBy(*records.columns).agg(expr("count(*) AS copies"))
    return (
        stack([regular_rows.selectExpr("*", "1L AS copies"), hot_counts])
        # Stop Spark from coalescing partitions of these narrow rows, which enlarges per-task sorts.
        .repartition(
            shuffle_partitions(staging.sparkSession), "source_order_id", "fields"
        )
        .withColumn("reloaded", seen_in_earlier_batch("source_order_id", "fields"))
        .groupBy("batch_id", "source_order_id")
        .agg(
            expr("sum(IF(reloaded, copies, 0)) AS reloaded_rows"),
            expr("sum(IF(NOT reloaded AND NOT keyed, copies, 0)) AS keyless_rows"),
            expr("sum(IF(NOT reloaded AND keyed, copies, 0)) AS fresh_rows"),
        )
        .withColumn("known_order", seen_in_earlier_batch("source_order_id"))
        .groupBy("batch_id")
        .agg(
            expr("sum(reloaded_rows + keyless_rows + fresh_rows) AS row_count"),
            expr("sum(reloaded_rows) AS reloaded_rows"),
            expr("sum(keyless_rows) AS keyless_rows"),
            expr("sum(IF(known_order, fresh_rows, 0)) AS late_rows"),
            expr("sum(IF(known_order, 0, fresh_rows)) AS new_rows"),
            expr(
                "count_if(NOT known_order AND source_order_id IS NOT NULL) AS new_orders"
            ),
        )
    )


def compute_price_drift(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize how feed prices deviate from catalogue prices, per SKU and currency."""
    catalogue = products.where("price IS NOT NULL").selectExpr(
        "sku", "price AS catalogue_price"
    )
    return (
        staging.where(
            "source_order_id IS NOT NULL AND price IS NOT NULL AND quantity > 0"
        )
        .select("source_order_id", "sku", "quantity", "currency", "price")
        .distinct()
        .groupBy("sku", "currency", "price")
        .agg(expr("count(*) AS lines"), expr("sum(quantity) AS units"))
        .join(catalogue, "sku")
        .groupBy("sku", "currency", "catalogue_price")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(IF(price = catalogue_price, 0, lines)) AS differing_lines"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            total("units * (price - catalogue_price)").alias("value_gap"),
        )
        .where("differing_lines > 0")
    )
