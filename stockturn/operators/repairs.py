"""Repair data quality issues from bad loads: duplicate records, split headers and invalid ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from stockturn.functions.status import IS_PENDING, IS_PROCESSED
from stockturn.primitives.hot_keys import split_hot_keys
from stockturn.primitives.joins import lookup_join, stack
from stockturn.schemas import FEED_COLUMNS, PENDING, PROCESSED
from stockturn.session import shuffle_partitions

_HEADER_DEDUP_KEY = ["source_order_id", "customer_id"]


def deduplicate_staging(staging: DataFrame) -> DataFrame:
    """Deduplicate staging, keeping each record's earliest batch id and its count in `copies`.

    An order's lines repeat the same buyer and address, so partitioning by order greatly improves
    shuffle compression. Only hot keys are shuffled by the full record, after partial aggregation.
    """

    def deduplicate_with_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*FEED_COLUMNS)
            .agg(expr("min(batch_id) AS batch_id"), expr("count(*) AS copies"))
            .selectExpr("batch_id", *FEED_COLUMNS, "copies")
        )

    regular_rows, hot_key_rows = split_hot_keys(staging, "source_order_id")
    # Each task holds both the partial and final aggregates, so give it under half the usual rows.
    by_order = regular_rows.repartition(
        3 * shuffle_partitions(staging.sparkSession), "source_order_id"
    )
    return stack(
        [deduplicate_with_counts(by_order), deduplicate_with_counts(hot_key_rows)]
    )


def repair_order_ids(ledger: DataFrame, headers: DataFrame) -> DataFrame:
    """Return all ledger rows, with `order_id` referencing a header of the same order, if any.

    An invalid or null id is replaced by the order's lowest header id. Adds the columns
    `old_order_id` and `repaired`.
    """
    min_order_ids = headers.groupBy("source_order_id").agg(
        F.min("order_id").alias("_lowest")
    )
    valid_keys = headers.selectExpr("source_order_id", "order_id", "true AS _valid")
    flagged_ledger = ledger.join(valid_keys, ["source_order_id", "order_id"], "left")
    return (
        lookup_join(flagged_ledger, min_order_ids, "source_order_id", "left")
        .withColumn("repaired", expr("_valid IS NULL AND _lowest IS NOT NULL"))
        .withColumns(
            {
                "old_order_id": col("order_id"),
                "order_id": expr("IF(repaired, _lowest, order_id)"),
            }
        )
        .select(*ledger.columns, "old_order_id", "repaired")
    )


def plan_header_merges(headers: DataFrame) -> DataFrame:
    """Build the merge plan for duplicate headers, meaning those with the same order and customer.

    Columns: `order_id`, `kept_id` (the group's surviving header), `merged_status` (the group's
    status) and `merged_headers` (the group's size).
    """
    candidates = headers.where("source_order_id IS NOT NULL")
    status_expr = f"""
        CASE WHEN bool_or({IS_PROCESSED}) THEN '{PROCESSED}'
             WHEN bool_or({IS_PENDING}) THEN '{PENDING}' END"""
    groups = (
        candidates.groupBy(*_HEADER_DEDUP_KEY)
        .agg(
            expr("min(order_id) AS kept_id"),
            expr(f"{status_expr} AS merged_status"),
            expr("count(*) AS merged_headers"),
        )
        .where("merged_headers > 1")
    )
    merges = lookup_join(
        candidates.select("order_id", *_HEADER_DEDUP_KEY),
        groups,
        _HEADER_DEDUP_KEY,
        nulls_match=True,
    )
    return merges.drop(*_HEADER_DEDUP_KEY)


def merge_headers(headers: DataFrame, merges: DataFrame) -> DataFrame:
    """Drop duplicate headers and apply the merged statuses from `plan_header_merges`."""
    return (
        headers.join(merges, "order_id", "left")
        .where("kept_id IS NULL OR kept_id = order_id")
        .withColumn("status", coalesce("merged_status", "status"))
        .select(*headers.columns)
    )


def plan_customer_merges(customers: DataFrame) -> DataFrame:
    """Map each duplicate `customer_id` to `kept_id`, the lowest id with the same tax id."""
    surviving_ids = customers.groupBy("tax_id").agg(
        F.min("customer_id").alias("kept_id")
    )
    duplicates = lookup_join(customers, surviving_ids, "tax_id").where(
        "customer_id != kept_id"
    )
    return duplicates.select("customer_id", "kept_id")


def remap_merged_keys(
    df: DataFrame, merges: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Remap foreign keys that reference a merged header or customer to the surviving id."""
    return (
        df.join(merges.select(key, "kept_id"), key, "left")
        .withColumn(key, coalesce("kept_id", key))
        .select(*df.columns)
    )


def nullify_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Set the foreign key column `key` to null where it has no match in `parent_df`."""
    return (
        child_df.join(parent_df.selectExpr(key, f"{key} AS _found"), key, "left")
        .withColumn(key, col("_found"))
        .select(*child_df.columns)
    )
