"""Derive order header statuses and fulfilment and purchase ledger rows from a run's decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from stockturn.functions.money import as_money
from stockturn.functions.status import IS_PENDING, IS_PROCESSED
from stockturn.operators.allocation import Allocation
from stockturn.primitives.joins import lookup_join
from stockturn.primitives.narrowing import prefilter_by_keys
from stockturn.primitives.numbering import offset_ids, nulls_last, number_rows
from stockturn.primitives.repeating import number_copies


def update_order_status(headers: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return all headers, updating `status` on every header of each order in `decisions`.

    Adds the columns `old_status` and `decision`; the latter is null for orders without a decision.
    """
    status_updates = decisions.selectExpr("source_order_id", "status AS decision")
    return headers.join(status_updates, "source_order_id", "left").withColumns(
        {"old_status": col("status"), "status": coalesce("decision", "status")}
    )


def with_fulfilment_date(df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Add `fulfilment_date`. The default, today, is evaluated once so it is fixed past midnight."""
    return df.withColumn("fulfilment_date", expr(f"DATE '{run_date or date.today()}'"))


def build_fulfilment_entries(
    decisions: DataFrame, fulfilments: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build one ledger entry per order in `decisions`, with its full value even if it is pending.

    `turn` is consecutive across a complete queue, so IDs are derived from it without another sort.
    """
    entries = decisions.select(
        col("turn").alias("fulfilment_id"),
        "order_id",
        "source_order_id",
        as_money("value").alias("value"),
        "status",
    )
    return with_fulfilment_date(
        offset_ids(entries, fulfilments, "fulfilment_id"), run_date
    )


def join_purchase_dates(
    df: DataFrame, staging: DataFrame, fanout: bool = False
) -> DataFrame:
    """Join `purchase_date` onto orders or order lines, dropping orders missing from `staging`.

    Each row gets its order's earliest date. With `fanout`, it is instead repeated for each distinct
    date of its order, with that date's staging row count in `copies`.
    """
    staging = prefilter_by_keys(staging, df, "source_order_id")
    if fanout:
        by_order_date = staging.groupBy("source_order_id", "purchase_date")
        return df.join(by_order_date.agg(count("*").alias("copies")), "source_order_id")
    earliest_dates = staging.groupBy("source_order_id").agg(
        F.min("purchase_date").alias("purchase_date")
    )
    return lookup_join(df, earliest_dates, "source_order_id")


def purchase_rows(
    allocation: Allocation, staging: DataFrame, fanout: bool = False
) -> DataFrame:
    """Return order lines with their order's `turn`, status and date from `join_purchase_dates`."""
    orders = allocation.decisions.select(
        "source_order_id", "turn", "order_id", "status"
    )
    lines = allocation.lines.select("source_order_id", "product_id")
    enriched_lines = lookup_join(
        lines, join_purchase_dates(orders, staging, fanout), "source_order_id"
    )
    columns = [
        "turn",
        "order_id",
        "source_order_id",
        "product_id",
        "purchase_date",
        "status",
    ]
    return enriched_lines.select([*columns, "copies"] if fanout else columns)


def build_processed_purchases(
    allocation: Allocation, staging: DataFrame, fanout: bool = False
) -> DataFrame:
    """Return the purchase rows for processed orders."""
    return purchase_rows(allocation, staging, fanout).where(IS_PROCESSED)


def build_pending_purchases(
    allocation: Allocation, staging: DataFrame, fanout: bool = False
) -> DataFrame:
    """Return the purchase rows for pending orders, including their in-stock lines."""
    return purchase_rows(allocation, staging, fanout).where(IS_PENDING)


def build_purchase_entries(
    allocation: Allocation,
    staging: DataFrame,
    purchases: DataFrame,
    fanout: bool = False,
) -> DataFrame:
    """Build a run's purchase ledger entries, with IDs assigned in queue order.

    With `fanout`, each line is repeated once per staging row of its order.
    """
    sort_keys = nulls_last("turn", "product_id", "purchase_date")
    assign_ids = number_copies if fanout else number_rows
    numbered = assign_ids(
        purchase_rows(allocation, staging, fanout), "purchase_id", sort_keys
    )
    return offset_ids(numbered, purchases, "purchase_id")
