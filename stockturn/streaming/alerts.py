"""Streaming alerts for SKUs whose ordered quantity exceeds their stock plus receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from stockturn.operators.feed import feed_records, parse_feed
from stockturn.operators.stock import add_stock_on_hand
from stockturn.primitives.joins import lookup_join, stack
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize
from stockturn.sources.warehouse import Snapshot, Warehouse
from stockturn.streaming import runner
from stockturn.streaming.folded import (
    MergeOnReadTable,
    merge_by_latest_revision,
    merge_by_sum,
)

_LINE_SCHEMA = {"source_order_id": "bigint", "sku": "string", "quantity": "int"}
_TOTALS_SCHEMA = {
    "sku": "string",
    "batch_id": "bigint",
    "ordered": "bigint",
    "received": "bigint",
}
_ALERT_SCHEMA = {**_TOTALS_SCHEMA, "balance": "bigint"}

# Deduplicated order lines, each booked in the lowest batch that contained it.
BOOKED_LINES = MergeOnReadTable(
    "booked_lines",
    {**_LINE_SCHEMA, "batch_id": "bigint"},
    "source_order_id",
    lambda df: df.groupBy(*_LINE_SCHEMA).agg(F.min("batch_id").alias("batch_id")),
)

# `events` counts the lines and receipts aggregated into a row. It is 0 if all were retracted.
MOVEMENTS = MergeOnReadTable(
    "sku_movements",
    {**_TOTALS_SCHEMA, "events": "bigint"},
    "sku",
    merge_by_sum(["sku", "batch_id"]),
)

# Each SKU revision includes a tombstone row with a null batch, so it can clear all earlier alerts.
ALERT_REVISIONS = MergeOnReadTable(
    "stock_alerts",
    {**_ALERT_SCHEMA, "revision": "bigint"},
    "sku",
    merge_by_latest_revision("sku"),
)


def start_stock_alerts(
    warehouse: Warehouse,
    feed_lines_df: DataFrame,
    receipts_df: DataFrame,
    stock_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the alerts read by `get_current_alerts` from streams of feed lines and receipts.

    `stock_df` is the opening balance. Only the SKUs affected by a micro-batch are recomputed,
    and their alerts are appended as a new revision.
    """

    def process_batch(batch_df: DataFrame, publish: runner.Publish) -> None:
        with publish() as draft:
            lines_df = batch_df.where("source_order_id IS NOT NULL")
            bookings_df = materialize(
                _find_new_bookings(lines_df, BOOKED_LINES.read_for(draft, lines_df))
            )
            deliveries_df = batch_df.where("source_order_id IS NULL").selectExpr(
                "sku", "batch_id", "0L AS ordered", "delta AS received", "1L AS events"
            )
            movements_df = materialize(
                MOVEMENTS.fold(
                    stack([_build_demand_movements(bookings_df), deliveries_df])
                )
            )
            run_concurrently(
                draft.spark,
                lambda: BOOKED_LINES.update(draft, bookings_df),
                lambda: MOVEMENTS.update(draft, movements_df),
            )
            alerts_df = find_negative_balances(
                MOVEMENTS.read_for(draft, movements_df), stock_df
            )
            revision_df = stack([alerts_df, movements_df.select("sku").distinct()])
            ALERT_REVISIONS.update(
                draft, revision_df.withColumn("revision", lit(draft.version))
            )

    demand_df = (
        feed_records(parse_feed(feed_lines_df))
        .where("quantity >= 0")
        .select(*_LINE_SCHEMA, "batch_id")
    )
    events_df = stack(
        [demand_df.dropna(), receipts_df.select("sku", "batch_id", "delta").dropna()]
    )
    return runner.start(events_df, warehouse, "alerts", process_batch, trigger_interval)


def get_current_alerts(snapshot: Snapshot) -> DataFrame:
    """Return the SKUs and batches with a negative closing balance, given all data so far."""
    return (
        ALERT_REVISIONS.read(snapshot)
        .where("batch_id IS NOT NULL")
        .select(*_ALERT_SCHEMA)
    )


def find_negative_balances(movements_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Return the batches that leave a SKU's balance negative. The window has one row per batch."""
    running_window = Window.partitionBy("sku").orderBy("batch_id")
    balance = col("on_hand") + F.sum(expr("received - ordered")).over(running_window)
    balances_df = add_stock_on_hand(
        movements_df.where("events > 0"), stock_df
    ).withColumn("balance", balance)
    return balances_df.where("balance < 0").select(*_ALERT_SCHEMA)


def _find_new_bookings(lines_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Return the lines that are new or have a lower batch ID than recorded in `booked_df`."""
    existing_df = booked_df.withColumnRenamed("batch_id", "booked")
    joined_df = lookup_join(
        BOOKED_LINES.fold(lines_df), existing_df, list(_LINE_SCHEMA), "left"
    )
    return joined_df.where("booked IS NULL OR batch_id < booked")


def _build_demand_movements(bookings_df: DataFrame) -> DataFrame:
    """Emit a movement for each line's batch and a retraction for its previous batch, if any."""
    unpivot_expr = "stack(2, batch_id, 1L, booked, -1L) AS (batch_id, events)"
    return (
        bookings_df.selectExpr("sku", "quantity", unpivot_expr)
        .where("batch_id IS NOT NULL")
        .selectExpr(
            "sku",
            "batch_id",
            "events * quantity AS ordered",
            "0L AS received",
            "events",
        )
    )
