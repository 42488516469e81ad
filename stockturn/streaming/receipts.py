"""Streaming job that books receipts into stock as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockturn.plans.receiving import book_new_receipts, ensure_receipt_tables
from stockturn.plans.schema import ensure_tables
from stockturn.sources.warehouse import Warehouse
from stockturn.streaming import runner


def start_receiving(
    warehouse: Warehouse,
    receipts_df: DataFrame,
    by: str = "sku",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Book each streamed receipt exactly once, or record it as unbooked.

    The rows for a batch and SKU may span any number of micro-batches, in any order. Each
    micro-batch reads its own rows, the totals booked for their batches and the unbooked receipts,
    which it retries. Earlier receipts are never rescanned.
    """
    with warehouse.publish() as draft:
        ensure_tables(draft)
        ensure_receipt_tables(draft)

    def process_batch(batch_df: DataFrame, publish: runner.Publish) -> None:
        with publish() as draft:
            book_new_receipts(draft, batch_df, by)

    return runner.start(
        receipts_df, warehouse, "receiving", process_batch, trigger_interval
    )
