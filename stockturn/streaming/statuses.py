"""A log of order status transitions from a stream of fulfilment entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stockturn.primitives.windows import add_lag_columns
from stockturn.sources.warehouse import Warehouse
from stockturn.streaming import runner
from stockturn.streaming.folded import MergeOnReadTable, merge_by_latest_revision

_ENTRY_SCHEMA = {
    "fulfilment_id": "bigint",
    "source_order_id": "bigint",
    "fulfilment_date": "date",
    "status": "string",
}
_ENTRY_SORT_COLUMNS = ["fulfilment_date", "fulfilment_id"]

STATUS_ENTRIES = MergeOnReadTable("status_entries", _ENTRY_SCHEMA, "source_order_id")
STATUS_CHANGES = MergeOnReadTable(
    "status_changes",
    {
        **_ENTRY_SCHEMA,
        "previous_status": "string",
        "days_in_previous": "int",
        "revision": "bigint",
    },
    "source_order_id",
    merge_by_latest_revision("source_order_id"),
)


def status_changes(entries_df: DataFrame) -> DataFrame:
    """Return each order's first entry and every entry that changes its status."""
    changes_df = add_lag_columns(
        entries_df,
        "source_order_id",
        _ENTRY_SORT_COLUMNS,
        {"previous_status": "status"},
    )
    changes_df = changes_df.where("NOT status <=> previous_status")
    lagged_df = add_lag_columns(
        changes_df, "source_order_id", _ENTRY_SORT_COLUMNS, {"since": "fulfilment_date"}
    )
    return lagged_df.selectExpr(
        *_ENTRY_SCHEMA,
        "previous_status",
        "datediff(fulfilment_date, since) AS days_in_previous",
    )


def start_status_log(
    warehouse: Warehouse, fulfilments_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `STATUS_CHANGES` from entries that may arrive out of order.

    A late entry can create or invalidate the transition after it, so all entries are retained in a
    table and the transitions of each order in a micro-batch are recomputed as a new revision.
    """

    def process_batch(batch_df: DataFrame, publish: runner.Publish) -> None:
        with publish() as draft:
            STATUS_ENTRIES.update(draft, batch_df)
            history_df = STATUS_ENTRIES.read_for(draft, batch_df)
            changes_df = status_changes(history_df).withColumn(
                "revision", lit(draft.version)
            )
            STATUS_CHANGES.update(draft, changes_df)

    return runner.start(
        fulfilments_df.select(*_ENTRY_SCHEMA).dropna(),
        warehouse,
        "statuses",
        process_batch,
        trigger_interval,
    )
