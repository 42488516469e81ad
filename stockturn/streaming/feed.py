"""Streaming jobs that load feed files, or run the full pipeline on them, as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull
from pyspark.sql.streaming import StreamingQuery

from stockturn.plans.etl import (
    batch_label,
    published_batches,
    report_unloaded,
    run_complete_batches,
    run_steps,
)
from stockturn.plans.loading import append_staging
from stockturn.plans.schema import create_warehouse
from stockturn.policy import DEFAULT_POLICY, Policy
from stockturn.schemas import QUARANTINE, WAREHOUSE_TABLES
from stockturn.sources.feed import (
    check_in_file_order,
    locate_lines,
    stream_feed,
    stream_feed_files,
)
from stockturn.sources.scratch import scratch_scope
from stockturn.sources.warehouse import Warehouse
from stockturn.streaming import runner

STAGING_LINEAGE_SCHEMA = {
    **WAREHOUSE_TABLES["staging"],
    "file_id": "bigint",
    "line_no": "bigint",
}


def start_loading(
    warehouse: Warehouse, feed_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each incoming line exactly once, to staging or to quarantine.

    If this job creates the staging table, it also records each row's source file and line number.
    """
    with warehouse.publish() as draft:
        draft.create("staging", STAGING_LINEAGE_SCHEMA)
        draft.create("quarantine", QUARANTINE)

    def process_batch(batch_df: DataFrame, publish: runner.Publish) -> None:
        with publish() as draft:
            append_staging(draft, locate_lines(batch_df))

    lines_df = stream_feed(warehouse.spark, feed_dir)
    return runner.start(
        lines_df,
        warehouse,
        "loading",
        process_batch,
        trigger_interval,
        check_in_file_order,
    )


def start_fulfilment(
    warehouse: Warehouse,
    feed_dir: str,
    read_receipts: Callable[[], DataFrame | None] = lambda: None,
    run_date: date | None = None,
    policy: Policy = DEFAULT_POLICY,
    trigger_interval: str | None = None,
    marker: str | None = None,
) -> StreamingQuery:
    """Run the full pipeline for each `batch_id=N` directory that arrives in `feed_dir`.

    The stream carries only file names, and the run that loads the files reads each once.
    Allocation spans all orders and SKUs, so its state is the warehouse, not Spark's per-key store.
    Batches that arrive together still run separately, in ascending order. Late files of a published
    batch, and files outside any batch directory, are recorded in the `unloaded_files` table.

    Without a `marker`, each directory must be moved into `feed_dir` atomically. With one, files may
    arrive individually, and a batch runs once its directory has an empty file of that name, as in
    `run_incremental`.

    `read_receipts` is called for every run, to pick up receipts added since the stream started.
    """
    if marker and marker.startswith(("_", ".")):
        raise ValueError(f"a stream does not notice hidden files such as {marker!r}")
    create_warehouse(warehouse)

    def run_pending_batches(dirs_by_batch: dict[int | None, list[str]]) -> None:
        for batch_id in sorted(
            dirs_by_batch.keys() - {None} - published_batches(warehouse)
        ):
            label = batch_label(batch_id)
            receipts_df = read_receipts()
            with scratch_scope(), warehouse.publish(label, batch_id=batch_id) as draft:
                run_steps(
                    draft,
                    dirs_by_batch[batch_id],
                    batch_id,
                    receipts_df,
                    run_date,
                    policy,
                )

    # Every step is idempotent, so the micro-batch does not need to advance the high-water mark.
    def process_batch(batch_df: DataFrame, _: runner.Publish) -> None:
        dirs_by_batch = dict(
            batch_df.groupBy("batch_id").agg(collect_set("folder")).collect()
        )
        late_batch_ids = dirs_by_batch.keys() & {None, *published_batches(warehouse)}
        if marker:
            run_complete_batches(
                warehouse, feed_dir, read_receipts, run_date, policy, marker
            )
        else:
            run_pending_batches(dirs_by_batch)
        if late_batch_ids:
            is_late_or_unbatched = isnull("batch_id") | col("batch_id").isin(
                *late_batch_ids
            )
            report_unloaded(warehouse, batch_df.where(is_late_or_unbatched))

    files_df = stream_feed_files(warehouse.spark, feed_dir)
    return runner.start(
        files_df, warehouse, "fulfilment", process_batch, trigger_interval
    )
