"""A `foreachBatch` runner that applies each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockturn.sources.scratch import scratch_path, scratch_scope
from stockturn.sources.warehouse import Draft, Warehouse

Publish = Callable[[], AbstractContextManager[Draft]]


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Publish], None],
    trigger_interval: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start or resume the stream `name`, checkpointing it inside the warehouse.

    `process_batch` receives the preprocessed micro-batch and a `publish` context manager, which
    also advances the stream's high-water mark in the warehouse. When Spark replays an interrupted
    micro-batch, it is skipped if the mark shows it was already committed.

    The stream polls for data every `trigger_interval`, such as "1 minute". Without one, it
    processes all available data and then stops.
    """
    spark = warehouse.spark
    stream_id = _get_stream_id(warehouse, name)

    def on_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
        @contextmanager
        def publish() -> Iterator[Draft]:
            with warehouse.publish() as draft:
                draft.marks[stream_id] = epoch_id
                yield draft

        with scratch_scope():
            # Writing the batch executes the streaming plan exactly once, which the state store
            # requires even on a replay. It is read back outside the stream's session, where
            # adaptive query execution may be disabled.
            batch_df, path = preprocess(batch_df), scratch_path(spark, "arrivals")
            batch_df.write.parquet(path)
            if warehouse.snapshot().marks.get(stream_id, -1) < epoch_id:
                process_batch(spark.read.schema(batch_df.schema).parquet(path), publish)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_id}")
        .trigger(**trigger)
        .foreachBatch(on_micro_batch)
        .start()
    )


def _get_stream_id(warehouse: Warehouse, name: str) -> str:
    """Get or create the stream's ID. A warehouse reset clears it, forcing a fresh checkpoint."""
    prefix = f"stream-{name}-"
    with warehouse.publish() as draft:
        existing_ids = (key for key in draft.marks if key.startswith(prefix))
        stream_id = next(existing_ids, prefix + uuid4().hex)
        draft.marks.setdefault(stream_id, -1)
    return stream_id
