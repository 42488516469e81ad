"""Daily demand per SKU from a stream of staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from stockturn.analytics.demand import filter_demand_lines
from stockturn.sources.warehouse import Warehouse
from stockturn.streaming import runner
from stockturn.streaming.folded import MergeOnReadTable, merge_by_sum

NUM_SALT_BUCKETS = 64

DAILY_DEMAND = MergeOnReadTable(
    "daily_sku_demand",
    {
        "sku": "string",
        "purchase_date": "date",
        "line_count": "bigint",
        "units": "bigint",
    },
    "sku",
    merge_by_sum(["sku", "purchase_date"]),
)


def start_daily_demand(
    warehouse: Warehouse, staged_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `DAILY_DEMAND`, counting each distinct line once on its purchase date.

    To accept arbitrarily late data there is no watermark, so state retains every distinct line.
    """
    # Streaming dropDuplicates does no partial aggregation before its shuffle, so deduplicate with a
    # salt first. This avoids skew from one task receiving every copy of a heavily duplicated line.
    deduplicated_df = (
        filter_demand_lines(staged_df)
        .withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )

    def aggregate_demand(lines_df: DataFrame) -> DataFrame:
        return lines_df.groupBy("sku", "purchase_date").agg(
            expr("count(*) AS line_count"), expr("sum(quantity) AS units")
        )

    def process_batch(batch_df: DataFrame, publish: runner.Publish) -> None:
        with publish() as draft:
            DAILY_DEMAND.update(draft, batch_df)

    return runner.start(
        deduplicated_df,
        warehouse,
        "demand",
        process_batch,
        trigger_interval,
        aggregate_demand,
    )
