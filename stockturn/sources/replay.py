"""Replay historical data as a stream by moving it into a watched folder in chunks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from stockturn.sources.feed import write_feed
from stockturn.sources.files import FileSystem
from stockturn.sources.scratch import scratch_path


class Replay:
    """Simulates file arrival by moving staged `name=N` partitions from `held` to `inbox`."""

    def __init__(self, spark: SparkSession) -> None:
        root = scratch_path(spark, "replay")
        self.held = f"{root}/held"
        self.inbox = f"{root}/inbox"
        self._files = FileSystem(spark, root)
        self._files.make_folder(self.inbox)

    def deliveries(self, count: int = 2) -> Iterator[str]:
        """Move partitions in ascending order in `count` even chunks, yielding `inbox` each time."""
        names = sorted(
            self._files.names(self.held), key=lambda name: int(name.split("=")[1])
        )
        for chunk in range(count):
            for name in names[
                len(names) * chunk // count : len(names) * (chunk + 1) // count
            ]:
                self._files.move(f"{self.held}/{name}", f"{self.inbox}/{name}")
            yield self.inbox


def replay_feed(feed_lines: DataFrame) -> Replay:
    """Stage archived feed lines as feed files to be replayed in whole batches."""
    replay = Replay(feed_lines.sparkSession)
    write_feed(feed_lines, replay.held)
    return replay


def replay_table(df: DataFrame, arrival_order: Column) -> tuple[Replay, DataFrame]:
    """Stage `df` as Parquet files for replay, ordered by the integer column `arrival_order`.

    Returns the replay and a streaming DataFrame that reads the replayed files.
    """
    spark = df.sparkSession
    replay = Replay(spark)
    df.withColumn("arrival", arrival_order).write.partitionBy("arrival").parquet(
        replay.held
    )
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
    return replay, reader.parquet(replay.inbox)
