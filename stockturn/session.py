"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    # Force AQE to split skewed join partitions even if that adds a downstream shuffle.
    # By default, Spark skips the split in that case and leaves a straggler task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Code generated for all 25 feed fields can exceed the JVM's JIT method size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state retains every order line seen, so it must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A shuffled hash join is faster than a sort-merge join when all build-side partitions are small.
# The hash table cannot spill, so enable this only when tasks have enough memory.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
HASH_JOIN_HEAP_PER_TASK = 1500 * 2**20

# These settings only take effect at session startup.
STARTUP_SETTINGS = {
    # A run compiles several hundred classes. Caching them avoids recompilation in the next run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Per-column Python call site capture and per-session class loaders slow down every query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SMALL_BROADCAST_BYTES = 2**20


@dataclass
class _SavedBroadcastThreshold:
    """A session's original broadcast threshold, as configured and in bytes.

    `blocks` counts the active `small_broadcasts` contexts that override it.
    """

    setting: str | None
    size: int
    blocks: int = 0


_saved_thresholds: dict[SparkSession, _SavedBroadcastThreshold] = {}
_thresholds_lock = Lock()


def build_session(
    name: str = "stockturn", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the library defaults."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding explicitly configured values."""
    settings = dict(RUNTIME_SETTINGS)
    if _heap_per_task(spark) >= HASH_JOIN_HEAP_PER_TASK:
        settings |= HASH_JOIN_SETTINGS
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is the on-disk size for file sources."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the original broadcast threshold."""
    with _thresholds_lock:
        threshold = _get_broadcast_threshold(df.sparkSession).size
    return estimated_bytes(df) <= max(threshold, 0)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join threshold at `SMALL_BROADCAST_BYTES`.

    Each broadcast join collects its table on the driver again, at several times the Parquet size
    Spark uses as its estimate. That adds up in a job with a hundred joins. The cap applies to the
    whole session. Contexts may nest or overlap, and the last one to exit restores the setting.
    """
    with _thresholds_lock:
        original = _get_broadcast_threshold(spark)
        spark.conf.set(
            BROADCAST_THRESHOLD_KEY, str(min(original.size, SMALL_BROADCAST_BYTES))
        )
        _saved_thresholds[spark] = original
        original.blocks += 1
    try:
        yield
    finally:
        with _thresholds_lock:
            original.blocks -= 1
            if not original.blocks:
                del _saved_thresholds[spark]
                if original.setting is None:
                    spark.conf.unset(BROADCAST_THRESHOLD_KEY)
                else:
                    spark.conf.set(BROADCAST_THRESHOLD_KEY, original.setting)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs share the cluster.

    Returns the results in the order of `actions`. If an action fails, its exception is raised
    after the others have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_broadcast_threshold(spark: SparkSession) -> _SavedBroadcastThreshold:
    if spark in _saved_thresholds:
        return _saved_thresholds[spark]
    size_bytes = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return _SavedBroadcastThreshold(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, None), size_bytes
    )


def _heap_per_task(spark: SparkSession) -> int:
    """Return the heap size in bytes per concurrent task, or 0 if it cannot be determined."""
    if is_local(spark):
        heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        return heap_bytes // spark.sparkContext.defaultParallelism
    cores = spark.conf.get("spark.executor.cores", None)
    return spark._jsc.sc().executorMemory() * 2**20 // int(cores) if cores else 0
