"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, protects against executor loss, and gives the planner
accurate size statistics for choosing join strategies.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stockturn.schemas import Schema
from stockturn.session import is_local
from stockturn.sources.files import FileSystem, ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _application_folder(spark: SparkSession, parent: str) -> tuple[FileSystem, str]:
    fs = FileSystem(spark, parent)
    folder = fs.new_folder(parent, "stockturn")
    folder.remove_at_exit()
    return fs, folder.path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    fs, parent = _application_folder(spark, get_checkpoint_folder(spark))
    folder = fs.new_folder(parent, prefix)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit.

    Use this for jobs that write all their results to the warehouse before the context exits. It
    keeps long-running streams from filling the shared folder.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def write_parquet(
    df: DataFrame,
    path: str,
    schema: Schema | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **metrics: Column,
) -> dict[str, Any]:
    """Write `df` as Parquet and return the `metrics` observed during the write.

    By default, `path` must not exist. If `schema` is given, only its columns are written, cast to
    its types.
    """
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    if schema:
        df = df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
        )
    df.write.parquet(path, mode, list(partition_by) or None)
    return observation.get if metrics else {}


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with aggregate `metrics` computed in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    metric_values = write_parquet(df, path, **metrics)
    return spark.read.schema(df.schema).parquet(path), metric_values


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back."""
    return materialize_with_metrics(df)[0]


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope():
        df = build_df()
        write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
