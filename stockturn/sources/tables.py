"""Helpers for reading named tables with their declared schemas."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockturn.schemas import SCHEMAS, STORED_IN, Schema, to_ddl
from stockturn.session import apply_runtime_defaults


class Tables:
    """Lazily loaded tables, accessed by name as `tables.stock` or `tables["stock"]`."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a dataset folder."""
    return f"{folder}/{name}.parquet"


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a dataset folder containing one `<table>.parquet` file or folder per table."""
    apply_runtime_defaults(spark)

    @cache
    def read_table(name: str) -> DataFrame:
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            table_path(folder, name)
        )

    return Tables(read_table)


def partition_name(path: str) -> str:
    """Return the partition value of a `stored_in=...` folder, or any other path unchanged."""
    column, _, value = posixpath.basename(path).partition("=")
    return value if column == STORED_IN else path


def read_partitions(
    spark: SparkSession, schema: Schema, paths: Iterable[str]
) -> DataFrame:
    """Read the given partitions of a table, with support for partition pruning.

    `schema` may include `stored_in`. External paths can have any layout and are read separately.
    """
    ddl = to_ddl({**schema, STORED_IN: "string"})
    scans = []
    paths_by_base = defaultdict(list)
    for path in paths:
        if partition_name(path) == path:
            df = spark.read.schema(ddl).parquet(path)
            scans.append(df.withColumn(STORED_IN, lit(path)))
        else:
            paths_by_base[posixpath.dirname(path)].append(path)
    for base_path, partition_paths in paths_by_base.items():
        scans.append(
            spark.read.schema(ddl)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )
    if not scans:
        return empty_table(spark, schema)
    return reduce(lambda left, right: left.unionByName(right), scans).selectExpr(
        *schema
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def small_table(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
