"""Corpus table readers, Spark settings for long texts, and helpers for Python-side processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockturn.llm.words import iter_batch_rows
from stockturn.session import apply_runtime_defaults
from stockturn.sources.tables import table_path

BATCH_ROWS = 10_000

TEXT_SPARK_CONF = {
    # Limit Arrow batches by byte size, since ten thousand documents can take gigabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step writes its output to a table, so its shuffle files can be deleted on completion.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def tune_for_text(spark: SparkSession) -> SparkSession:
    """Apply text-processing defaults without overriding existing session settings."""
    for key, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_runtime_defaults(spark)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from a dataset directory."""
    return tune_for_text(spark).read.parquet(table_path(data_dir, table_name))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def fold(num_folds: int, key: str = "doc_id") -> Column:
    """Assign a zero-based fold from the key alone, so any tool can reproduce the split."""
    return crc32(F.col(key).cast("string")) % num_folds


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    batch_size: int = BATCH_ROWS,
) -> DataFrame:
    """Apply a generator to each partition's rows, emitting Arrow batches of up to `batch_size`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = transform(iter_batch_rows(batches))
        while rows := list(islice(output_rows, batch_size)):
            yield pa.record_batch(
                [list(col) for col in zip(*rows, strict=True)], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
