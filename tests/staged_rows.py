"""Synthetic staging tables for testing jobs that compare full records."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockturn.primitives.joins import stack
from stockturn.schemas import FEED_FIELDS
from tests.support import table

VALUES = {
    "bigint": (1, -(2**63)),
    "int": (1, 11),
    "string": ("a", ""),
    "date": (date(2025, 1, 6), date(1925, 1, 6)),
    "decimal(10,2)": (Decimal("1.00"), Decimal("1.01")),
}

# Overrides for the `hot_keys` limits that yield no hot orders, a few, or more than MAX_HOT_KEYS.
HOT_KEY_LIMITS = [{}, {"HOT_ROWS": 3}, {"HOT_ROWS": 3, "MAX_HOT_KEYS": 1}]


def make_near_duplicates(spark: SparkSession) -> DataFrame:
    """Build records with one field changed or null, duplicated within and across batches."""
    record = {field.name: VALUES[field.type][0] for field in FEED_FIELDS}
    variants = [
        record | {field.name: value}
        for field in FEED_FIELDS
        for value in (VALUES[field.type][1], None)
    ]
    batches = {
        -1: [record, record, {}],
        2: [record, *variants, *variants],
        3: [*variants, {}, {}],
    }
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in batches.items()
        for row in batch
    ]
    return table(spark, "staging", rows)


def generate_staged_rows(
    spark: SparkSession, count: int, *expressions: str
) -> DataFrame:
    """Generate staging rows from SQL expressions over a zero-based `id` column."""
    return stack(
        [
            table(spark, "staging", []),
            spark.range(0, count, 1, 2).selectExpr(*expressions),
        ]
    )
