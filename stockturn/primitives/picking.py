"""Deduplication to one row per key, using an aggregation so each task shuffles one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and `order_by` columns of the first row per key, sorting nulls last."""
    columns = [column for column in order_by if column not in keys]
    sort_fields = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return _pick_row_per_key(df, keys, f"min(struct({sort_fields}))", columns)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and `order_by` columns of the last row per key, sorting nulls first."""
    columns = [column for column in order_by if column not in keys]
    return _pick_row_per_key(df, keys, f"max(struct({', '.join(columns)}))", columns)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: str, columns: Sequence[str]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(expr(f"{agg_expr} AS picked"))
    return aggregated.selectExpr(*keys, *(f"picked.{column}" for column in columns))
