"""Window functions for skewed keys that may have more rows than a single task can sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from stockturn.primitives.joins import stack
from stockturn.primitives.numbering import number_rows

BLOCK_ROWS = 100_000


def add_exclusive_prefix_sums(
    df: DataFrame,
    amounts: Mapping[str, Column],
    keys: Sequence[str],
    position_col: str,
    split: Column | bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a running total of each named amount per key, excluding the current row.

    Rows are ordered by `position_col`, a positive integer that is unique within a key. Keys where
    `split` is true are partitioned into blocks of `block_rows` positions; each block is summed
    independently and offset by the total of the preceding blocks. `split` may be false for keys
    that are known to fit in one block.
    """

    def compute_prefix_sums(
        input_df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {name: coalesce(F.sum(name).over(preceding), lit(0)) for name in amounts}
        return input_df.withColumns(sums)

    df = df.withColumns(dict(amounts))
    if split is False:
        return compute_prefix_sums(df, keys, position_col)

    block_keys = [*keys, "_block"]
    block_id = expr(f"{position_col} DIV {block_rows}")
    blocked_df = df.withColumn("_block", when(lit(split), block_id))
    block_totals = (
        blocked_df.where("_block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in amounts))
    )
    # Each block's offset is added as an extra row, which sorts first because its position is null.
    block_offsets = compute_prefix_sums(block_totals, keys, "_block")
    prefix_sums = compute_prefix_sums(
        stack([blocked_df, block_offsets]), block_keys, position_col
    )
    return prefix_sums.where(f"{position_col} IS NOT NULL").drop("_block")


def add_lag_columns(
    df: DataFrame, key: str, order_by: Sequence[str], lag_columns: Mapping[str, str]
) -> DataFrame:
    """Add columns from the previous row with the same key, equivalent to `lag`.

    `lag_columns` maps each new column to its source column. Rows are numbered globally and
    self-joined on adjacent row numbers, so no single task has to process an entire key.
    """
    numbered_df = number_rows(df, "_position", [key, *order_by])
    lagged_df = numbered_df.selectExpr(
        "_position + 1 AS _position",
        key,
        *(f"{column} AS {name}" for name, column in lag_columns.items()),
    )
    return numbered_df.join(lagged_df, ["_position", key], "left").drop("_position")
