"""Consecutive global row numbers without shuffling the table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, spark_partition_id

from stockturn.sources.scratch import materialize_with_metrics

# monotonically_increasing_id() stores the partition id above this many bits of row position.
_POSITION_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend a 1-based row number column `name`, ordered by `order_by`.

    Rows are range-sorted, numbered within each partition and materialized once to pin the sampled
    partition boundaries. Only one count per partition is collected to compute the offsets. Ties
    are broken by input partition, so even heavily duplicated rows are sorted across many tasks.
    """
    sorted_df, metrics = materialize_with_metrics(
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .selectExpr(*rows.columns, "monotonically_increasing_id() AS _slot"),
        last_slot=F.max("_slot"),
    )
    partition_expr = f"CAST(shiftright(_slot, {_POSITION_BITS}) AS int)"
    last_partition = (metrics["last_slot"] or 0) >> _POSITION_BITS
    row_counts = (
        dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
        if last_partition
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(last_partition)), initial=1
        )
    )
    offset_expr = (
        f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_expr}]"
    )
    position_expr = f"(_slot & {(1 << _POSITION_BITS) - 1})"
    return sorted_df.selectExpr(
        f"{offset_expr} + {position_expr} AS {name}", *rows.columns
    )


def assign_ids(
    new_df: DataFrame,
    existing_df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Assign sequential ids after the maximum id in `existing_df`, or from 1 if it has none."""
    return offset_ids(number_rows(new_df, id_column, order_by), existing_df, id_column)


def offset_ids(
    numbered_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Offset 1-based ids by the maximum id in `existing_df`."""
    max_id = existing_df.selectExpr(f"coalesce(max({id_column}), 0)").scalar()
    return numbered_df.withColumn(id_column, col(id_column) + max_id)
