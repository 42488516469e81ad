"""Skew-resistant joins that distribute a hot key across many tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, isnotnull

from stockturn.session import shuffle_partitions

TILE_SIDE = 1_000


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one or a few rows per join key.

    Spark picks the strategy: it broadcasts `lookup_df` if it is small enough and otherwise splits
    skewed partitions of `df`. Skew join optimisation only applies when both sides come directly
    from a shuffle, and a `lookup_df` that was just grouped by the join key needs none. Wrapping
    its key in an expression forces that exchange, at the cost of shuffling `lookup_df` again.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not nulls_match:
        key_exprs = {key: expr(f"IF({key} IS NULL, NULL, {key})") for key in keys}
        return df.join(lookup_df.withColumns(key_exprs), keys, how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`. Both sides may be skewed."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose key does not exist in `other`. Both sides may be skewed."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def find_missing_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of `df` not in `other`. Each task shuffles a key once."""
    tagged_keys = [
        df.selectExpr(key, "false AS _known"),
        other.selectExpr(key, "true AS _known"),
    ]
    grouped = stack(tagged_keys).where(isnotnull(key)).groupBy(key)
    return (
        grouped.agg(bool_or("_known").alias("_known")).where("NOT _known").select(key)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, side: int = TILE_SIDE
) -> DataFrame:
    """Perform a salted inner join on a many-to-many key.

    Such a key can have a small input and a huge output, which adaptive query execution does not
    detect. Each key's output is split into tiles of about `side` by `side` rows, and the tiles are
    distributed across all shuffle partitions. Both inputs are read twice.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    tile_counts = (
        stack(
            [left.selectExpr(key, "1 AS _left"), right.selectExpr(key, "1 AS _right")]
        )
        .groupBy(key)
        .agg(
            expr(f"least(ceil(count(_left) / {side}), {num_partitions}) AS _tile_rows"),
            expr(
                f"least(ceil(count(_right) / {side}), {num_partitions}) AS _tile_columns"
            ),
        )
        .where("_tile_rows * _tile_columns > 1")
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = f"xxhash64({', '.join(df.columns)}, spark_partition_id())"
        return (
            lookup_join(df, tile_counts, key, "left")
            .withColumn(salt_col, expr(f"pmod({salt}, coalesce({salt_col}s, 1))"))
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0L, coalesce({replica_col}s, 1) - 1))"),
            )
            .drop("_tile_rows", "_tile_columns")
            .repartition(num_partitions, key, "_tile_row", "_tile_column")
        )

    left_tiles = salt_and_replicate(left, "_tile_row", "_tile_column")
    right_tiles = salt_and_replicate(right, "_tile_column", "_tile_row")
    joined = left_tiles.join(right_tiles, [key, "_tile_row", "_tile_column"])
    return joined.drop("_tile_row", "_tile_column")
