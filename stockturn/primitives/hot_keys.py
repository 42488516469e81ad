"""Hot key isolation, so that only skewed keys incur the cost of a skew-resistant plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (non-hot, hot) rows, where a hot key has more than `HOT_ROWS` rows.

    The key must be an integer column, and null is treated as a regular key. Counting scans only
    the key column. If more than `MAX_HOT_KEYS` keys are hot, all rows are treated as hot.
    """
    hot_key_counts = df.groupBy(key).count().where(col("count") > HOT_ROWS)
    hot_keys = {row[key] for row in hot_key_counts.orderBy(key).take(MAX_HOT_KEYS + 1)}
    if not hot_keys:
        return df, df.limit(0)
    if len(hot_keys) > MAX_HOT_KEYS:
        return df.limit(0), df
    is_hot = isnotnull(key) & col(key).isin(sorted(hot_keys - {None}))
    if None in hot_keys:
        is_hot |= isnull(key)
    return df.where(~is_hot), df.where(is_hot)
