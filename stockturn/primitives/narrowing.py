"""Prefiltering of a large table by a set of keys, before any shuffle.

Two filters are applied, and neither produces false negatives. A few range predicates covering the
keys are pushed down to the scan, where Parquet statistics skip the row groups and pages between
them. A Bloom filter, sized by key count, then drops nearly all non-matching rows in those ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    isnotnull,
    log,
    percentile_approx,
    signum,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
)

from stockturn.session import SMALL_BROADCAST_BYTES, estimated_bytes, is_broadcastable
from stockturn.sources.scratch import materialize_with_metrics

# Ranges are split only at gaps wide enough to span a Parquet page, or a large part of one.
MAX_RANGES = 32
LEAST_GAP = 256
# Integer keys are bucketed by distance from the median, with bucket bounds growing by this factor.
# This yields fewer than 4,500 buckets and keeps outliers from reducing resolution for other keys.
CELL_GROWTH = 1.02

# Words per Bloom filter block; a key sets one bit in each word. With up to `BLOCK_KEYS` keys per
# block, the false positive rate is about 0.1%.
BLOCK_WORDS = 8
BLOCK_KEYS = 32
# The Bloom filter is broadcast, so it is capped at this many blocks (about 100 MB). Above
# `USELESS_LOAD` keys per block it is skipped, and the downstream join does the filtering.
MAX_BLOCKS = 2**20
USELESS_LOAD = 128
# A large Bloom filter is only worth broadcasting through the driver if the table is at least this
# many times its size. A smaller table is within a constant factor of the key set and is shuffled.
LEAST_PAYOFF = 64

Range = tuple[int, int] | tuple[str, str]

_NARROWED = "narrowed"


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key exists in `keys_df`, plus some false positives.

    Apply this before an exact join or an aggregation so that its cost scales with `keys_df`. The
    key type may differ between the two sides. `df` is returned unfiltered if it is small enough to
    broadcast, which is cheaper, or if it was tagged by `mark_prefiltered`.
    """
    if is_broadcastable(df) or _NARROWED in df.schema[key].metadata:
        return df
    return KeyFilter.of(keys_df, key).sieve(df)


def mark_prefiltered(df: DataFrame, key: str) -> DataFrame:
    """Tag a key column's metadata to skip prefiltering, as nearly all its rows would match."""
    return df.withMetadata(key, {_NARROWED: True})


@dataclass(frozen=True)
class KeyFilter:
    """A materialized table of `count` distinct keys and, if known, the `ranges` covering them."""

    keys: DataFrame
    count: int
    ranges: list[Range] | None

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> KeyFilter:
        """Build a filter from a single scan of the key column, ignoring nulls."""
        metric_exprs = {"count": F.count("*")}
        key_type = keys_df.schema[key].dataType
        if isinstance(key_type, IntegralType):
            metric_exprs["median"] = percentile_approx(
                col(key).cast("double"), 0.5, 100
            )
            metric_exprs |= {"lowest": F.min(key), "highest": F.max(key)}
        distinct_keys = keys_df.select(key).where(isnotnull(key)).distinct()
        keys, metrics = materialize_with_metrics(distinct_keys, **metric_exprs)
        if not metrics["count"]:
            return cls(keys, 0, [])
        if isinstance(key_type, IntegralType):
            full_range = [(metrics["lowest"], metrics["highest"])]
            is_dense = (
                _count_values_in_ranges(full_range) < metrics["count"] + LEAST_GAP
            )
            ranges = (
                full_range
                if is_dense
                else _build_integer_ranges(keys, metrics["median"])
            )
            return cls(keys, metrics["count"], ranges)
        use_string_ranges = key_type == StringType() and metrics["count"] <= MAX_RANGES
        return cls(
            keys,
            metrics["count"],
            _build_string_ranges(keys) if use_string_ranges else None,
        )

    def may_lie_between(self, lowest: int, highest: int) -> bool:
        """Return False only if no key can equal an integer in [`lowest`, `highest`]."""
        if self.count and not isinstance(self.keys.schema[0].dataType, IntegralType):
            return True
        return any(low <= highest and lowest <= high for low, high in self.ranges)

    def sieve(self, df: DataFrame) -> DataFrame:
        """Apply the range and Bloom filters. Hash-incompatible key types are left to the join."""
        [key] = self.keys.columns
        if not self.count:
            return df.limit(0)
        common_type = _common_type(
            df.schema[key].dataType, self.keys.schema[key].dataType
        )
        if common_type is None:
            return df
        if self.ranges:
            predicates = (
                f"{key} >= {_sql(low)} AND {key} <= {_sql(high)}"
                for low, high in self.ranges
            )
            df = df.where(" OR ".join(predicates))
        num_blocks = min(-(-self.count // BLOCK_KEYS), MAX_BLOCKS)
        if (
            self.count > num_blocks * USELESS_LOAD
            or _count_values_in_ranges(self.ranges or []) == self.count
        ):
            return df
        filter_bytes = 8 * BLOCK_WORDS * num_blocks
        if (
            filter_bytes > SMALL_BROADCAST_BYTES
            and estimated_bytes(df) < LEAST_PAYOFF * filter_bytes
        ):
            return df

        key_hash = xxhash64(col(key).cast(common_type))
        word_indices = range(BLOCK_WORDS)
        block_expr = f"pmod(xxhash64(_hash), {num_blocks})"
        bit_masks = [
            f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))" for i in word_indices
        ]
        bloom_filter = (
            self.keys.withColumn("_hash", key_hash)
            .groupBy(expr(f"{block_expr} AS _block"))
            .agg(*(expr(f"bit_or({bit_masks[i]}) AS _word{i}") for i in word_indices))
        )
        all_bits_set = " AND ".join(
            f"(_word{i} & {bit_masks[i]}) != 0" for i in word_indices
        )
        return (
            df.withColumn("_hash", key_hash)
            .join(
                broadcast(bloom_filter),
                expr(f"_block = {block_expr} AND {all_bits_set}"),
                "left_semi",
            )
            .drop("_hash")
        )


def _common_type(left: DataType, right: DataType) -> DataType | None:
    """Return a type in which equal join keys have equal hashes, or None if unsupported."""
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    is_hashable = left in (StringType(), DateType()) or isinstance(left, DecimalType)
    return left if left == right and is_hashable else None


def _build_integer_ranges(keys: DataFrame, median: float) -> list[Range]:
    """Build ranges that cover the integer keys, splitting at the widest gaps."""
    [key] = keys.columns
    offset = col(key) - median
    bucket_id = signum(offset) * ceil(log(CELL_GROWTH, F.abs(offset) + 1))
    buckets = sorted(
        row[1:] for row in keys.groupBy(bucket_id).agg(F.min(key), F.max(key)).collect()
    )
    gaps = {i: buckets[i][0] - buckets[i - 1][1] for i in range(1, len(buckets))}
    widest_gaps = sorted(
        (i for i in gaps if gaps[i] > LEAST_GAP), key=gaps.get, reverse=True
    )
    splits = [0, *sorted(widest_gaps[: MAX_RANGES - 1]), len(buckets)]
    return [
        (buckets[start][0], max(high for _, high in buckets[start:end]))
        for start, end in pairwise(splits)
    ]


def _count_values_in_ranges(ranges: list[Range]) -> int:
    return sum(1 if low == high else high - low + 1 for low, high in ranges)


def _build_string_ranges(keys: DataFrame) -> list[Range] | None:
    """Return one single-value range per string, or None if decoding any may have lost bytes."""
    values = [value for (value,) in keys.collect()]
    return (
        None
        if "\N{REPLACEMENT CHARACTER}" in "".join(values)
        else list(zip(values, values))
    )


def _sql(value: int | str) -> str:
    return (
        f"{value}L" if isinstance(value, int) else f"string(X'{value.encode().hex()}')"
    )
