"""Single-pass approximate aggregations using sketches whose size is bounded for any row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    percentile_approx,
)


def estimate_buyers_per_sku(staging: DataFrame, register_bits: int = 14) -> DataFrame:
    """Estimate distinct buyers and orders per SKU with HyperLogLog.

    With 2^14 registers the standard error is 0.8%. The many low-cardinality SKUs have small
    sketches and near-exact estimates.
    """

    def estimate_distinct(value: Column) -> Column:
        # The self-union forces a register-only estimate, which is independent of row order,
        # duplicates and partitioning.
        sketch = hll_sketch_agg(value, register_bits)
        return hll_sketch_estimate(hll_union(sketch, sketch))

    # Add a prefix because the sketch ignores empty strings.
    buyer_key = concat(lit("#"), "tax_id")
    return (
        staging.where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct(buyer_key).alias("buyer_estimate"),
            estimate_distinct(col("source_order_id")).alias("order_estimate"),
        )
    )


def estimate_order_value_quantiles(
    fulfilments: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per fulfilment date and status."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        fulfilments.dropna(subset=["fulfilment_date", "status", "value"])
        .groupBy("fulfilment_date", "status")
        .agg(count("*").alias("entry_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "fulfilment_date",
            "status",
            "entry_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_frequent_skus(
    staging: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all SKUs on at least `share` of the staged lines, using a frequent-items sketch.

    Counts are accurate to within `error` as a fraction of all lines, so a reported SKU's true
    frequency may be as low as `share - 2 * error`.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    min_share = share - error
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(4 / error)
    return (
        staging.where("sku IS NOT NULL")
        .agg(
            expr(f"approx_top_k(sku, {top_k}, {max(max_tracked, top_k)}) AS top"),
            expr("count(*) AS total_rows"),
        )
        .selectExpr("inline(top) AS (sku, row_estimate)", "total_rows")
        .where(col("row_estimate") >= col("total_rows") * min_share)
    )
