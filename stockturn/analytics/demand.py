"""Per-SKU demand analytics from the order feed: days of supply and weekly forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from stockturn.primitives.joins import stack
from stockturn.sources.scratch import materialize_with_metrics

DEMAND_KEY = ("source_order_id", "sku", "quantity", "purchase_date")

# Weights are decimal so that their sums do not depend on partitioning.
_WEIGHT = "decimal(24,9)"


def filter_demand_lines(staging: DataFrame) -> DataFrame:
    """Return the staged lines with a complete demand key and a non-negative quantity.

    Reloaded lines are not deduplicated. Supports streaming DataFrames.
    """
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in DEMAND_KEY)
    return staging.where(f"{keys_not_null} AND quantity >= 0").select(*DEMAND_KEY)


def compute_days_of_supply(
    staging: DataFrame,
    stock: DataFrame,
    receipts: DataFrame,
    last_day: date,
    days: int = 28,
) -> DataFrame:
    """Compute days of supply per SKU from on-hand and incoming stock.

    Daily demand is averaged over a lookback window of `days` days ending on `last_day`.
    """
    date_filter = (
        f"purchase_date BETWEEN DATE '{last_day}' - {days - 1} AND DATE '{last_day}'"
    )
    recent_demand = filter_demand_lines(staging).where(date_filter).distinct()
    quantity_cols = ("recent_units", "on_hand", "incoming")
    return (
        stack(
            [
                recent_demand.selectExpr(
                    "sku", "true AS listed", "quantity AS recent_units"
                ),
                stock.selectExpr("sku", "true AS listed", "quantity AS on_hand"),
                receipts.selectExpr("sku", "false AS listed", "delta AS incoming"),
            ]
        )
        .where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(
            expr("bool_or(listed) AS listed"),
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in quantity_cols
            ),
        )
        .where("listed")
        .selectExpr(
            "sku",
            *quantity_cols,
            f"try_divide({days}D * greatest(on_hand + incoming, 0), recent_units) AS cover_days",
        )
    )


def forecast_weekly_demand(
    staging: DataFrame, week_start: date, decay: float = 0.9
) -> DataFrame:
    """Forecast each SKU's units for the seven days from `week_start`, using earlier demand only.

    The forecast is line count times line size. Both are estimated at the median, which minimizes
    absolute error. Weekly line counts are noisy per SKU, while the overall total is stable and
    captures seasonality. Last week's total is therefore allocated top-down by each SKU's historical
    share, exponentially weighted by a factor of `decay` per week.

    Line size is the weighted median of the SKU's weekly units per line. This accounts for every
    unit, is independent of the unit of measure, and is robust to an outlier week.

    `last_week_units` (previous week) and `actual_units` (forecast week) are included for
    evaluation.
    """
    weeks_ago = expr(f"floor((datediff(DATE '{week_start}', purchase_date) - 1) / 7)")
    # Each window partition holds only one row per week.
    sku_window = Window.partitionBy("sku")
    weight_sum = F.sum("weight")
    in_upper_half = 2 * weight_sum.over(sku_window.orderBy("size")) >= weight_sum.over(
        sku_window
    )
    recency_weight = f"IF(weeks_ago < 0, NULL, pow({decay}, weeks_ago))"
    sku_stats, totals = materialize_with_metrics(
        filter_demand_lines(staging)
        .where(f"purchase_date < DATE '{week_start}' + 7")
        .distinct()
        .groupBy("sku", weeks_ago.alias("weeks_ago"))
        .agg(expr("count(*) AS lines"), expr("sum(quantity) AS units"))
        .selectExpr(
            "*",
            "units / lines AS size",
            f"CAST({recency_weight} * lines AS {_WEIGHT}) AS weight",
        )
        .withColumn("upper_half", in_upper_half)
        .groupBy("sku")
        .agg(
            expr("sum(IF(weeks_ago = 0, units, 0)) AS last_week_units"),
            expr("sum(IF(weeks_ago < 0, units, 0)) AS actual_units"),
            expr("sum(IF(weeks_ago = 0, lines, 0)) AS last_week_lines"),
            expr("sum(weight) AS weight"),
            expr("min(size) FILTER (WHERE upper_half AND weeks_ago >= 0) AS size"),
        )
        .where("weight IS NOT NULL"),
        level=F.sum("last_week_lines"),
        weight=expr("double(sum(weight))"),
    )
    lines_per_weight = (
        totals["level"] / totals["weight"] if totals["level"] else 1 - decay
    )
    # The median of a Poisson distribution is approximately floor(mean + 1/3).
    median_lines = floor(col("weight").cast("double") * lines_per_weight + 1 / 3)
    forecast = (median_lines * col("size")).alias("forecast_units")
    return sku_stats.select("sku", "last_week_units", "actual_units", forecast)
