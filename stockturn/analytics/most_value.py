"""All-or-nothing stock allocation that approximately maximizes the total value of served orders.

This is a multidimensional knapsack problem with one constraint per SKU, and is intractable to solve
exactly. Each scarce SKU is assigned a shadow price at which demand from profitable orders matches
its stock. Orders are ranked by their ratio of value to stock cost and passed to the standard
allocator, so the result is always feasible and no further order with a positive value fits.

A small order with a high ratio can displace a much larger one, so each contention group uses the
better of two greedy allocations: by ratio and by descending value.

Any set of prices also gives a Lagrangian upper bound on the optimal value: the stock valued at
those prices, plus each order's surplus over its stock cost. Better prices give a tighter bound.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from stockturn.analytics.shortages import find_contention_groups
from stockturn.functions.money import as_wide_money, total, sum_or_zero
from stockturn.functions.status import IS_PROCESSED, label_status
from stockturn.operators.allocation import allocate_orders, find_scarce_skus
from stockturn.operators.orders import priority_by_value, aggregate_product_demand
from stockturn.operators.stock import add_stock_on_hand
from stockturn.primitives.joins import lookup_join
from stockturn.primitives.numbering import number_rows
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize, materialize_with_metrics

# Bids are bucketed on a log scale with this base, limiting each SKU to a few thousand buckets.
PRICE_STEP = 1.02

# All prices update at once, so full steps to the clearing prices would oscillate. The step size
# starts here and is halved whenever a step achieves less than `MIN_GAIN` of its predicted gain.
INITIAL_SHARE = 0.7
MIN_GAIN = 0.1

# Prices are decimal so that their sums, and thus the order ranking, do not depend on partitioning.
_PRICE = "decimal(28,6)"


class _ShadowPrices(NamedTuple):
    """Each SKU's current `price` and `clearing` price, and the upper `bound` at current prices.

    `gap` is the sum, over all SKUs, of the reduction in the bound from moving only that SKU to its
    clearing price.
    """

    skus: DataFrame
    bound: Decimal
    gap: Decimal
    widest_order: int


def allocate_max_value(
    lines: DataFrame, stock: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return one row per order in `lines` with its `value`, `stock_cost` and allocation `status`.

    `stock_cost` is the opportunity cost of the order's scarce units. It is null for ineligible
    orders: those that exceed the available stock on their own or have a negative value.
    `value_bound` is an upper bound on the total value of any allocation, identical in every row.

    Prices are refined until the summed per-SKU improvement is at most `tolerance` relative to that
    bound, or the price buckets are too coarse to tighten it. `lines` is read more than once.
    """
    orders = materialize(
        add_stock_on_hand(aggregate_product_demand(lines), stock)
        .groupBy("source_order_id")
        .agg(
            total("needed * price").alias("value"),
            expr("bool_and(needed <= on_hand) AS fits"),
        )
    )
    candidates = orders.where("fits AND coalesce(value, 0) >= 0").drop("fits")
    lines = materialize(lines.join(candidates, "source_order_id"))

    def allocate_by_ratio() -> tuple[DataFrame, Decimal]:
        costs, bound = _compute_stock_costs(lines, stock, tolerance)
        with_costs = candidates.join(costs, "source_order_id", "left")
        uncontended_value = (
            with_costs.where("stock_cost IS NULL").agg(sum_or_zero("value")).first()[0]
        )
        with_costs = with_costs.fillna({"stock_cost": 0})
        ratio = expr("try_divide(double(coalesce(value, 0)), double(stock_cost))")
        sort_keys = [
            ratio.desc_nulls_first(),
            desc_nulls_last("value"),
            "source_order_id",
        ]
        decisions = allocate_orders(
            number_rows(with_costs, "turn", sort_keys), lines, stock
        )
        allocation = decisions.selectExpr(
            *with_costs.columns, f"{IS_PROCESSED} AS by_return"
        )
        return allocation, bound + uncontended_value

    def allocate_by_value() -> DataFrame:
        decisions = allocate_orders(priority_by_value(candidates), lines, stock)
        return decisions.selectExpr("source_order_id", f"{IS_PROCESSED} AS by_size")

    (ratio_allocation, value_bound), value_allocation, groups = run_concurrently(
        lines.sparkSession,
        allocate_by_ratio,
        lambda: materialize(allocate_by_value()),
        lambda: materialize(
            find_contention_groups(lines, stock).select("source_order_id", "group_id")
        ),
    )
    allocations = materialize(
        ratio_allocation.join(value_allocation, "source_order_id").join(
            groups, "source_order_id"
        )
    )
    group_gains = allocations.groupBy("group_id").agg(
        expr("sum(IF(by_return, value, 0)) - sum(IF(by_size, value, 0)) AS gain")
    )
    best_allocation = lookup_join(allocations, group_gains, "group_id").selectExpr(
        "source_order_id", "stock_cost", "IF(gain < 0, by_size, by_return) AS served"
    )
    return orders.join(best_allocation, "source_order_id", "left").select(
        "source_order_id",
        "value",
        as_wide_money("stock_cost").alias("stock_cost"),
        label_status(col("served")).alias("status"),
        as_wide_money(f"ceil({value_bound:f}, 2)").alias("value_bound"),
    )


def _compute_stock_costs(
    lines: DataFrame, stock: DataFrame, tolerance: float
) -> tuple[DataFrame, Decimal]:
    """Return each order's stock cost at the shadow prices, and the upper bound for those orders.

    Initial bids spread an order's value evenly across its scarce units. In later iterations, its
    bid for each SKU is its value minus the cost of its other SKUs.
    """
    scarce_demand = materialize(
        lookup_join(lines, find_scarce_skus(lines, stock), "sku")
        .groupBy("source_order_id", "value", "sku", "stock")
        .agg(expr("sum(quantity) AS units"))
        .where("units > 0 AND value > 0")
    )

    def compute_order_costs(prices: DataFrame) -> DataFrame:
        return (
            scarce_demand.join(prices.select("sku", "price"), "sku")
            .groupBy("source_order_id")
            .agg(
                expr("sum(units * price) AS stock_cost"),
                expr("sum(units) AS order_units"),
                expr("count(*) AS order_skus"),
            )
        )

    def evaluate_prices(prices: DataFrame, units_col: str = "units") -> _ShadowPrices:
        bids = lookup_join(
            scarce_demand.join(prices, "sku"),
            compute_order_costs(prices),
            "source_order_id",
        ).selectExpr("*", f"double(value - stock_cost) / {units_col} + price AS bid")
        skus, metrics = materialize_with_metrics(
            _clear(bids),
            bound=expr("coalesce(sum(stock * price + surplus_share), 0)"),
            gap=expr("coalesce(sum(stock * price + surplus - best_use), 0)"),
            widest_order=expr("coalesce(max(order_skus), 1)"),
        )
        return _ShadowPrices(skus, **metrics)

    def update_prices(current: _ShadowPrices, step_size: float) -> DataFrame:
        price_expr = (
            f"CAST(price + {step_size}D * (clearing - price) AS {_PRICE}) AS price"
        )
        return current.skus.selectExpr("sku", price_expr)

    zero_prices = scarce_demand.selectExpr(
        "sku", f"CAST(0 AS {_PRICE}) AS price"
    ).distinct()
    best, step_size = (
        evaluate_prices(update_prices(evaluate_prices(zero_prices, "order_units"), 1)),
        INITIAL_SHARE,
    )
    # The bound is convex, so a step size of 1 / (max SKUs per order) would always lower it.
    while (
        best.gap > tolerance * float(best.bound)
        and 2 * step_size * best.widest_order >= 1
    ):
        trial = evaluate_prices(update_prices(best, step_size))
        if best.bound - trial.bound < MIN_GAIN * step_size * float(best.gap):
            step_size /= 2
        best = trial if trial.bound < best.bound else best
    return (
        compute_order_costs(best.skus).select("source_order_id", "stock_cost"),
        best.bound,
    )


def _clear(bids: DataFrame) -> DataFrame:
    """Compute each SKU's clearing price: the highest bid that its stock cannot fully satisfy.

    `best_use` is the value of allocating the stock to the highest bids. `surplus` is the value of
    the SKU's orders in excess of their stock costs. `surplus_share` splits each order's surplus
    evenly across its SKUs.
    """
    level_window = Window.partitionBy("sku").orderBy(desc_nulls_last("level"))
    surplus = "greatest(value - stock_cost, 0)"
    filled_units = "least(greatest(stock - ahead, 0), units)"
    return (
        bids.groupBy(
            "sku", "stock", "price", expr(f"floor(log({PRICE_STEP}, bid)) AS level")
        )
        .agg(
            expr("sum(units) AS units"),
            expr(
                f"double(sum(CAST(units * greatest(bid, 0) AS {_PRICE}))) / sum(units) AS bid"
            ),
            expr(f"sum({surplus}) AS surplus"),
            expr(f"sum({surplus} / order_skus) AS surplus_share"),
            expr("max(order_skus) AS order_skus"),
        )
        .withColumn("ahead", F.sum("units").over(level_window) - col("units"))
        .groupBy("sku", "stock", "price")
        .agg(
            expr(
                "coalesce(max(bid) FILTER (WHERE ahead + units > stock), 0) AS clearing"
            ),
            expr(f"sum(CAST({filled_units} * bid AS {_PRICE})) AS best_use"),
            expr("sum(surplus) AS surplus"),
            expr("sum(surplus_share) AS surplus_share"),
            expr("max(order_skus) AS order_skus"),
        )
    )
