"""Shortage analysis: why orders are pending and what stock is needed to fulfil them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockturn.functions.money import as_wide_money, sum_or_zero
from stockturn.functions.status import IS_PENDING, IS_PROCESSED
from stockturn.operators.allocation import Allocation, find_scarce_skus
from stockturn.operators.orders import aggregate_product_demand
from stockturn.operators.stock import add_stock_on_hand
from stockturn.primitives.components import label_groups, build_edges_to_min_node
from stockturn.primitives.joins import lookup_join, stack
from stockturn.primitives.windows import BLOCK_ROWS, add_exclusive_prefix_sums
from stockturn.sources.scratch import materialize, materialize_with_metrics


def explain_pending(allocation: Allocation, stock: DataFrame) -> DataFrame:
    """Return the products with insufficient stock at the time each pending order was evaluated.

    `taken_by_others` distinguishes shortages caused by earlier orders from pre-existing ones.
    """
    scarce_skus = find_scarce_skus(allocation.lines, stock)
    demand, metrics = materialize_with_metrics(
        lookup_join(
            _get_demand_with_outcomes(allocation), scarce_skus, "sku", nulls_match=True
        ),
        largest_sku=expr("coalesce(max(claim_count), 0)"),
    )
    is_skewed = metrics["largest_sku"] > BLOCK_ROWS and col("claim_count") > BLOCK_ROWS
    allocated_units = expr(f"IF({IS_PROCESSED}, needed, 0)")
    return (
        add_exclusive_prefix_sums(
            demand, {"taken": allocated_units}, ["sku"], "turn", is_skewed
        )
        .where(f"{IS_PENDING} AND stock - taken < needed")
        .selectExpr(
            "source_order_id",
            "product_id",
            "sku",
            "needed",
            "stock - taken AS remaining",
            "stock >= needed AS taken_by_others",
        )
    )


def compute_reorder_quantities(allocation: Allocation, stock: DataFrame) -> DataFrame:
    """Compute the quantity of each product to reorder after a run to fulfil all pending orders."""
    return (
        _get_pending_demand(allocation, stock)
        .groupBy("product_id", "sku", "price", "closing")
        .agg(expr("count(*) AS pending_orders"), expr("sum(needed) AS pending_units"))
        .withColumn("to_buy", expr("pending_units - closing"))
        .where("to_buy > 0")
        .select(
            "product_id",
            "sku",
            "pending_orders",
            "pending_units",
            "closing",
            "to_buy",
            as_wide_money("to_buy * price").alias("catalogue_value"),
        )
    )


def find_blocking_skus(allocation: Allocation, stock: DataFrame) -> DataFrame:
    """Find SKUs that are a pending order's only shortage after a run, with the value blocked."""
    shortage_filter = "FILTER (WHERE needed > closing)"
    return (
        _get_pending_demand(allocation, stock)
        .groupBy("source_order_id")
        .agg(
            expr(f"count(*) {shortage_filter} AS short_products"),
            expr(f"min(struct(product_id, sku, needed)) {shortage_filter} AS blocker"),
            expr("sum(needed * price) AS value"),
        )
        .where("short_products = 1")
        .groupBy("blocker.product_id", "blocker.sku")
        .agg(
            expr("count(*) AS blocked_orders"),
            expr("sum(blocker.needed) AS blocked_units"),
            sum_or_zero("value").alias("blocked_value"),
        )
    )


def find_contention_groups(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Group orders that compete for scarce products, directly or transitively.

    Allocation decisions are independent across groups. Each scarce product is represented by its
    minimum order ID, so the connected components graph has one node per product rather than per
    order. `lines` is read more than once.
    """
    demand = lines.groupBy("product_id", "sku").agg(
        expr("sum(quantity) AS units"), expr("min(source_order_id) AS first_order")
    )
    scarce_products = add_stock_on_hand(demand, stock).where("units > on_hand")
    order_products = materialize(
        lookup_join(
            lines.select("source_order_id", "product_id").distinct(),
            scarce_products.select("product_id", "first_order"),
            "product_id",
            "left",
        )
    )

    edges = build_edges_to_min_node(
        order_products.dropna(), ["source_order_id"], "first_order"
    )
    orders = order_products.groupBy("source_order_id").agg(
        expr("count(first_order) AS scarce_products"),
        expr("coalesce(min(first_order), source_order_id) AS node"),
    )
    return label_groups(orders, "node", edges).select(
        "source_order_id", "group_id", "group_size", "scarce_products"
    )


def _get_demand_with_outcomes(allocation: Allocation) -> DataFrame:
    outcomes = allocation.decisions.select("source_order_id", "turn", "status")
    return aggregate_product_demand(allocation.lines).join(outcomes, "source_order_id")


def _get_pending_demand(allocation: Allocation, stock: DataFrame) -> DataFrame:
    """Return the demand per pending order and product, with the run's `closing` stock."""
    demand = materialize(_get_demand_with_outcomes(allocation))
    debits = demand.where(IS_PROCESSED).selectExpr("sku", "-needed AS quantity")
    pending_demand = add_stock_on_hand(demand.where(IS_PENDING), stack([stock, debits]))
    return pending_demand.withColumnRenamed("on_hand", "closing")
