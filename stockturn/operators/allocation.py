"""All-or-nothing stock allocation.

Orders are evaluated in queue order. If all of an order's items are in stock, it is processed and
its lines are debited. Otherwise it stays pending without consuming stock or blocking later orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from stockturn.functions.status import label_status
from stockturn.operators.claims import find_pending_turns
from stockturn.operators.orders import OrderBook, build_order_book
from stockturn.policy import DEFAULT_POLICY, Policy
from stockturn.primitives.joins import lookup_join, stack
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import Tables


@dataclass(frozen=True)
class Allocation:
    """An allocation result: the evaluated order `lines`, and `decisions` with one row per order."""

    lines: DataFrame
    decisions: DataFrame

    def stored(self) -> Allocation:
        """Return a copy with `decisions` materialized for reuse."""
        return Allocation(self.lines, materialize(self.decisions))


def allocate(
    tables: Tables, policy: Policy = DEFAULT_POLICY, order_book: OrderBook | None = None
) -> Allocation:
    """Allocate the stock in `tables` to its orders without modifying the tables.

    Pass `order_book` to reuse a `build_order_book` result for the same tables and policy.
    """
    order_book = order_book or build_order_book(tables, policy)
    decisions = allocate_orders(
        order_book.queue, order_book.lines, tables.stock, policy.check
    )
    return Allocation(order_book.lines, decisions)


def allocate_orders(
    queue: DataFrame,
    lines: DataFrame,
    stock: DataFrame,
    check: str = "sku",
    **task_limits: int,
) -> DataFrame:
    """Add a `status` to each order in `queue`.

    Args:
        queue: One row per `source_order_id`, with a unique, 1-based queue position `turn`.
        lines: `source_order_id`, `sku` and a non-negative `quantity`.
        stock: `sku` and `quantity`. A SKU may have zero or more rows.
        check: `sku` or `line`, as in `Policy`.
        task_limits: Forwarded to `find_pending_turns`.

    `queue` and `lines` are read more than once, so they should be materialized.
    """
    need_expr = {"sku": "sum(quantity)", "line": "bigint(max(quantity))"}[check]
    claims = (
        lookup_join(lines, find_scarce_skus(lines, stock), "sku", nulls_match=True)
        .join(queue.select("source_order_id", "turn"), "source_order_id")
        .groupBy("source_order_id", "turn", "sku", "stock", "claim_count")
        .agg(expr(f"{need_expr} AS need"), expr("sum(quantity) AS debit"))
        .drop("source_order_id")
    )
    pending = find_pending_turns(claims, **task_limits).withColumn(
        "_pending", lit(True)
    )
    flagged_orders = queue.join(pending, "turn", "left")
    return flagged_orders.withColumn("status", label_status(isnull("_pending"))).drop(
        "_pending"
    )


def find_scarce_skus(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the SKUs whose total demand exceeds `stock`. Only these can leave an order pending.

    `claim_count` is the number of order lines per SKU. Lines with a null SKU match no stock.
    """
    supply = stock.where("sku IS NOT NULL").selectExpr("sku", "quantity AS held")
    return (
        stack([lines.select("sku", "quantity"), supply])
        .groupBy("sku")
        .agg(
            expr("coalesce(sum(held), 0) AS stock"),
            expr("sum(quantity) AS demand"),
            expr("count(quantity) AS claim_count"),
        )
        .where("demand > stock")
        .drop("demand")
    )
