"""Allocate scarce stock in parallel, with the same result as processing orders sequentially.

Each decision depends on all earlier ones, so a single running sum is incorrect: it debits stock for
orders that end up pending. However, bounds on consumption resolve most orders in parallel.

The algorithm operates on *claims*, one per order and scarce SKU. Each parallel pass

1. rejects orders with a claim that exceeds the remaining stock;
2. computes each claim's slack (`room`): the surplus units if every earlier unresolved order were
   fulfilled. A claim with non-negative slack is *safe* regardless of other decisions, and stays so;
3. rejects orders that are too far back in the queue. If an order's only unsafe claim is small, it
   fails only when that SKU is nearly exhausted. After enough such claims to exhaust the SKU, any
   claim of equal or greater size must fail. This prunes the long queue for a high-demand SKU;
4. fulfils and debits orders whose claims are all safe. This cannot affect earlier orders, because
   every claim preceding a safe one is also safe.

Every pass resolves the first unresolved order, and in practice a large fraction of the rest. The
approach follows Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching
are Parallel on Average" (SPAA 2012).

Parallel passes are inefficient for the last few orders and for long dependency chains, so those
are processed by a *sequential scan* (`_walk`). Groups of orders that share no SKU are scanned in
parallel, and a group with more than `walk_claims` claims is split into steps of that size.

A chain at the head of the queue can block millions of orders that are easy to resolve after it.
Between scans, parallel passes are therefore retried on just the next few steps. If they resolve
most of those claims, the batch size grows geometrically; otherwise the number of scans before the
next retry doubles. Both an easy tail and an unbroken chain thus take logarithmically many retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from stockturn.primitives.components import (
    connected_components,
    build_edges_to_min_node,
)
from stockturn.primitives.joins import lookup_join, stack, anti_join
from stockturn.primitives.windows import BLOCK_ROWS, add_exclusive_prefix_sums
from stockturn.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)

# One task scans this many claims in about a second, which is cheaper than starting another pass.
WALK_CLAIMS = 200_000

# Passes that resolve less than this fraction of the claims would rewrite the rest too many times.
LEAST_PROGRESS = 0.05

# Retrying passes or finding connected components costs about as much as scanning this many steps.
FIRST_SPAN = 8
SPAN_GROWTH = 4


def find_pending_turns(
    claims: DataFrame, walk_claims: int = WALK_CLAIMS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the queue position (`turn`) of each order that cannot be fulfilled.

    Args:
        claims: One row per `turn` and `sku`, with the units that must be available (`need`), the
            units to deduct (`debit`), the SKU's `stock`, and an upper bound on the SKU's number of
            claims (`claim_count`).
        walk_claims: Maximum claims per group that one task scans sequentially, to within one order.
        block_rows: Maximum claims per SKU that one task may sum.

    The last two affect only how the work is partitioned, never the result.
    """
    return _decide(claims, walk_claims, block_rows)[0]


def _decide(
    claims: DataFrame, walk_claims: int, block_rows: int
) -> tuple[DataFrame, bool]:
    """Return the pending turns and whether parallel passes resolved at least half of the claims."""
    claims = claims.selectExpr("*", "false AS decisive", "bigint(NULL) AS small_need")
    pending_dfs = []
    initial_count = 0
    unresolved_count = float("inf")
    while True:
        claims, metrics = materialize_with_metrics(
            claims, all=F.count("*"), largest_sku=F.max("claim_count")
        )
        initial_count = initial_count or metrics["all"]
        unfulfillable = claims.where("need > stock").select("turn").distinct()
        pending_dfs.append(unfulfillable)
        if metrics["largest_sku"] is None:
            break

        claims, counts = materialize_with_metrics(
            _bound(
                anti_join(claims, unfulfillable, "turn"),
                metrics["largest_sku"],
                block_rows,
            ),
            all=F.count("*"),
            unsafe=expr("count_if(room < 0)"),
            too_far_back=count_if("too_far_back"),
        )
        unsafe = claims.where("room < 0")
        if counts["unsafe"] == 0:
            break
        if counts["all"] <= walk_claims:
            unresolved_claims = claims.join(unsafe, "turn", "left_semi")
            pending_dfs.append(_walk(unresolved_claims.withColumn("group", lit(0))))
            break

        previous_count = unresolved_count
        unresolved_count = counts["all"] - counts["too_far_back"]
        if walk_claims and previous_count - unresolved_count < max(
            walk_claims, LEAST_PROGRESS * unresolved_count
        ):
            partitioned, num_steps = _partition_into_steps(
                claims, counts["all"], walk_claims, block_rows
            )
            pending_dfs.append(
                _process_steps(partitioned, num_steps, walk_claims, block_rows)
            )
            return stack(pending_dfs), 2 * counts["all"] <= initial_count

        rejected = claims.where("too_far_back").select("turn")
        pending_dfs.append(rejected.distinct())
        claims = _prepare_next_pass(claims, unsafe, rejected)
    return stack(pending_dfs), True


def _bound(claims: DataFrame, largest_sku: int, block_rows: int) -> DataFrame:
    """Compute each claim's slack (`room`) and whether it is certain to fail (`too_far_back`)."""
    debit_bounds = {
        "at_most": col("debit"),
        "at_least": expr("IF(decisive AND need = small_need, debit, 0)"),
    }
    is_skewed = largest_sku > block_rows and col("claim_count") > block_rows
    return add_exclusive_prefix_sums(
        claims, debit_bounds, ["sku"], "turn", is_skewed, block_rows
    ).selectExpr(
        "turn",
        "sku",
        "stock",
        "need",
        "debit",
        "claim_count",
        "coalesce(stock - at_most - need, 0) AS room",
        "need >= small_need AND stock - at_least < need AS too_far_back",
    )


def _prepare_next_pass(
    claims: DataFrame, unsafe: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Debit the orders that are neither `unsafe` nor `rejected`, and return the next pass's claims.

    Only unresolved orders' claims on SKUs that are still contested remain. Safe claims get a null
    `need`, and a claim is marked `decisive` if it is its order's only unsafe one.
    """
    order_states = (
        stack(
            [
                unsafe.selectExpr("turn", "1 AS doubt"),
                rejected.selectExpr("turn", "1 AS no"),
            ]
        )
        .groupBy("turn")
        .agg(expr("count(doubt) AS doubts"), expr("count(no) > 0 AS turned_down"))
    )
    claims = (
        lookup_join(claims, order_states, "turn", "left")
        .where("turned_down IS NOT TRUE")
        .selectExpr(
            "*", "doubts IS NOT NULL AS waiting", "doubts = 1 AND room < 0 AS decisive"
        )
    )
    contested_skus = (
        claims.groupBy("sku")
        .agg(
            expr("min(stock) - sum(IF(waiting, 0, debit)) AS stock"),
            expr("count_if(waiting) AS claim_count"),
            expr("min(need) FILTER (WHERE decisive AND need > 0) AS small_need"),
            expr("bool_or(waiting AND room < 0) AS contested"),
        )
        .where("contested")
    )
    unresolved_claims = claims.where("waiting").selectExpr(
        "turn", "sku", "IF(room < 0, need, NULL) AS need", "debit", "decisive"
    )
    return lookup_join(unresolved_claims, contested_skus.drop("contested"), "sku")


def _partition_into_steps(
    claims: DataFrame, count: int, walk_claims: int, block_rows: int
) -> tuple[DataFrame, int]:
    """Materialize claims sorted by `step`, and return them with the number of steps.

    Step n holds each group's n-th batch. `last_step` is the last step with a claim on the same SKU.
    """
    orders = claims.groupBy("turn").count()
    if count > FIRST_SPAN * walk_claims:
        components = connected_components(
            build_edges_to_min_node(claims, ["sku"], "turn")
        )
        grouped = lookup_join(orders, components.toDF("turn", "group"), "turn", "left")
        orders = grouped.withColumn("group", coalesce("group", "turn"))
    else:
        orders = orders.withColumn("group", lit(0))
    sizes = {"ahead": col("count")}
    order_offsets = add_exclusive_prefix_sums(
        materialize(orders), sizes, ["group"], "turn", True, block_rows
    )
    order_steps = order_offsets.selectExpr(
        "turn", "group", f"ahead DIV {walk_claims} AS step"
    )
    claims = materialize(lookup_join(claims, order_steps, "turn"))
    last_steps = claims.groupBy("sku").agg(F.max("step").alias("last_step"))
    claims, metrics = materialize_with_metrics(
        lookup_join(claims, last_steps, "sku").orderBy("step", "turn"),
        step=F.max("step"),
    )
    return claims, metrics["step"] + 1


def _process_steps(
    claims: DataFrame, num_steps: int, walk_claims: int, block_rows: int
) -> DataFrame:
    """Process steps in order, by sequential scans or parallel passes, and return the pending turns.

    The only state carried forward is the units `taken` and `freed` for SKUs claimed in later steps.
    Results are written under one directory, so the query plan does not grow with the step count.
    """
    spark = claims.sparkSession
    output_dir = scratch_path(spark, "pending")
    reader = spark.read.schema("turn bigint")
    moved = claims.selectExpr(
        "sku", "last_step", "debit AS taken", "debit AS freed"
    ).limit(0)
    step = 0
    span = FIRST_SPAN
    backoff = 1
    next_retry = 1
    while step < num_steps:
        use_passes = step >= next_retry and num_steps - step >= FIRST_SPAN
        end = step + (span if use_passes else 1)
        batch = claims.where(f"step >= {step} AND step < {end}")
        adjusted_batch = batch.join(moved.drop("last_step"), "sku", "left").selectExpr(
            "* EXCEPT (stock, room, taken, freed)",
            "stock - coalesce(taken, 0) AS stock",
            "room + coalesce(freed, 0) AS room",
        )
        with scratch_scope():
            if use_passes:
                pending, effective = _decide(adjusted_batch, walk_claims, block_rows)
                span, backoff = (
                    (span * SPAN_GROWTH, 1) if effective else (FIRST_SPAN, 2 * backoff)
                )
                next_retry = end if effective else end + backoff
            else:
                pending = _walk(adjusted_batch)
            pending.write.parquet(f"{output_dir}/{step}")
        if end < num_steps:
            moved = materialize(
                _carry_forward_stock_movements(
                    moved, batch, reader.parquet(f"{output_dir}/{step}"), end
                )
            )
        step = end
    return reader.parquet(output_dir, recursiveFileLookup=True)


def _carry_forward_stock_movements(
    moved: DataFrame, batch: DataFrame, pending: DataFrame, step: int
) -> DataFrame:
    """Add a resolved batch to the cumulative stock movements of SKUs claimed at or after `step`."""
    batch_movements = batch.join(
        pending.withColumn("pending", lit(True)), "turn", "left"
    ).selectExpr("sku", "last_step", "IF(pending, 0, debit)", "IF(pending, debit, 0)")
    return (
        moved.union(batch_movements)
        .where(f"last_step >= {step}")
        .groupBy("sku", "last_step")
        .agg(expr("sum(taken) AS taken"), expr("sum(freed) AS freed"))
    )


def _walk(claims: DataFrame) -> DataFrame:
    """Sequentially scan a bounded batch of claims per `group`, and return the pending turns.

    A claim's slack (`room`) assumes that every earlier order is fulfilled, so it increases by the
    units released by orders rejected during the scan.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [np.asarray(column).tolist() for column in batch.columns]
            for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch))
        pending = []
        for _, group in groupby(rows, itemgetter(0)):
            released: dict[str, int] = {}
            for turn, order_rows in groupby(group, itemgetter(1)):
                order_claims = [row[2:] for row in order_rows]
                if any(
                    slack + released.get(sku, 0) < 0 for sku, _, slack in order_claims
                ):
                    pending.append(turn)
                    for sku, debit, _ in order_claims:
                        released[sku] = released.get(sku, 0) + debit
        yield pa.record_batch({"turn": pa.array(pending, pa.int64())})

    partitioned = claims.select("group", "turn", "sku", "debit", "room").repartition(
        "group"
    )
    return partitioned.sortWithinPartitions("group", "turn").mapInArrow(
        scan_partition, "turn bigint"
    )
