"""Tests that parallel allocation matches the sequential reference implementation."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from stockturn import Policy, allocate, allocate_orders
from stockturn.operators import claims
from stockturn.schemas import PENDING, PROCESSED
from tests.model import allocate_stock
from tests.support import (
    CLUSTER_LIKE_CONF,
    make_df,
    rows_moved,
    settings,
    make_shop_tables,
)


def run_allocation(spark, baskets, stock, **options):
    """Allocate baskets of (sku, quantity) lines in the given order and return their statuses."""
    positions = range(1, len(baskets) + 1)
    queue_df = make_df(
        spark, "source_order_id bigint, turn bigint", [(-pos, pos) for pos in positions]
    )
    lines = [
        (-pos, *line) for pos, basket in zip(positions, baskets) for line in basket
    ]
    decisions_df = allocate_orders(
        queue_df,
        make_df(spark, "source_order_id bigint, sku string, quantity int", lines),
        make_df(spark, "sku string, quantity bigint", stock),
        **options,
    )
    return [row.status for row in decisions_df.orderBy("turn").collect()]


def random_shops(seed, shops, orders=12, skus=4):
    """Generate baskets and stock for small, low-stock shops that share one order queue."""
    rng = random.Random(seed)
    stock = {
        f"{shop}/{sku}": rng.randint(-1, 12)
        for shop in range(shops)
        for sku in range(skus)
    }
    baskets = [
        [
            (f"{shop}/{rng.randrange(skus)}", rng.randint(0, 4))
            for _ in range(rng.randint(1, 3))
        ]
        for shop in range(shops)
        for _ in range(orders)
    ]
    rng.shuffle(baskets)
    return baskets, stock


CASES = {
    "exact fit": ([("X", 5)], [[("X", 5)]], [PROCESSED]),
    "all or nothing": (
        [("X", 5), ("Y", 0)],
        [[("X", 1), ("Y", 1)], [("X", 5)]],
        [PENDING, PROCESSED],
    ),
    "pending blocks nobody": (
        [("X", 5)],
        [[("X", 3)], [("X", 4)], [("X", 2)]],
        [PROCESSED, PENDING, PROCESSED],
    ),
    "lines of one sku add up": ([("X", 5)], [[("X", 3), ("X", 4)]], [PENDING]),
    "rows of one sku add up": (
        [("X", 5), ("X", None), ("X", 2)],
        [[("X", 7)]],
        [PROCESSED],
    ),
    "no stock row": ([], [[("X", 1)], [("X", 0)]], [PENDING, PROCESSED]),
    "negative stock": ([("X", -1)], [[("X", 0)]], [PENDING]),
    "no sku": ([(None, 9)], [[(None, 1)], [(None, 0)]], [PENDING, PROCESSED]),
    "sums pass 32 bits": (
        [("X", 2**32)],
        [[("X", 2**31 - 1), ("X", 2**31 - 2)], [("X", 4)], [("X", 3)]],
        [PROCESSED, PENDING, PROCESSED],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_allocation_rules(spark, case):
    stock, baskets, expected = CASES[case]
    assert run_allocation(spark, baskets, stock) == expected


def test_per_line_check_can_overallocate_stock(spark):
    baskets = [[("X", 3), ("X", 4)], [("X", 0)]]
    assert run_allocation(spark, baskets, [("X", 5)], check="line") == [
        PROCESSED,
        PENDING,
    ]


@pytest.mark.parametrize("check", ["sku", "line"])
@pytest.mark.parametrize("walk_claims", [0, 700, 100_000])
def test_any_mix_of_parallel_and_sequential_steps_matches_reference(
    spark, walk_claims, check
):
    baskets, stock = random_shops(seed=walk_claims, shops=300)
    statuses = run_allocation(
        spark, baskets, stock.items(), check=check, walk_claims=walk_claims
    )
    assert statuses == allocate_stock(baskets, stock, check)


def test_hot_sku_summed_in_blocks_matches_reference(spark):
    baskets, stock = random_shops(seed=5, shops=60)
    for basket in baskets:
        basket.append(("hot", len(basket)))
    stock["hot"] = 300
    with settings(spark, CLUSTER_LIKE_CONF):
        statuses = run_allocation(
            spark, baskets, stock.items(), walk_claims=600, block_rows=50
        )
    assert statuses == allocate_stock(baskets, stock)


def test_orders_for_sold_out_hot_sku_are_pruned_early(spark, monkeypatch):
    row_counts, original_bound = [], claims._bound

    def bound_spy(df, *limits):
        row_counts.append(df.count())
        return original_bound(df, *limits)

    monkeypatch.setattr(claims, "_bound", bound_spy)
    baskets = [
        [("hot", 1), ("rare", 1)] if n % 2 else [("hot", 1)] for n in range(3_000)
    ]
    stock = {"hot": 64, "rare": 1}

    assert run_allocation(
        spark, baskets, stock.items(), walk_claims=0
    ) == allocate_stock(baskets, stock)
    assert sum(row_counts[2:]) < 200


def test_long_chain_is_allocated_in_bounded_chunks(spark, monkeypatch):
    chunk_sizes, original_walk = [], claims._walk
    monkeypatch.setattr(
        claims, "_walk", lambda df: chunk_sizes.append(df.count()) or original_walk(df)
    )
    baskets = [[(f"S{n}", 1), (f"S{n + 1}", 1)] for n in range(200)]

    statuses = run_allocation(
        spark, baskets, [(f"S{n}", 1) for n in range(201)], walk_claims=150
    )

    assert statuses == [PROCESSED, PENDING] * 100
    assert len(chunk_sizes) == 3 and max(chunk_sizes) <= 150


def make_order_chains(count, length):
    """Build dependency chains in which consecutive orders share a SKU with one unit in stock."""
    links = [(chain, n) for n in range(length) for chain in range(count)]
    baskets = [[(f"{chain}/{n}", 1), (f"{chain}/{n + 1}", 1)] for chain, n in links]
    return baskets, {sku: 1 for basket in baskets for sku, _ in basket}


def test_independent_chains_are_allocated_in_one_step_across_tasks(spark, monkeypatch):
    task_counts, original_walk = [], claims._walk

    def walk_spy(df):
        task_counts.append(
            original_walk(df).selectExpr("spark_partition_id()").distinct().count()
        )
        return original_walk(df)

    monkeypatch.setattr(claims, "_walk", walk_spy)
    baskets, stock = make_order_chains(count=15, length=70)
    with settings(spark, CLUSTER_LIKE_CONF):
        assert run_allocation(
            spark, baskets, stock.items(), walk_claims=150
        ) == allocate_stock(baskets, stock)
    assert len(task_counts) == 1 and task_counts[0] >= 4


def test_rows_written_scale_linearly_with_chain_length(spark):
    rows_written = []
    for length in (300, 600):
        baskets, stock = make_order_chains(count=1, length=length)
        with rows_moved(spark) as metrics:
            assert run_allocation(
                spark, baskets, stock.items(), walk_claims=150
            ) == allocate_stock(baskets, stock)
        rows_written.append(metrics["written"])
    assert rows_written[0] < rows_written[1] < 2.2 * rows_written[0]


@pytest.mark.parametrize("check", ["sku", "line"])
def test_released_stock_is_available_to_all_later_steps(spark, monkeypatch, check):
    monkeypatch.setattr(claims, "LEAST_PROGRESS", float("inf"))
    baskets, stock = random_shops(seed=1, shops=3, orders=150, skus=40)
    statuses = run_allocation(
        spark, baskets, stock.items(), check=check, walk_claims=20
    )
    assert statuses == allocate_stock(baskets, stock, check)


def make_chain_with_hot_sku_queue(head, tail):
    """Build `head` chained orders that also need a hot SKU, then `tail` orders for only that SKU.

    The status of every tail order is undetermined until the chain has been resolved.
    """
    baskets, stock = make_order_chains(count=1, length=head)
    baskets = [[*basket, ("hot", tail), ("hot", tail + 1)] for basket in baskets]
    return baskets + [[("hot", 1)]] * tail, stock | {
        "hot": (2 * tail + 1) * head // 2 + tail - 30
    }


@pytest.mark.parametrize("check", ["sku", "line"])
def test_parallel_passes_resume_after_leading_chain_is_resolved(
    spark, monkeypatch, check
):
    walk_calls, original_walk = [], claims._walk
    monkeypatch.setattr(
        claims, "_walk", lambda df: walk_calls.append(1) or original_walk(df)
    )
    decide_calls, original_decide = [], claims._decide
    monkeypatch.setattr(
        claims,
        "_decide",
        lambda *args: decide_calls.append(1) or original_decide(*args),
    )
    baskets, stock = make_chain_with_hot_sku_queue(head=30, tail=4_000)

    statuses = run_allocation(
        spark, baskets, stock.items(), check=check, walk_claims=100
    )

    assert statuses == allocate_stock(baskets, stock, check)
    assert (
        1 <= len(walk_calls) <= 3 and len(decide_calls) == 3
    ), "walking all of it would take 41 steps"


def test_chain_in_middle_of_queue_is_allocated_in_order(spark):
    baskets, stock = make_chain_with_hot_sku_queue(head=12, tail=400)
    second_chain = [[(f"L{n}", 1), (f"L{n + 1}", 1), ("hot", 1)] for n in range(30)]
    baskets[200:200], stock = second_chain, stock | {f"L{n}": 1 for n in range(31)}
    assert run_allocation(
        spark, baskets, stock.items(), walk_claims=45
    ) == allocate_stock(baskets, stock)


def test_handles_order_larger_than_chunk_limit(spark):
    shared_lines = [(f"S{n}", 1) for n in range(30)]
    baskets = [[*shared_lines, (f"T{n}", 1), (f"T{n + 1}", 1)] for n in range(6)]
    stock = {f"S{n}": 2 for n in range(30)} | {f"T{n}": 1 for n in range(7)}
    assert run_allocation(
        spark, baskets, stock.items(), walk_claims=10
    ) == allocate_stock(baskets, stock)


@example_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    baskets=st.lists(
        st.lists(
            st.tuples(st.sampled_from("ABC"), st.integers(0, 4)), min_size=1, max_size=3
        ),
        min_size=5,
    ),
    stock=st.dictionaries(st.sampled_from("ABC"), st.integers(0, 9), min_size=2),
)
def test_never_overallocates_or_leaves_fulfillable_orders_pending(
    spark, baskets, stock
):
    outcomes = list(zip(baskets, run_allocation(spark, baskets, stock.items())))
    remaining_stock = dict(stock)
    processed = [basket for basket, status in outcomes if status == PROCESSED]
    pending = [basket for basket, status in outcomes if status == PENDING]
    assert PENDING not in allocate_stock(processed, remaining_stock)
    assert PROCESSED not in allocate_stock(pending, remaining_stock)


@pytest.mark.parametrize(
    "policy, served",
    [(Policy(), {1}), (Policy(priority="value"), {2}), (Policy(distinct=False), {2})],
)
def test_policy_determines_which_orders_are_processed(spark, policy, served):
    tables = make_shop_tables(spark, {"X": 5}, [[("X", 3), ("X", 3)], [("X", 5)], []])
    decisions = allocate(tables, policy).decisions.collect()
    assert {row.source_order_id for row in decisions} == {1, 2}
    assert {
        row.source_order_id for row in decisions if row.status == PROCESSED
    } == served


def test_policy_rejects_unknown_priority():
    with pytest.raises(ValueError, match="priority"):
        Policy(priority="alphabet")
