"""Tests that primitives give exact results under any partitioning and mitigate key skew."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from stockturn.primitives.components import connected_components
from stockturn.primitives.joins import semi_join, lookup_join, tiled_join, anti_join
from stockturn.primitives.numbering import assign_ids, nulls_last, number_rows
from stockturn.primitives.picking import last_row_per_key, first_row_per_key
from stockturn.primitives.windows import add_exclusive_prefix_sums, add_lag_columns
from stockturn.sources.scratch import materialize
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_final_plan,
    make_df,
    settings,
)


@pytest.fixture(autouse=True)
def no_shortcuts_for_small_data(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


def skewed_rows(spark, num_rows=60_000):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(0, num_rows, 1, 8)
    return materialize(
        df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")
    )


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(50)]), index) for index in range(3_000)]
    numbered_df = number_rows(
        make_df(spark, "a bigint, b bigint", rows), "n", nulls_last("a", "b")
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    assert_same_rows(numbered_df, [(n, *row) for n, row in enumerate(sorted_rows, 1)])
    assert len(numbered_df.inputFiles()) > 1


def test_identical_rows_are_numbered_by_several_tasks(spark):
    numbered_df = number_rows(
        spark.range(0, 40_000, 1, 8).selectExpr("id DIV 50000 AS a"), "n", ["a"]
    )

    assert_same_rows(numbered_df, [(n, 0) for n in range(1, 40_001)])
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize("stored, first", [([], 1), ([(3,), (17,)], 18), ([(-5,)], -4)])
def test_ids_continue_from_max_existing_id(spark, stored, first):
    new_df = make_df(spark, "name string", [("b",), ("a",)])
    result_df = assign_ids(new_df, make_df(spark, "id bigint", stored), "id", ["name"])
    assert_same_rows(result_df, [(first, "a"), (first + 1, "b")])


@pytest.mark.parametrize("split", ["true", "key = 'hot'", None])
def test_exclusive_prefix_sums_match_running_total(spark, split):
    rng = random.Random(2)
    keys = ["hot", "hot", "x", "y", None]
    rows = [(rng.choice(keys), 3 * n, rng.randint(0, 9)) for n in range(400)]
    totals, expected = Counter(), []
    for key, position, amount in rows:
        expected.append((key, position, amount, totals[key]))
        totals[key] += amount

    df = make_df(spark, "key string, position bigint, amount bigint", rows)
    split = expr(split) if split else False
    amounts = {"before": col("amount")}
    result_df = add_exclusive_prefix_sums(
        df, amounts, ["key"], "position", split, block_rows=50
    )
    assert_same_rows(result_df, expected)


def test_lag_does_not_cross_key_boundaries(spark):
    df = make_df(
        spark, "key bigint, step bigint", [(1, 5), (2, 1), (1, 2), (2, 9), (1, 7)]
    )
    assert_same_rows(
        add_lag_columns(df, "key", ["step"], {"before": "step"}),
        [(1, 2, None), (1, 5, 2), (1, 7, 5), (2, 1, None), (2, 9, 1)],
    )


def test_first_and_last_per_key_return_whole_rows_and_prefer_non_nulls(spark):
    rows = [(1, None, "a"), (1, 2, None), (1, 2, "z"), (1, 3, None), (2, None, None)]
    df = make_df(spark, "key bigint, a bigint, b string", rows)
    assert_same_rows(
        first_row_per_key(df, ["key"], ["a", "b"]), [(1, 2, "z"), (2, None, None)]
    )
    assert_same_rows(
        last_row_per_key(df, ["key"], ["a", "b"]), [(1, 3, None), (2, None, None)]
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = make_df(spark, "key bigint", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    assert_same_rows(lookup_join(df, lookup_df, "key"), [(1, "one")])
    assert_same_rows(
        lookup_join(df, lookup_df, "key", nulls_match=True),
        [(1, "one"), (None, "none")],
    )
    assert_same_rows(semi_join(df, lookup_df, "key"), [(1,)])
    assert_same_rows(anti_join(df, lookup_df, "key"), [(2,), (None,)])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(spark, how, nulls_match):
    df = skewed_rows(spark)
    counts_df = df.groupBy("key").count().where("count < 100000")
    assert "skew=true" in get_final_plan(
        lookup_join(df, counts_df, "key", how, nulls_match)
    )


def test_tiled_join_spreads_hot_key_output_across_partitions(spark):
    left = [(0, n) for n in range(200)] + [(1, 0), (2, 0), (None, 0)]
    right = [(0, n // 2) for n in range(200)] + [(1, 7), (1, 7), (3, 0), (None, 0)]
    joined_df = tiled_join(
        make_df(spark, "key bigint, a bigint", left),
        make_df(spark, "key bigint, b bigint", right),
        "key",
        side=20,
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key is not None
    ]
    assert_same_rows(joined_df, expected)
    partition_sizes = (
        joined_df.groupBy(spark_partition_id().alias("task")).count().collect()
    )
    assert max(row["count"] for row in partition_sizes) < len(expected) / 3


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return [(node, label) for node, label in labels.items() if node != label]


@pytest.mark.parametrize("chunk", [100, 100_000])
def test_connected_components_match_reference_for_chains_hubs_and_loops(spark, chunk):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1_000, 1_300), 300)
    edges = [
        *((n, n + 1) for n in range(-150, 150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2_500, n) for n in range(2_000, 3_000)),
        *(
            (rng.randrange(4_000, 4_400), rng.randrange(4_000, 4_400))
            for _ in range(220)
        ),
        (9_000, 9_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges), chunk
        )
    assert_same_rows(components_df, reference_connected_components(edges))
