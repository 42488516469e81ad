"""Tests that a single-chunk graph needs no shuffle, regardless of how its edges are partitioned."""

from __future__ import annotations

from stockturn.primitives.components import connected_components
from tests.support import assert_same_rows, rows_moved


def test_small_graph_across_many_partitions_needs_no_shuffle(spark):
    edges_df = spark.range(0, 499, 1, 16).selectExpr(
        "id * 97 % 499 AS a", "id * 97 % 499 + 1 AS b"
    )
    with rows_moved(spark) as metrics:
        components = connected_components(edges_df).collect()
    assert_same_rows(components, [(node, 0) for node in range(1, 500)])
    assert metrics["shuffled"] == 0
