"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each step is one aggregation and one join, so high-degree nodes are not a bottleneck, and a chain of
n nodes takes O(log^2 n) steps. Between steps, each task flattens its local edges into stars and
leaf nodes are pruned, so the graph keeps shrinking. Once it fits in a single chunk, a final local
pass computes the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_CHUNK = 500_000


def build_edges_to_min_node(
    df: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build an edge from each node to the minimum node that shares its key, skipping self-loops."""
    shared_keys = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("highest"))
        .where("low < highest")
    )
    return (
        lookup_join(df, shared_keys, keys)
        .selectExpr(f"{node_col} AS high", "low")
        .where("high > low")
    )


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (`node`, `component`) labels, where `component` is the component's minimum node id.

    `edges` has two bigint columns. The minimum node of each component is omitted from the output.
    Each task holds about `chunk_size` edges in memory at a time.
    """
    edges, edge_metrics = materialize_with_metrics(
        edges.toDF("one", "other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .where("high > low"),
        links=count("*"),
    )
    if edge_metrics["links"] <= chunk_size:
        return _label_chunk(edges, chunk_size)
    edges, pruned_leaves = edges.distinct(), []
    while True:
        edges, edge_metrics = materialize_with_metrics(
            _flatten_chunks(edges, chunk_size), links=count("*")
        )
        if edge_metrics["links"] <= chunk_size:
            return reduce(
                _attach_leaves, reversed(pruned_leaves), _label_chunk(edges, chunk_size)
            )
        nodes, node_metrics = materialize_with_metrics(
            _classify_nodes(edges), leaves=count_if("leaf"), torn=count_if("torn")
        )
        leaves = nodes.where("leaf").select("node", "component")
        if node_metrics["torn"] == 0:
            return reduce(_attach_leaves, reversed(pruned_leaves), leaves)
        pruned_leaves.append(leaves)

        internal_edges = edges.join(
            leaves.selectExpr("node AS high"), "high", "left_anti"
        )
        edges = _small_star(materialize(_large_star(internal_edges))).distinct()
        # No step increases the edge count, and fuller chunks let each task merge more edges locally.
        num_partitions = math.ceil(
            (edge_metrics["links"] - node_metrics["leaves"]) / chunk_size
        )
        edges = edges.repartitionByRange(num_partitions, "high", "low")


def label_groups(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `group_id` (the component of `node_col`) and `group_size` (the component's row count)."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = lookup_join(df, labels, node_col, "left").selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS group_id"
    )
    group_sizes = labelled.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup_join(labelled, group_sizes, "group_id").select(
        *df.columns, "group_id", "group_size"
    )


def _label_chunk(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Compute the components of at most `chunk_size` materialized edges without a shuffle."""
    return materialize(
        _flatten_chunks(edges.coalesce(1), chunk_size).toDF("node", "component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lower, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup_join(edges, min_neighbours, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _classify_nodes(edges: DataFrame) -> DataFrame:
    """Flag nodes that only point to one `component` (`leaf`) or belong to several stars (`torn`).

    If no node is flagged `torn`, the edges form disjoint stars.
    """
    return (
        edges.selectExpr("stack(2, high, low, low, low) AS (node, centre)")
        .groupBy("node")
        .agg(
            expr("min(centre) AS component"), expr("min(centre) < max(centre) AS torn")
        )
        .withColumn("leaf", expr("NOT torn AND component < node"))
    )


def _attach_leaves(labels: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add pruned leaves back to `labels`, each with the label of its parent node."""
    labelled_leaves = leaves.join(
        labels.toDF("component", "label"), "component", "left"
    )
    return labels.union(
        materialize(
            labelled_leaves.selectExpr(
                "node", "coalesce(label, component) AS component"
            )
        )
    )


def _flatten_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of a partition's edges with stars that preserve connectivity."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            edge_roots = root[src], root[dst]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (root[root] != root).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    def flatten_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(flatten_partition, "high bigint, low bigint")
