"""Find all maximal repeats in a corpus by traversing its longest-common-prefix (LCP) interval tree.

A maximal repeat starts with a left-diverse window: one whose occurrences are preceded by different
bytes. The suffix arrays in `repeats.py` identify these windows, and each is the root of a subtree.
All subtrees are then traversed in parallel, one block of lookahead bytes per iteration:

1. Fetch the lookahead for each occurrence of a *node*. Occurrences with identical lookahead are
   aggregated into one *branch* with a count, so duplicates add no scan cost.
2. A node's sorted branches form a slice of the corpus's suffix array, and the stack-based scan in
   `suffix_array.py` finds the repeats that end within the lookahead.
3. A branch becomes a node in the next iteration if its occurrences continue and are still
   left-diverse. No other branch has a maximal repeat in its subtree.

Repeats nest, so near duplicates produce far more occurrences than distinct positions. A repeat is
therefore stored and shuffled as a range of its node's branches, and is only expanded into
occurrences by the final join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from stockturn.llm.corpus import BATCH_ROWS, map_rows
from stockturn.llm.repeats import (
    MAX_PIECES_PER_BUCKET,
    DOCUMENT_KEY,
    MIN_LENGTH,
    build_buckets,
    select_keyed_texts,
    scan_buckets,
)
from stockturn.llm.suffix_array import (
    DIVERSE,
    START,
    SuffixArray,
    common_prefix,
    iter_maximal_intervals,
    merge_ranges,
)
from stockturn.llm.words import CHUNK_BYTES
from stockturn.primitives.joins import lookup_join, stack
from stockturn.primitives.narrowing import KeyFilter
from stockturn.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Initial lookahead size, its growth factor per iteration, and its upper bound.
INITIAL_LOOKAHEAD_BYTES = 128
LOOKAHEAD_GROWTH_FACTOR = 8
MAX_LOOKAHEAD_BYTES = 1 << 19
# A node whose branches exceed this many bytes in total is scanned over multiple iterations.
NODE_BYTES = 32 << 20
# Bin size for the range join of positions to repeats, in consecutive branches.
BRANCHES_PER_TILE = 512


def find_all_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces_per_bucket: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return all occurrences of every maximal repeat of at least `min_length` bytes.

    An occurrence covers `length` UTF-8 bytes at byte offset `start` in document `doc_id`, and
    includes its repeat's `group_id` and `n_occurrences`. A maximal repeat is a string that cannot
    be extended in either direction without losing an occurrence. Occurrences may overlap, but never
    cross document boundaries.

    Null and empty texts contain no repeats, duplicate rows count as separate copies, and ids may be
    null. Extra columns are ignored, and empty input produces empty output. `max_pieces_per_bucket`
    only limits how much a task scans at once.

    Output size can be quadratic for text that is periodic or has many near duplicates.
    `repeat_groups.find_repeat_groups` returns only the groups needed to cover the removed text.
    """
    texts = select_keyed_texts(docs)

    def find_roots() -> DataFrame:
        buckets = build_buckets(docs, min_length, max_pieces_per_bucket)
        candidates = scan_buckets(
            buckets, min_length, _iter_outermost_repeats, "part"
        ).selectExpr(
            *DOCUMENT_KEY, "start", "xxhash64(bucket, part) AS node", "length AS depth"
        )
        # Pieces do not include their preceding byte, so fetch only that byte first.
        positions = materialize(_fetch_lookahead(texts, candidates, 0))
        return _descend(positions, _aggregate_branches(positions))

    nodes = materialize_with_cleanup(docs.sparkSession, find_roots)
    lookahead_bytes = INITIAL_LOOKAHEAD_BYTES
    results = []
    while True:
        positions, branches = _build_branches(
            materialize(_fetch_lookahead(texts, nodes, lookahead_bytes)),
            max_pieces_per_bucket,
        )
        results.append(
            _expand_occurrences(positions, materialize(_scan_branches(branches)))
        )
        nodes, metrics = materialize_with_metrics(
            _descend(positions, branches), places=count("*")
        )
        if not metrics["places"]:
            return stack(results).select(
                "group_id", "n_occurrences", "doc_id", "start", "length"
            )
        lookahead_bytes = min(
            lookahead_bytes * LOOKAHEAD_GROWTH_FACTOR, MAX_LOOKAHEAD_BYTES
        )


def _iter_outermost_repeats(
    suffix_array: SuffixArray,
) -> Iterator[tuple[int, int, int, int]]:
    for repeat in filter(suffix_array.is_outermost, suffix_array.maximal_repeats()):
        for piece_idx, offset in suffix_array.occurrences(repeat):
            yield piece_idx, offset, repeat.length, repeat.first


def _fetch_lookahead(
    texts: DataFrame, nodes: DataFrame, lookahead_bytes: int
) -> DataFrame:
    """Fetch each occurrence's preceding byte (`before`) and lookahead past `depth` (`stretch`)."""

    def read_lookahead(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, version, text, *node_arrays in rows:
            for start, node, depth in np.transpose(node_arrays).tolist():
                lookahead = text[start + depth : start + depth + lookahead_bytes]
                prev_byte = text[start - 1] if start else START
                yield doc_id, version, start, node, depth, prev_byte, lookahead

    fields = ["start", "node", "depth"]
    nodes_by_doc, metrics = materialize_with_metrics(
        nodes.groupBy(*DOCUMENT_KEY).agg(collect_set(struct(*fields)).alias("wanted")),
        texts=count("*"),
    )
    filtered_texts = KeyFilter(
        nodes_by_doc.select("version"), metrics["texts"], None
    ).sieve(texts)
    texts_with_nodes = lookup_join(
        filtered_texts, nodes_by_doc, DOCUMENT_KEY, nulls_match=True
    ).select(*DOCUMENT_KEY, "text", *(f"wanted.{name}" for name in fields))
    schema = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *fields, "before"))
    batch_size = min(BATCH_ROWS, CHUNK_BYTES // max(lookahead_bytes, 1))
    positions = map_rows(
        texts_with_nodes, read_lookahead, f"{schema}, stretch binary", batch_size
    )
    return _truncate_lookahead(positions.withColumn("reach", lit(lookahead_bytes)))


def _truncate_lookahead(positions: DataFrame) -> DataFrame:
    """Truncate each lookahead (`stretch`) to `reach` bytes and compute its `branch` hash."""
    truncated = positions.withColumn("stretch", expr("substring(stretch, 1, reach)"))
    return truncated.withColumn("branch", xxhash64("node", "stretch"))


def _aggregate_branches(positions: DataFrame) -> DataFrame:
    """Aggregate to one row per branch, marked `open` unless its texts end within the lookahead."""
    return positions.groupBy("branch", "node", "depth", "stretch").agg(
        expr("bool_or(length(stretch) = reach) AS open"),
        expr(f"IF(min(before) = max(before), min(before), {DIVERSE}) AS before"),
        expr("count(*) AS copies"),
    )


def _build_branches(
    positions: DataFrame, max_branches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the positions and their branches, truncating the lookahead of oversized nodes.

    For each oversized node, one branch is chosen by hash as the pivot, and the others are truncated
    after the first byte that differs from it. The branch count then no longer depends on the
    occurrence count and, as in quicksort, child nodes are expected to be a fraction of its size.
    """

    @arrow_udf("int")
    def find_truncation_length(lookaheads: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(lookaheads.to_pylist(), pivots.to_pylist(), strict=True)
        lengths = (
            None if pivot is None else common_prefix(lookahead, pivot) + 1
            for lookahead, pivot in pairs
        )
        return pa.array(lengths, pa.int32())

    branches = materialize(_aggregate_branches(positions))
    oversized_nodes, metrics = materialize_with_metrics(
        branches.groupBy("node")
        .agg(
            expr(
                f"count(*) > {max_branches} OR sum(length(stretch)) > {NODE_BYTES} AS crowded"
            ),
            expr("min(branch) AS branch"),
        )
        .where("crowded"),
        nodes=count("*"),
    )
    if not metrics["nodes"]:
        return positions, branches
    pivots = branches.join(oversized_nodes, "branch", "left_semi").selectExpr(
        "node", "stretch AS path"
    )
    with_limits = lookup_join(
        positions, materialize(pivots), "node", "left"
    ).withColumn("reach", least("reach", find_truncation_length("stretch", "path")))
    positions = materialize(_truncate_lookahead(with_limits.drop("path")))
    return positions, materialize(_aggregate_branches(positions))


def _scan_branches(branches: DataFrame) -> DataFrame:
    """Return the repeat groups that end within the lookahead, and the branches they cover.

    Each covered `branch` has one row, with its rank within the node in `first`. Each group has a
    null `branch` and one row for every `tile` that its rank range `[first, end)` overlaps.
    """
    tile_size = BRANCHES_PER_TILE

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple[int | None, ...]]:
        for (_, depth), node_rows in groupby(rows, itemgetter(0, 1)):
            _, _, branch_ids, lookaheads, prev_bytes, self_lcp, counts = zip(
                *node_rows, strict=True
            )
            lcp = [*(depth + common_prefix(*pair) for pair in pairwise(lookaheads)), 0]
            cum_counts, ranges = [0, *accumulate(counts)], []
            for length, first, end in iter_maximal_intervals(
                zip(prev_bytes, self_lcp, lcp, strict=True)
            ):
                ranges.append((first, end))
                n_occurrences = cum_counts[end] - cum_counts[first]
                for tile in branch_ids[first - first % tile_size : end : tile_size]:
                    yield tile, None, first, end, branch_ids[
                        first
                    ], length, n_occurrences
            for first, end in merge_ranges(ranges):
                for rank in range(first, end):
                    yield branch_ids[rank - rank % tile_size], branch_ids[
                        rank
                    ], rank, None, None, None, None

    self_lcp_expr = "IF(open OR copies = 1, 0, depth + length(stretch)) AS own"
    sorted_branches = (
        branches.selectExpr(
            "node", "depth", "branch", "stretch", "before", self_lcp_expr, "copies"
        )
        .repartition("node")
        .sortWithinPartitions("node", "stretch")
    )
    columns = ["tile", "branch", "first", "end", "head", "length", "n_occurrences"]
    scan_results = map_rows(
        sorted_branches, scan_partition, ", ".join(f"{name} long" for name in columns)
    )
    return scan_results.withColumn("group_id", xxhash64("head", "length")).drop("head")


def _expand_occurrences(positions: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Join each position to every group whose rank range contains its branch."""
    ranks = scan_results.where("branch IS NOT NULL").selectExpr(
        "branch", "tile", "first AS rank"
    )
    ranked_positions = lookup_join(
        positions.select("branch", "doc_id", "start"), ranks, "branch"
    ).drop("branch")
    groups = scan_results.where("branch IS NULL").drop("branch")
    # A sort-merge join emits rows clustered by group, which compresses best.
    return (
        groups.hint("merge")
        .join(ranked_positions, "tile")
        .where("first <= rank AND rank < end")
    )


def _descend(positions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the next nodes: occurrences of branches with a maximal repeat at or past their end."""
    active_branches = branches.where(
        f"open AND copies > 1 AND before IN ({START}, {DIVERSE})"
    )
    return lookup_join(
        positions, active_branches.select("branch"), "branch", "left_semi"
    ).selectExpr(*DOCUMENT_KEY, "start", "branch AS node", "depth + reach AS depth")
