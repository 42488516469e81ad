"""Cluster near-duplicate documents using bottom-k MinHash sketches of their word shingles.

Similar sets share many sketch values (see `bottom_k.py`), so all candidates come from an inverted
index on those values:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Use short sketches to filter out documents that share too few values with all others combined.
3. Index the full sketches of the rest, keeping only as many of the rarest values as are needed to
   find every possible match (prefix filtering). This keeps boilerplate out of the posting lists.
4. Compare the members of each posting list with its leader, the most typical member. This connects
   a cluster of near duplicates in linear time.
5. Assign documents whose posting lists still span several components to bounded blocks, and compare
   blocks that share such a list. Documents with too many unique shingles can only match smaller
   ones, so they go in blocks that are never compared with each other. Candidate document pairs are
   never materialized; only matches are emitted as edges.

A match must pass the union-sketch estimate and then an exact check on the full sets. Candidates are
not capped, so a false negative requires a sketch that is a highly unrepresentative sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    md5,
    min_by,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from stockturn.llm.bottom_k import SetBlock, SimilarityConfig, iter_shingle_sets
from stockturn.llm.corpus import map_rows, text_bytes
from stockturn.primitives.components import connected_components
from stockturn.primitives.joins import semi_join, lookup_join
from stockturn.sources.scratch import materialize, materialize_with_metrics

# Target number of shingles per block. Each set counts as at least `LEAST_WEIGHT`, which limits a
# tile of two blocks to about 250,000 pairs.
BLOCK_SHINGLES = 500_000
LEAST_WEIGHT = 1_000
# Only the leader is replicated to each follower block, so those can be smaller by this factor.
FOLLOWER_SPLIT = 4


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (lowest id in the cluster) and `kept` per row.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are identified by
    64-bit hashes. Text shorter than the shingle width forms a single shingle. Null or blank text
    has no shingles; such rows match nothing and are kept, as are rows with a null id. Duplicate
    rows get identical results, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    sketches = materialize(
        _build_shingle_sets(texts, similarity.shingle_words, similarity.screen_size)
    )
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("first"))
    is_matchable = "size > 0 AND doc_id IS NOT NULL"
    doc_nodes = materialize(
        lookup_join(sketches, representatives, "digest").selectExpr(
            "doc_id",
            "size",
            f"IF({is_matchable}, first, doc_id) AS node",
            "IF(doc_id = first, hashes, NULL) AS hashes",
        )
    )
    candidate_ids = materialize(
        _build_inverted_index(doc_nodes, similarity.screen_size)
        .groupBy("doc_id", "size")
        .count()
        .where(col("count") >= _min_sketch_overlap(similarity, similarity.screen_size))
        .select("doc_id")
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    shingle_sets = materialize(
        _build_shingle_sets(candidate_texts, similarity.shingle_words).drop("digest")
    )

    component_sql = "coalesce(component, node)"
    return lookup_join(
        doc_nodes, _find_connected_components(shingle_sets, similarity), "node", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        f"{component_sql} AS component_id",
        f"doc_id <=> {component_sql} AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the lowest id in each near-duplicate cluster, preserving the input columns.

    Rows with the same id are kept or dropped together. Kept rows are deduplicated by id and text,
    so a document that was loaded twice appears once. Rows with a null id are always kept.
    """
    duplicate_ids, metrics = materialize_with_metrics(
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), count("doc_id").alias("rows"))
        .where("NOT kept OR rows > 1"),
        reloaded=count_if("kept"),
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    unique_docs = keyed_docs.join(duplicate_ids, "doc_id", "left_anti").select(
        "document.*"
    )
    if not metrics["reloaded"]:
        return unique_docs
    deduplicated_docs = (
        keyed_docs.join(duplicate_ids.where("kept"), "doc_id", "left_semi")
        .groupBy("doc_id", "document.text")
        .agg(min_by("document", md5(to_json("document"))).alias("document"))
    )
    return unique_docs.union(deduplicated_docs.select("document.*"))


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, max_hashes: int | None = None
) -> DataFrame:
    """Return each set's `size`, 128-bit `digest` and lowest `max_hashes` `hashes` (all if None)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = list(
                iter_shingle_sets(batch["text"].to_pylist(), shingle_words)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "hashes": pa.array(
                        [hashes[:max_hashes] for hashes in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, size long, digest binary, hashes array<long>"
    )


def _build_inverted_index(shingle_sets: DataFrame, sketch_size: int) -> DataFrame:
    """Return postings (`value`, `doc_id`, `size`, `holders`) for values that occur at least twice."""
    postings = shingle_sets.selectExpr(
        "doc_id", "size", f"explode(slice(hashes, 1, {sketch_size})) AS value"
    )
    shared_values = (
        postings.groupBy("value").agg(count("*").alias("holders")).where("holders > 1")
    )
    return lookup_join(postings, shared_values, "value")


def _min_sketch_overlap(similarity: SimilarityConfig, sketch_size: int) -> Column:
    """Return the minimum number of sketch values that a set of this `size` shares with a match."""
    full_sketch_overlap = lit(similarity.least_common(sketch_size))
    return least(full_sketch_overlap, col("size") * similarity.percent / 100)


def _find_connected_components(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `component`) for every set connected to one with a lower id."""
    # `room` counts a sketch's values from this one to the most frequent. It is an upper bound on
    # the overlap of two sketches whose rarest shared value is this one.
    doc_window = Window.partitionBy("doc_id")
    sketch_size = lit(similarity.sketch_size)
    postings = materialize(
        _build_inverted_index(shingle_sets, similarity.sketch_size)
        .select(
            "value",
            "doc_id",
            "size",
            greatest("size", lit(LEAST_WEIGHT)).alias("weight"),
            row_number()
            .over(doc_window.orderBy(desc("holders"), "value"))
            .alias("room"),
            (F.sum("holders").over(doc_window) / least("size", sketch_size)).alias(
                "typical"
            ),
        )
        .where(col("room") >= _min_sketch_overlap(similarity, similarity.sketch_size))
    )

    components = connected_components(
        _compare(_build_leader_tiles(postings, similarity), shingle_sets, similarity)
    )
    tiles, metrics = materialize_with_metrics(
        _build_block_tiles(postings, shingle_sets, components, similarity),
        seats=count("*"),
    )
    if not metrics["seats"]:
        return components
    return connected_components(
        components.union(_compare(tiles, shingle_sets, similarity))
    )


def _meets_overlap_bound(
    similarity: SimilarityConfig, max_overlap: Column, total_size: Column
) -> Column:
    """Check whether two sets of combined `total_size` can match given their sketch `max_overlap`."""
    min_overlap = similarity.least_common(similarity.sketch_size)
    return (max_overlap >= min_overlap) | (
        max_overlap >= similarity.least_intersection(total_size)
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    return _meets_overlap_bound(
        similarity, least("room", "other.room"), expr("size + other.size")
    )


def _assign_block(weight: str) -> Column:
    """Hash documents into blocks, deriving the block count from the total in column `weight`."""
    return pmod(xxhash64("doc_id"), ceil(col(weight) / BLOCK_SHINGLES))


def _build_leader_tiles(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair a posting list's most typical member with a block of the others."""
    leaders = postings.groupBy("value").agg(
        expr("max(struct(typical, doc_id, size, room)) AS other"),
        expr(f"{FOLLOWER_SPLIT} * sum(weight) AS listed"),
    )
    followers = (
        lookup_join(postings, leaders, "value")
        .where(expr("doc_id != other.doc_id") & _is_candidate_pair(similarity))
        .groupBy("doc_id", col("other.doc_id").alias("leader"))
        .agg(F.max("listed").alias("listed"))
        .withColumn("tile", xxhash64("leader", _assign_block("listed")))
    )
    tile_members = followers.selectExpr(
        "tile", "stack(2, false, leader, true, doc_id) AS (guest, doc_id)"
    )
    return tile_members.distinct().withColumn("component", col("doc_id"))


def _bound_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return an upper bound on the shingles `shared` with any other set, per `doc_id` and `size`."""
    unique_shingle_counts = (
        shingle_sets.selectExpr("doc_id", "xxhash64(hashes) AS content", "hashes")
        .selectExpr("doc_id", "content", "explode(hashes) AS value")
        .groupBy("value")
        .agg(
            *map(
                expr,
                ["min(doc_id) AS doc_id", "min(content) AS content", "count(*) AS n"],
            )
        )
        .where("n = 1")
        .groupBy("doc_id", "content")
        .count()
    )
    return (
        shingle_sets.selectExpr("doc_id", "xxhash64(hashes) AS content", "size")
        .join(unique_shingle_counts, ["doc_id", "content"], "left")
        .groupBy("doc_id", "size")
        .agg(expr("max(size - coalesce(count, 0)) AS shared"))
    )


def _build_block_tiles(
    postings: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build two-block tiles that cover every pair of sets that could still merge two components."""
    labelled_postings = lookup_join(
        postings, components.toDF("doc_id", "component"), "doc_id", "left"
    ).withColumn("component", coalesce("component", "doc_id"))
    multi_component_values = (
        labelled_postings.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            expr("max(struct(count, component)) AS main"), expr("sum(count) AS members")
        )
        .where("main.count < members")
        .selectExpr("value", "members", "main.component AS largest")
    )
    unresolved_postings = materialize(
        lookup_join(labelled_postings, multi_component_values, "value")
    )
    overlap_bounds = materialize(
        _bound_shared_shingles(semi_join(shingle_sets, unresolved_postings, "doc_id"))
    )
    candidate_postings = (
        unresolved_postings.join(overlap_bounds, ["doc_id", "size"])
        .where(f"100 * shared >= {similarity.percent} * size")
        .withColumn(
            "sociable", col("shared") >= similarity.least_intersection(2 * col("size"))
        )
    )

    # Any blocking scheme is exact. Blocking on each document's longest posting list groups near
    # duplicates and separates their main component from the rest, so few block pairs are compared.
    blocking_keys = ["family", "in_main", "sociable"]
    docs = (
        candidate_postings.groupBy("doc_id", "component")
        .agg(
            expr("max(struct(members, largest)).largest AS family"),
            expr("max(weight) AS weight"),
            expr("bool_or(sociable) AS sociable"),
        )
        .withColumn("in_main", expr("component = family"))
    )
    group_weights = docs.groupBy(*blocking_keys).agg(F.sum("weight").alias("together"))
    blocks = materialize(
        lookup_join(docs, group_weights, blocking_keys).select(
            "doc_id",
            "component",
            xxhash64(*blocking_keys, _assign_block("together")).alias("block"),
        )
    )

    # In any match, the smaller set meets the `room` and `shared` bounds even against a set of its
    # own size, and one of the two sets is outside the posting list's largest component.
    can_match_same_size = col("sociable") & _meets_overlap_bound(
        similarity, col("room"), 2 * col("size")
    )
    min_intersection = similarity.least_intersection(expr("size + other.size"))
    block_stats = materialize(
        candidate_postings.join(blocks.drop("component"), "doc_id")
        .groupBy("value", "block")
        .agg(
            F.max("room").alias("room"),
            F.min("size").alias("size"),
            F.max("shared").alias("shared"),
            bool_or(can_match_same_size).alias("roomy"),
            expr("bool_or(component != largest) AS outside"),
        )
    )
    tile_blocks = (
        block_stats.where("outside")
        .join(block_stats.select("value", struct("*").alias("other")), "value")
        .where(expr("roomy OR other.roomy") & _is_candidate_pair(similarity))
        .where(least("shared", "other.shared") >= min_intersection)
        .selectExpr(
            "least(block, other.block) AS low", "greatest(block, other.block) AS high"
        )
        .distinct()
        .selectExpr(
            "xxhash64(low, high) AS tile",
            "stack(2, false, low, true, high) AS (guest, block)",
        )
    )
    return tile_blocks.join(blocks, "block").drop("block")


def _compare(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the probe and build sides of each `tile` and return edges between their components.

    Rows with `guest` set form the probe side. A task holds one tile's build side in memory at a
    time. Components are not compared again once merged, and a document on both sides is compared
    only with the build rows before it.
    """
    min_overlap = similarity.least_common(similarity.sketch_size)

    def find_tile_edges(tile_rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        sides = groupby(tile_rows, itemgetter(1))
        *_, build_ids, labels, build_sets = zip(*next(sides)[1], strict=True)
        index_by_doc_id = {doc_id: i for i, doc_id in enumerate(build_ids)}
        # Track each component across merges through the label of any one of its build rows.
        index_by_component = {label: i for i, label in enumerate(labels)}
        block, labels = SetBlock(build_sets, similarity, min_overlap), np.array(labels)
        for *_, doc_id, component, hashes in next(sides)[1]:
            probe_label = (
                labels[index_by_component[component]]
                if component in index_by_component
                else component
            )
            candidate_mask = labels != probe_label
            candidate_mask[index_by_doc_id.get(doc_id, len(build_sets)) :] = False
            for i in (
                block.linked(hashes, candidate_mask) if candidate_mask.any() else ()
            ):
                yield probe_label, labels[i]
                merged_mask, index_by_component[component] = labels == labels[i], i
                labels[merged_mask], candidate_mask[merged_mask] = probe_label, False

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            yield from find_tile_edges(tile_rows)

    partitioned_tiles = tiles.join(shingle_sets, "doc_id").repartition("tile")
    sorted_tiles = partitioned_tiles.sortWithinPartitions("tile", "guest", "doc_id")
    tile_members = sorted_tiles.select("tile", "guest", "doc_id", "component", "hashes")
    return map_rows(tile_members, find_edges, "one long, other long")
