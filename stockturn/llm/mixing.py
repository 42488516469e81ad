"""Mix sources to target weights by apportioning fixed-size blocks of words.

The mix has the same size as the corpus and is measured in blocks of equal word count. The
Sainte-Laguë method allocates blocks to sources, then each source's blocks to its shards, so every
shard has an integer quota that it can fill independently. Allocations are capped by the available
words, and the block size shrinks until even the smallest target spans many blocks. A source whose
target equals its repeat cap skips apportionment and is taken in full.

Each shard's documents are concatenated in a seeded order and treated as a ring. The quota is filled
by a contiguous run of blocks from a seeded start block. A run longer than the ring wraps around, so
no word repeats until all have been sampled, and at most two documents per shard are partly sampled.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stockturn.llm.corpus import text_bytes
from stockturn.llm.words import Words, chunk_texts
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import small_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# Per-source totals are collected to the driver and broadcast, so the source count is capped.
MAX_SOURCES = 100_000
# To keep parallelism high, each source gets up to this many shards of this many documents
# before its shards grow towards `shard_docs`.
SPREAD = 256
# The block size shrinks, down to one word, until every source gets this many blocks per shard.
LEAST_BLOCKS = 64


def apportion(
    seats: int, votes: Sequence[Fraction | int], limits: Sequence[int] | None = None
) -> list[int]:
    """Allocate `seats` in proportion to `votes` using the Sainte-Laguë method.

    Each seat goes to the highest quotient votes / (2 * allocated + 1), with ties going to the lower
    index. Parties that have no votes or have reached their limit are skipped. Guaranteed seats are
    allocated up front, so the running time does not grow with `seats`.
    """
    limits = limits or [seats] * len(votes)
    base_ratio = Fraction(max(seats - len(votes), 0)) / (sum(votes) or 1)
    allocated = [
        min(math.floor(vote * base_ratio), limit)
        for vote, limit in zip(votes, limits, strict=True)
    ]

    def get_priority(i: int) -> tuple[Fraction, int]:
        return (
            -Fraction(votes[i]) * (allocated[i] < limits[i]) / (2 * allocated[i] + 1),
            i,
        )

    heap = sorted(map(get_priority, range(len(votes))))
    remaining = seats - sum(allocated)
    while remaining and heap and heap[0][0]:
        i, remaining = heap[0][1], remaining - 1
        allocated[i] += 1
        heapq.heapreplace(heap, get_priority(i))
    return allocated


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_repeats: int
) -> list[Fraction]:
    """Split the total size by weight, redistributing any excess over `max_repeats` times a size."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_size = Fraction(sum(sizes))
    remaining_weight = sum(weights)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = remaining_size * weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_repeats * sizes[source]))
        remaining_size = remaining_size - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_repeats: int = 3,
    block_words: int = 32,
    shard_docs: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Compute the word spans to sample from each row.

    `weights` maps sources to weights; missing sources default to 0. It may also be a function that
    builds this mapping from the list of all sources, sorted by code point with null last.

    Returns `doc_id`, `source`, `size` (word count of `text`), `source_size`, `target` (per source),
    `shard`, `quota` (blocks per shard), `block` (words per block, at most `block_words`), `spans`
    (each a `first` word and a `length`) and `taken` (total span length). No word is sampled more
    than `max_repeats` times. Each source is within about one block of its target, and the whole
    mix is within about half a block of its target size.

    Null text has zero words, and null is treated as its own source. Rows with null or duplicate ids
    are included. The plan does not depend on partitioning or on other columns.
    """
    doc_sizes = materialize(_with_sizes(docs).drop("document"))
    sources = _apportion_sources(
        doc_sizes, weights, max_repeats, block_words, shard_docs
    )
    shuffle_key = xxhash64(lit(seed), "doc_id", "size")
    sharded_docs = lookup_join(
        doc_sizes, broadcast(sources), "source", nulls_match=True
    ).withColumn("shard", pmod(xxhash64(shuffle_key), col("shards")))

    def apportion_shards(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        shard_sizes, (num_blocks, block_size) = (
            shards["ring"].to_pylist(),
            shards["seats"][0].as_py().values(),
        )
        if num_blocks is None:
            quotas = [-(-max_repeats * size // block_size) for size in shard_sizes]
        else:
            quotas = apportion(
                num_blocks,
                shard_sizes,
                [max_repeats * size // block_size for size in shard_sizes],
            )
        return shards.drop_columns("seats").append_column(
            "quota", pa.array(quotas, pa.int64())
        )

    quotas = (
        sharded_docs.groupBy(
            "source_no", struct("blocks", "block").alias("seats"), "shard"
        )
        .agg(F.sum("size").alias("ring"))
        .groupBy("source_no")
        .applyInArrow(
            apportion_shards, "source_no long, shard long, ring long, quota long"
        )
    )
    shard_window = Window.partitionBy("source_no", "shard").orderBy(
        shuffle_key, "doc_id", "size"
    )
    word_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    first_block_sql = f"pmod(xxhash64({seed}, source, shard), ring DIV block + 1)"
    spans_sql = f"""filter(
        transform(
            transform(sequence(0, {max_repeats}), lap -> run_start - before - lap * ring),
            at -> struct(greatest(at, 0) first, least(at + run, size) - greatest(at, 0) length)
        ),
        span -> span.length > 0
    )"""
    return (
        sharded_docs.withColumn("before", word_offset)
        .join(quotas, ["source_no", "shard"])
        .withColumn("run_start", expr(f"{first_block_sql} * block"))
        .withColumn("run", expr(f"least(quota * block, ring * {max_repeats})"))
        .withColumn("spans", expr(spans_sql))
        .select(
            *doc_sizes.columns,
            "source_size",
            "target",
            "shard",
            "quota",
            "block",
            "spans",
        )
        .withColumn(
            "taken", expr("aggregate(spans, 0L, (sum, span) -> sum + span.length)")
        )
    )


def mix_documents(
    docs: DataFrame, weights: Weights, seed: int = 0, **options: int
) -> DataFrame:
    """Return each document, with all its columns, once per time `plan_mix` samples its middle word.

    Texts are never split, which shifts a shard's total by at most half of each of two documents.
    Documents with no words are dropped. Rows are shuffled in a seeded order to avoid clustering
    documents from the same source or copies of the same document.
    """
    join_keys = ["doc_id", "source", "size"]
    midpoint_count_sql = "size(filter(spans, span -> size DIV 2 - span.first BETWEEN 0 AND span.length - 1))"
    # Rows with the same join key split their copies evenly.
    copy_counts = (
        plan_mix(docs, weights, seed=seed, **options)
        .groupBy(*join_keys)
        .agg(expr(f"int(round(avg({midpoint_count_sql}))) AS copies"))
        .where("copies > 0")
    )
    sampled_docs = lookup_join(
        _with_sizes(docs), materialize(copy_counts), join_keys, nulls_match=True
    )
    replicated_docs = sampled_docs.withColumn(
        "copy", expr("explode(sequence(1, copies))")
    ).select(xxhash64(lit(seed), *join_keys, "copy").alias("draw"), "document")
    return (
        replicated_docs.repartition("draw")
        .sortWithinPartitions("draw")
        .select("document.*")
    )


def _with_sizes(docs: DataFrame) -> DataFrame:
    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [Words(chunk).counts for chunk in chunk_texts(texts.to_pylist())]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    return docs.select(
        "doc_id",
        col("source").cast("string"),
        count_words(text_bytes()).alias("size"),
        struct("*").alias("document"),
    )


def _apportion_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    max_repeats: int,
    block_words: int,
    shard_docs: int,
) -> DataFrame:
    """Return each source's index, size, target, shard count and blocks (null if taken in full)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*"))
    source_stats = (
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    names, sizes, row_counts = (column.to_pylist() for column in source_stats.columns)
    weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = compute_capped_targets(
        sizes, [weights.get(name, 0) for name in names], max_repeats
    )
    shard_counts = [
        max(math.ceil(count / shard_docs), min(count // SPREAD, SPREAD))
        for count in row_counts
    ]
    shares = [
        target * (target < max_repeats * size) for target, size in zip(targets, sizes)
    ]
    block_size_limits = (
        target // (LEAST_BLOCKS * count)
        for target, count in zip(targets, shard_counts)
        if target
    )
    block_size = max(min([block_words, *block_size_limits]), 1)
    # Allow for a remainder smaller than one block in every shard but one.
    capacities = [
        max_repeats * size - (count - 1) * (block_size - 1)
        for size, count in zip(sizes, shard_counts)
    ]
    quotas = apportion(
        round(sum(shares) / block_size),
        shares,
        [max(words // block_size, 0) for words in capacities],
    )
    block_counts = [
        quota if share == target else None
        for quota, share, target in zip(quotas, shares, targets)
    ]
    schema = {"source_no": "bigint", "source": "string", "source_size": "bigint"}
    schema |= {"target": "double", "blocks": "bigint", "shards": "bigint"}
    rows = zip(
        range(len(names)),
        names,
        sizes,
        map(float, targets),
        block_counts,
        shard_counts,
        strict=True,
    )
    return small_table(doc_sizes.sparkSession, schema, rows).withColumn(
        "block", lit(block_size)
    )
