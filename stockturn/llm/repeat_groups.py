"""Find the maximal repeats, and their occurrences, that cover the text removed by deduplication.

The suffix arrays in `repeats.py` index only pieces of each text, so a long repeat is found in
*parts*. Each part already includes all its occurrences, and its *pattern* is a hash of their
document keys and relative offsets. Overlapping or adjacent parts with the same pattern are merged
into a *span*. A span can still end early where a substring of the repeat also occurs elsewhere, so
spans are then extended while the surrounding bytes match across all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from stockturn.llm.corpus import map_rows
from stockturn.llm.repeats import (
    MAX_PIECES_PER_BUCKET,
    DOCUMENT_KEY,
    MIN_LENGTH,
    Buckets,
    build_buckets,
    select_keyed_texts,
    scan_buckets,
)
from stockturn.llm.suffix_array import SuffixArray, common_prefix
from stockturn.llm.words import CHUNK_BYTES
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize, materialize_with_metrics

# Initial number of bytes compared on each side of a span, and its growth factor per iteration.
INITIAL_CONTEXT_BYTES = 32
CONTEXT_GROWTH_FACTOR = 16

PART_KEY = ["bucket", "part"]
PATTERN_KEY = ["pattern", "n_occurrences"]


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces_per_bucket: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Return one row per repeat occurrence, with its `group_id` and the group's `n_occurrences`.

    An occurrence covers `length` bytes at byte offset `start` in document `doc_id`. A group is a
    string that cannot be extended in either direction without losing an occurrence. Groups can
    nest: a substring of a passage that also occurs elsewhere forms a group inside the passage's.

    For every repeated string of `min_length` bytes, the longest enclosing string with the same
    occurrence count is a group, so the groups cover exactly what `remove_repeats` removes. A longer
    string that is rarer than each of its parts may be omitted; `repeat_tree.find_all_repeat_groups`
    includes those too. Edge-case rows are handled as in `remove_repeats`.
    """
    spans, layouts = _find_parts(
        build_buckets(docs, min_length, max_pieces_per_bucket), min_length
    )
    texts = select_keyed_texts(docs)
    context_bytes = INITIAL_CONTEXT_BYTES
    while True:
        spans, metrics = materialize_with_metrics(
            _merge_adjacent_spans(spans), growing=count_if("growing")
        )
        if not metrics["growing"]:
            return _expand_occurrences(spans, layouts).selectExpr(
                "group_id", "n_occurrences", "doc_id", "start", "end - start AS length"
            )
        extended = _extend_spans(spans.where("growing"), layouts, texts, context_bytes)
        spans = extended.unionByName(spans.where("NOT growing").drop("group_id"))
        context_bytes *= CONTEXT_GROWTH_FACTOR


def _find_parts(buckets: Buckets, min_length: int) -> tuple[DataFrame, DataFrame]:
    """Return one span per part, and each pattern's layout: the `shift` from span to occurrence."""

    def iter_occurrences(
        suffix_array: SuffixArray,
    ) -> Iterator[tuple[int, int, int, int]]:
        for part_id, repeat in enumerate(suffix_array.maximal_repeats()):
            for piece_idx, offset in suffix_array.occurrences(repeat):
                yield piece_idx, offset, repeat.length, part_id

    parts = materialize(scan_buckets(buckets, min_length, iter_occurrences, "part"))
    origins = parts.groupBy(*PART_KEY).agg(F.min("start").alias("origin"))
    position_hash = xxhash64(*DOCUMENT_KEY, col("start") - col("origin")).cast(
        "decimal(28)"
    )
    patterns = materialize(
        lookup_join(parts, origins, PART_KEY)
        .groupBy(*PART_KEY, "origin", "length")
        .agg(F.sum(position_hash).alias("pattern"), count("*").alias("n_occurrences"))
    )
    representatives = patterns.groupBy(*PATTERN_KEY).agg(
        F.min(struct(*PART_KEY, "origin")).alias("example")
    )
    layouts = lookup_join(
        parts, representatives.select(*PATTERN_KEY, "example.*"), PART_KEY
    )
    spans = patterns.selectExpr(
        *PATTERN_KEY, "origin AS start", "origin + length AS end"
    )
    return (
        spans.withColumn("growing", lit(True)),
        materialize(
            layouts.selectExpr(*PATTERN_KEY, *DOCUMENT_KEY, "start - origin AS shift")
        ),
    )


def _expand_occurrences(spans: DataFrame, layouts: DataFrame) -> DataFrame:
    return lookup_join(layouts, spans, PATTERN_KEY).selectExpr(
        "group_id",
        "n_occurrences",
        *DOCUMENT_KEY,
        "start + shift AS start",
        "end + shift AS end",
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans with the same pattern.

    A pattern's spans all lie in one text, which bounds the size of each window partition.
    """
    window = Window.partitionBy(*PATTERN_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        coalesce(col("start") > prev_max_end, lit(True)), col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*PATTERN_KEY, "start")
        .agg(F.max("end").alias("end"), bool_and("growing").alias("growing"))
        .withColumn("group_id", xxhash64("pattern", "start"))
    )


def _extend_spans(
    spans: DataFrame, layouts: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend each span by the bytes common to all its occurrences, up to `context_bytes` per side.

    The common prefix of a set of strings equals that of its lexicographic min and max, so partial
    aggregation reduces a group of any size to two strings per side before the shuffle.
    """

    def read_context(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes, bytes]]:
        for text, *span_arrays in rows:
            for group_id, start, end in np.transpose(span_arrays).tolist():
                yield group_id, text[max(start - context_bytes, 0) : start][::-1], text[
                    end : end + context_bytes
                ]

    @arrow_udf("long")
    def common_prefix_length(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, min_values.to_pylist(), max_values.to_pylist()),
            pa.int64(),
        )

    spans_by_doc = materialize(
        _expand_occurrences(spans, layouts)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("group_id", "start", "end")).alias("wanted"))
    )
    texts_with_spans = lookup_join(
        texts, spans_by_doc, DOCUMENT_KEY, nulls_match=True
    ).select("text", "wanted.group_id", "wanted.start", "wanted.end")
    schema = "group_id long, before binary, after binary"
    extensions = (
        map_rows(
            texts_with_spans,
            read_context,
            schema,
            batch_size=max(CHUNK_BYTES // context_bytes, 1),
        )
        .groupBy("group_id")
        .agg(
            *(
                common_prefix_length(F.min(side), F.max(side)).alias(side)
                for side in ("before", "after")
            )
        )
    )
    return spans.join(extensions, "group_id").selectExpr(
        *PATTERN_KEY,
        "start - before AS start",
        "end + after AS end",
        f"greatest(before, after) = {context_bytes} AS growing",
    )
