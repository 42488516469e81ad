"""Find and remove all long duplicate substrings in a corpus.

A single suffix array would be many times the size of the corpus, so it is built in buckets:

1. Each window of `min_length` bytes selects an *anchor*, a shorter substring chosen by content
   alone (a minimiser). Consecutive windows with the same anchor form a *piece*. Identical windows
   select identical anchors, so grouping pieces by anchor puts all occurrences of a repeated window
   in the same *bucket*.
2. Anchors are counted by hash, and pieces whose anchor occurs only once are filtered out.
3. Pieces are deduplicated and counted by anchor hash and content hash, and the text of each
   distinct piece is fetched. Oversized buckets are split using longer anchors, losing no matches.
4. Each bucket's suffix array is scanned for maximal repeats (`suffix_array.py`), which are then
   mapped back to every location of their pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from stockturn.llm.corpus import map_rows, text_bytes
from stockturn.llm.suffix_array import Piece, SuffixArray, merge_ranges
from stockturn.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    offsets,
)
from stockturn.primitives.joins import lookup_join, stack
from stockturn.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

MIN_LENGTH = 200
MAX_PIECES_PER_BUCKET = 10_000
# Select anchors for this many windows at a time so that the arrays fit in the CPU cache.
WINDOWS_PER_CHUNK = 1 << 15

# Documents are keyed by id and text hash, so ids do not have to be unique.
DOCUMENT_KEY = ["doc_id", "version"]
PIECE_KEY = ["bucket", "variant"]


class Buckets(NamedTuple):
    """Distinct `pieces` (`text`, `lead`, `copies`) and locations in `places` (document, `start`)."""

    pieces: DataFrame
    places: DataFrame


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    max_bucket_size: int = MAX_PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove from each `text` all bytes covered by a duplicate substring of `min_length` bytes.

    Returns each row as the struct `document`, with `kept` (the remaining UTF-8 bytes) and `removed`
    (the maximal spans, each with `start` and `length` in bytes). All occurrences are removed, even
    if they overlap or are in the same text, but matches never cross text boundaries. Null text is
    treated as empty. Duplicate rows count as repeats, and ids may be null. `whole_characters`
    expands each span to character boundaries. `max_bucket_size` only limits memory per task.
    """

    @arrow_udf("kept binary, removed array<struct<start: long, length: long>>")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, *ranges in zip(
            *(column.to_pylist() for column in (texts, starts, ends))
        ):
            spans = merge_ranges(list(zip(*ranges))) if ranges[0] else []
            if whole_characters:
                spans = merge_ranges(
                    [_align_to_char_boundaries(text, *span) for span in spans]
                )
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept.append(
                b"".join(text[start:end] for start, end in zip(edges[::2], edges[1::2]))
            )
            removed.append([(start, end - start) for start, end in spans])
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
        columns = [pa.array(kept, pa.binary()), pa.array(removed, spans_type)]
        return pa.StructArray.from_arrays(columns, ["kept", "removed"])

    def find_repeated_ranges() -> DataFrame:
        buckets = build_buckets(docs, min_length, max_bucket_size)
        # Ranges that start within one window length overlap. Merging them first keeps the
        # collected list small even if a document repeats one byte a million times.
        return (
            scan_buckets(buckets, min_length, SuffixArray.covered)
            .groupBy(*DOCUMENT_KEY, expr(f"start DIV {min_length}"))
            .agg(
                expr("struct(min(start) AS start, max(start + length) AS end) AS range")
            )
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list("range").alias("ranges"))
        )

    ranges_df = materialize_with_cleanup(docs.sparkSession, find_repeated_ranges)
    keyed_docs = docs.select(*_document_key(), struct("*").alias("document"))
    result_col = remove_spans(text_bytes("document.text"), "ranges.start", "ranges.end")
    return (
        lookup_join(keyed_docs, ranges_df, DOCUMENT_KEY, "left", nulls_match=True)
        .select("document", result_col.alias("cut"))
        .select("document", "cut.*")
    )


def deduplicate_substrings(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Apply `remove_repeats` to `text` and update `n_chars`, preserving the input columns.

    Partially matched characters are removed entirely. No rows are dropped, even if their text
    becomes empty, and rows without repeats are unchanged.
    """
    document = col("document")
    remaining_text = col("kept").cast("string")
    updated = document.withField("text", remaining_text)
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated = updated.withField(
            "n_chars", length(remaining_text).cast(n_chars_type)
        )
    return (
        remove_repeats(docs, min_length, whole_characters=True)
        .select(
            when(F.size("removed") > 0, updated).otherwise(document).alias("document")
        )
        .select("document.*")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text` as bytes."""
    return docs.select(*_document_key(), text_bytes().alias("text"))


def build_buckets(docs: DataFrame, min_length: int, max_bucket_size: int) -> Buckets:
    """Group pieces with non-unique anchors into buckets of at most `max_bucket_size` pieces."""
    if min_length < 1 or max_bucket_size < 1:
        raise ValueError("min_length and bucket_pieces must be positive")
    anchor_length = max(2 * min_length // 5, 1)
    texts = select_keyed_texts(docs)
    locations = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_shared_anchor_locations(texts, min_length, anchor_length),
    )
    buckets, finalized = (
        Buckets(materialize(_fetch_pieces(texts, locations)), locations),
        [],
    )
    while True:
        bucket_sizes = buckets.pieces.groupBy("bucket").count()
        oversized_keys, metrics = materialize_with_metrics(
            bucket_sizes.where(col("count") > max_bucket_size).select("bucket"),
            buckets=count("*"),
        )
        if not metrics["buckets"] or anchor_length == min_length:
            return Buckets(*map(stack, zip(*finalized, buckets)))
        finalized.append(
            [df.join(oversized_keys, "bucket", "left_anti") for df in buckets]
        )
        increments = []
        while anchor_length < min_length and len(increments) < 2:
            increments.append((min_length - anchor_length + 1) // 2)
            anchor_length += increments[-1]
        oversized = Buckets(
            *(df.join(oversized_keys, "bucket", "left_semi") for df in buckets)
        )
        buckets = _split_buckets(oversized, min_length, anchor_length, increments)


def scan_buckets(
    buckets: Buckets,
    min_length: int,
    find_ranges: Callable[[SuffixArray], Iterable[tuple]],
    *extra_cols: str,
) -> DataFrame:
    """Run `find_ranges` on each bucket's suffix array and map the results to document offsets.

    `find_ranges` yields a piece index, an offset, a `length` and an integer for each of `extra_cols`.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, group in groupby(rows, itemgetter(0)):
            piece_rows = sorted(set(group))
            suffix_array = SuffixArray(
                [Piece(*row[2:]) for row in piece_rows], min_length
            )
            for piece_index, *values in find_ranges(suffix_array):
                yield bucket, piece_rows[piece_index][1], *values

    schema = ", ".join(
        f"{name} long" for name in (*PIECE_KEY, "offset", "length", *extra_cols)
    )
    partitioned = buckets.pieces.repartition("bucket").sortWithinPartitions("bucket")
    return lookup_join(
        buckets.places, map_rows(partitioned, scan_partition, schema), PIECE_KEY
    ).selectExpr(
        *DOCUMENT_KEY, "bucket", "start + offset AS start", "length", *extra_cols
    )


def split_into_pieces(
    texts: list[bytes], min_length: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Split texts into pieces, returning the text index `row`, `start` and `size` of each.

    `bucket` is the anchor hash, `lead` is the anchor offset, and `variant` is the piece hash.
    """
    data = b"".join([*texts, bytes(8)])
    bounds = offsets([len(text) for text in texts])
    n_windows = bounds[-1] - min_length + 1
    n_candidates = min_length - anchor_length + 1
    ngrams = sliding_uint64_view(data)
    positions = np.arange(WINDOWS_PER_CHUNK + n_candidates, dtype=np.uint64)
    position_mask = np.uint64(2**32 - 1)

    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    last_anchor = -1
    for low in range(0, n_windows, WINDOWS_PER_CHUNK):
        high = min(low + WINDOWS_PER_CHUNK, n_windows) + n_candidates - 1
        # Each key is a hash of a candidate anchor's first bytes, with its position as a tiebreaker.
        keys = (
            ngrams[low:high] & LOW_BYTE_MASKS[min(anchor_length, 8)]
        ) * GOLDEN_RATIO_64
        keys = keys & ~position_mask | positions[: high - low]
        width = 1
        while width < n_candidates:
            shift = min(width, n_candidates - width)
            keys = np.minimum(keys[:-shift], keys[shift:])
            width = width + shift
        run_starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        anchor_starts = (keys[run_starts] & position_mask).astype(np.int64) + low
        change_points.append(run_starts[anchor_starts != last_anchor] + low)
        anchors.append(anchor_starts[anchor_starts != last_anchor])
        last_anchor = anchor_starts[-1]

    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    edges = np.sort(
        np.concatenate([change_points, bounds, np.maximum(bounds - min_length + 1, 0)])
    )
    starts = edges[:-1][np.diff(edges) > 0]
    ends = edges[1:][np.diff(edges) > 0]
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts + min_length <= bounds[row_indices + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    row_indices = row_indices[in_bounds]
    anchor_starts = anchors[np.searchsorted(change_points, starts, "right") - 1]
    ends += min_length - 1
    return {
        "row": row_indices,
        "bucket": _hash_slices(data, anchor_starts, anchor_starts + anchor_length),
        "variant": _hash_slices(data, starts, ends),
        "start": (starts - bounds[row_indices]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
        "lead": (anchor_starts - starts).astype(np.int32),
    }


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (
        data[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(np.int64)


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Expand a byte range to UTF-8 character boundaries."""
    while start and 0x80 <= text[start] < 0xC0:
        start -= 1
    while end < len(text) and 0x80 <= text[end] < 0xC0:
        end += 1
    return start, end


def _document_key() -> list:
    return [col("doc_id").cast("long"), xxhash64(text_bytes()).alias("version")]


def _find_shared_anchor_locations(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    def locate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = split_into_pieces(
                batch["text"].to_pylist(), min_length, anchor_length
            )
            row_indices = pieces.pop("row")
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | pieces
            )

    schema = "doc_id long, version long, bucket long, variant long, start int, size int, lead int"
    locations = materialize(texts.mapInArrow(locate_pieces, schema))
    shared_anchors = (
        locations.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return lookup_join(locations, shared_anchors, "bucket", "left_semi")


def _fetch_pieces(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the text of each distinct piece from its first occurrence."""

    def extract_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, *piece_columns in rows:
            for bucket, variant, start, size, lead, copies in np.transpose(
                piece_columns
            ).tolist():
                yield bucket, variant, text[start : start + size], lead, copies

    fields = [*PIECE_KEY, "start", "size", "lead", "copies"]
    first_location = F.min(struct(*DOCUMENT_KEY, "start", "size", "lead"))
    pieces_by_doc = materialize(
        locations.groupBy(*PIECE_KEY)
        .agg(first_location.alias("first"), count("*").alias("copies"))
        .select(*PIECE_KEY, "first.*", "copies")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct(*fields)).alias("wanted"))
    )
    texts_with_pieces = lookup_join(
        texts, pieces_by_doc, DOCUMENT_KEY, nulls_match=True
    ).select("text", *(f"wanted.{name}" for name in fields))
    schema = "bucket long, variant long, text binary, lead int, copies long"
    return map_rows(texts_with_pieces, extract_pieces, schema)


def _split_buckets(
    buckets: Buckets, min_length: int, anchor_length: int, increments: list[int]
) -> Buckets:
    """Split buckets by extending their anchors by each of `increments`, to `anchor_length` bytes.

    An anchor extends left in windows that have room for it, and right in the others. Each set of
    windows becomes a new piece, and identical windows still end up in the same bucket.
    """
    parts = buckets.pieces.withColumns({"sides": lit(""), "shift": lit(0)})
    for increment in increments:
        skip = f"greatest(lead - {increment} + 1, 0)"
        left_size = f"lead - {increment} + {min_length}"
        split_expr = f"""stack(2,
            sides || 'L', shift, lead - {increment}, substring(text, 1, {left_size}),
            sides || 'R', shift + {skip}, lead - {skip}, substring(text, {skip} + 1)
        ) AS (sides, shift, lead, text)"""
        parts = parts.selectExpr(*PIECE_KEY, "copies", split_expr).where(
            f"length(text) >= {min_length}"
        )
    new_key_expr = f"""struct(
        xxhash64(bucket, sides, substring(text, lead + 1, {anchor_length})) AS bucket,
        xxhash64(text) AS variant
    )"""
    parts = materialize(parts.withColumn("new", expr(new_key_expr)))
    pieces = parts.groupBy("new.bucket", "new.variant", "text", "lead")
    locations = lookup_join(
        buckets.places, parts.select(*PIECE_KEY, "new", "shift"), PIECE_KEY
    )
    return Buckets(
        materialize(pieces.agg(F.sum("copies").alias("copies"))),
        materialize(
            locations.selectExpr("new.*", *DOCUMENT_KEY, "start + shift AS start")
        ),
    )
