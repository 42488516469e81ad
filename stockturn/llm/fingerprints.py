"""Document fingerprints for recovering the set difference between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher 2011) of the
digests of a text's distinct paragraphs (non-empty lines). Each digest is inserted into one cell in
each of three subtables. A cell holds a count, the XOR of its digests and the XOR of their
checksums. Subtracting one table from another cancels any number of shared paragraphs. The rest are
decoded by peeling: a pure cell holds a single digest, and removing that digest from its other
cells can make them pure in turn.

Everything is a native Spark column expression, with no Python UDFs or shuffles. Tables are stored
sparsely as sorted arrays of non-empty cells, so unused width takes no space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

NUM_SUBTABLES = 3
# Cells per subtable. This width almost always decodes up to 50 differing paragraphs.
DEFAULT_WIDTH = 32
WIDTH_GROWTH_FACTOR = 16
MAX_WIDTH = 2**48

# Paragraph similarity is too coarse when two texts have fewer distinct paragraphs than this in
# total. They are split into clauses instead: after punctuation and after words ending in a, e or o.
# Boundaries are content-defined, so an edit does not shift boundaries elsewhere.
FEW_PARAGRAPHS = 8
CLAUSE_END = "\n|(?<=[.,;:!?。，、])|(?<=[aeo] )"


def fingerprint(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Build a text's IBLT, with at most `NUM_SUBTABLES * width` cells.

    Paragraph order and duplicates are ignored. Null text produces an empty table.
    """
    return _sum_cells(_build_cell_entries(paragraph_digests(text), 1, lit(width)))


def paragraph_digests(text: Column, pattern: str = "\n") -> Column:
    """Split text on `pattern` and return the distinct `xxhash64` digests of non-empty segments."""
    segments = array_remove(split(coalesce(text, lit("")), pattern), "")
    return array_distinct(transform(segments, lambda segment: xxhash64(segment)))


def format_fingerprint(cells: Column) -> Column:
    """Serialize a fingerprint to a string for storage outside Spark."""
    cell_strings = transform(
        cells, lambda c: concat_ws(":", c.cell, c["count"], c.digest, c.checksum)
    )
    return concat(lit("["), array_join(cell_strings, " "), lit("]"))


def parse_fingerprint(serialized: Column) -> Column:
    """Parse a string produced by `format_fingerprint`."""
    cells = array_remove(split(btrim(serialized, lit("[]")), " "), "")
    fields = transform(cells, lambda cell: split(cell, ":").cast("array<long>"))
    return transform(
        fields, lambda field: _make_cell(field[0], field[1], field[2], field[3])
    )


def difference(old: Column, new: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Decode the difference between two fingerprints of the given `width`, without their texts.

    Returns a struct of `removed` and `added` (sorted digests unique to the old and new version),
    `width` and `decoded`. If too many digests differ, `decoded` is false and the lists are partial.
    """
    negated = transform(
        new, lambda c: _make_cell(c.cell, -c["count"], c.digest, c.checksum)
    )
    return _peel(concat(old, negated), lit(width).cast("long"))


def compare_versions(
    df: DataFrame, text_col: str, *other_cols: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare `text_col` with each of `other_cols` in the same row.

    Returns the input row as the struct `document`, its text's `fingerprint`, and a `versions` array
    with one struct per other text: its `fingerprint`, the `difference` and the `likeness` (Jaccard
    similarity of the paragraph sets). If decoding fails, it is retried on tables rebuilt
    `WIDTH_GROWTH_FACTOR` times wider each time, up to `MAX_WIDTH`. Pairs with fewer than
    `FEW_PARAGRAPHS` distinct paragraphs use clause-level tables for `likeness` instead.

    Null text is treated as empty, and two texts without paragraphs have similarity 1. Rows are
    processed independently, regardless of the names or values of their other columns. Empty input
    produces empty output.
    """
    retry_widths = [
        width * WIDTH_GROWTH_FACTOR**step
        for step in range(1, 64)
        if width * WIDTH_GROWTH_FACTOR**step <= MAX_WIDTH
    ]

    def decode_with_retries(
        initial_diff: Column, other_text: Column, pattern: str
    ) -> Column:
        def retry(attempt: Column, width: Column) -> Column:
            old = _build_cell_entries(
                paragraph_digests(col("document")[text_col], pattern), 1, width
            )
            new = _build_cell_entries(paragraph_digests(other_text, pattern), -1, width)
            return when(attempt.decoded, attempt).otherwise(
                _peel(concat(old, new), width)
            )

        return aggregate(lit(retry_widths).cast("array<long>"), initial_diff, retry)

    def diff_version(other_text: Column) -> Column:
        def build_result(cells: Column) -> Column:
            diff = decode_with_retries(
                difference(col("fingerprint"), cells, width), other_text, "\n"
            )
            return struct(cells.alias("fingerprint"), diff.alias("difference"))

        return _let(fingerprint(other_text, width), build_result)

    def add_similarity(version: Column, other_text: Column) -> Column:
        diff = version.difference
        old_cells = col("fingerprint")
        num_clauses = size(paragraph_digests(col("document")[text_col], CLAUSE_END))
        clause_diff = decode_with_retries(
            diff.withField("decoded", lit(False)), other_text, CLAUSE_END
        )
        use_clauses = _digest_count(old_cells) + size(diff.added) < FEW_PARAGRAPHS
        similarity = when(
            use_clauses, _let(clause_diff, lambda d: _shared_fraction(num_clauses, d))
        )
        return version.withField(
            "likeness", similarity.otherwise(likeness(old_cells, diff))
        )

    fingerprinted_df = df.select(
        struct("*").alias("document"),
        fingerprint(col(text_col), width).alias("fingerprint"),
    )
    other_texts = array(*(col("document")[name] for name in other_cols))
    compared_df = fingerprinted_df.withColumn(
        "versions", transform(other_texts, diff_version)
    )
    return compared_df.withColumn(
        "versions", zip_with("versions", other_texts, add_similarity)
    )


def likeness(old: Column, diff: Column) -> Column:
    """Compute Jaccard similarity from the old fingerprint and a decoded difference."""
    return _shared_fraction(_digest_count(old), diff)


def _digest_count(cells: Column) -> Column:
    return (
        aggregate(cells, lit(0.0), lambda acc, cell: acc + cell["count"])
        / NUM_SUBTABLES
    )


def _shared_fraction(old_count: Column, diff: Column) -> Column:
    jaccard = try_divide(old_count - size(diff.removed), old_count + size(diff.added))
    return when(diff.decoded, coalesce(jaccard, lit(1.0)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` references it."""
    return transform(array(value), body)[0]


def _make_cell(cell: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        cell.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build the per-subtable entries that insert (`sign=1`) or delete (`sign=-1`) the digests."""

    def build_entries(digest: Column) -> Column:
        cells = (
            pmod(xxhash64(digest, lit(n)), width) * NUM_SUBTABLES + n
            for n in range(NUM_SUBTABLES)
        )
        count = lit(sign).cast("long")
        return array(
            *(_make_cell(cell, count, digest, xxhash64(digest)) for cell in cells)
        )

    return flatten(transform(digests, build_entries))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells that cancel to zero."""

    def merge(acc: Column, entry: Column) -> Column:
        return _make_cell(
            acc.cell,
            acc["count"] + entry["count"],
            acc.digest.bitwiseXOR(entry.digest),
            acc.checksum.bitwiseXOR(entry.checksum),
        )

    def sum_by_cell(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry.cell.eqNullSafe(get(sorted_entries, index - 1).cell), index
            )

        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(run_starts, run_index + 1), size(sorted_entries))
                rest = F.slice(sorted_entries, start + 2, end - start - 1)
                return aggregate(rest, sorted_entries[start], merge)

            return transform(run_starts, sum_run)

        return _let(
            F.filter(
                transform(sorted_entries, mark_run_start), lambda i: i.isNotNull()
            ),
            sum_runs,
        )

    sums = _let(sort_array(entries), sum_by_cell)
    return F.filter(
        sums, lambda c: (c["count"] != 0) | (c.digest != 0) | (c.checksum != 0)
    )


def _peel(entries: Column, width: Column) -> Column:
    """Aggregate entries into an IBLT and decode it by peeling pure cells until none remain."""

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: Column
    ) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added, "stuck": stuck}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def peel_once(state: Column, _: Column) -> Column:
        def find_pure_digests(sign: int) -> Column:
            def is_pure(cell: Column) -> Column:
                return (cell["count"] == sign) & (
                    cell.checksum == xxhash64(cell.digest)
                )

            return array_distinct(F.filter(state.cells, is_pure).digest)

        def remove_digests(digests: Column) -> Column:
            inverse_entries = _build_cell_entries(
                digests[0], -1, width
            ), _build_cell_entries(digests[1], 1, width)
            next_entries = concat(state.cells, *inverse_entries)
            removed = concat(state.removed, digests[0])
            added = concat(state.added, digests[1])
            return make_state(
                _sum_cells(next_entries), removed, added, size(flatten(digests)) == 0
            )

        is_done = state.stuck | (size(state.cells) == 0)
        return when(is_done, state).otherwise(
            _let(array(find_pure_digests(1), find_pure_digests(-1)), remove_digests)
        )

    def build_result(final_state: Column) -> Column:
        return struct(
            sort_array(final_state.removed).alias("removed"),
            sort_array(final_state.added).alias("added"),
            width.alias("width"),
            (size(final_state.cells) == 0).alias("decoded"),
        )

    def decode(cells: Column) -> Column:
        # Each successful iteration permanently empties a cell, so one iteration per cell is enough.
        empty = array().cast("array<long>")
        return aggregate(
            cells, make_state(cells, empty, empty, lit(False)), peel_once, build_result
        )

    return _let(_sum_cells(entries), decode)
