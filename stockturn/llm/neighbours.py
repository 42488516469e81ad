"""Pair each document with the next by id, using one shuffle of the texts and no Python worker."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from stockturn.primitives.numbering import number_rows

# Number of ids per range, regardless of gaps between them. The first id of each range is collected
# and sent to every task, so ranges grow as needed to keep their count within `MAX_RANGES`.
IDS_PER_RANGE = 256
MAX_RANGES = 2**17


def with_next_text(docs: DataFrame, range_ids: int = IDS_PER_RANGE) -> DataFrame:
    """Return `doc_id`, `text` and `next_text` per row. The last row wraps around to the first.

    Null text is treated as empty. Rows with the same id are ordered by text. Rows with a null id
    are excluded from the ordering and get an empty `next_text`. Other columns are ignored, and
    empty input gives empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    ranked_ids = number_rows(
        texts.select("doc_id").dropna().distinct(), "place", ["doc_id"]
    )
    range_size = max(range_ids, -(-ranked_ids.count() // MAX_RANGES))
    range_starts = sorted(
        row.doc_id
        for row in ranked_ids.where(f"(place - 1) % {range_size} = 0").collect()
    )

    # Find each row's range by binary search. Rows with a range's first id are also copied to the
    # end of the previous range, so `lead` works across range boundaries.
    starts_sql = f"from_json('{json.dumps(range_starts)}', 'array<bigint>')"
    steps_sql = ", ".join(
        str(2**bit) for bit in range(len(range_starts).bit_length(), -1, -1)
    )
    search_sql = (
        f"(at, step) -> IF(get({starts_sql}, at + step) <= doc_id, at + step, at)"
    )
    closing_flags_sql = f"IF(get({starts_sql}, range) = doc_id, array(0, 1), array(0))"
    range_window = Window.partitionBy("range").orderBy("closing", "doc_id", "text")
    return (
        texts.where("doc_id IS NOT NULL")
        .selectExpr("*", f"aggregate(array({steps_sql}), 0, {search_sql}) AS range")
        .selectExpr("*", f"explode({closing_flags_sql}) AS closing")
        .withColumn(
            "range", expr(f"pmod(range - closing, {max(len(range_starts), 1)})")
        )
        .withColumn("next_text", lead("text").over(range_window))
        .where("closing = 0")
        .select("doc_id", "text", "next_text")
        .union(texts.where("doc_id IS NULL").withColumn("next_text", lit("")))
    )
