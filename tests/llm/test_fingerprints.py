"""Test that fingerprint decoding recovers exactly the paragraphs that differ between versions."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from stockturn.llm import fingerprints, queries
from stockturn.llm.fingerprints import (
    NUM_SUBTABLES,
    DEFAULT_WIDTH,
    compare_versions,
    difference,
    fingerprint,
)
from stockturn.llm.neighbours import with_next_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, rows_moved

SPARK_HASH_SEED = 42


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph number {number}." for number in numbers)


def compute_digests(text):
    lines = (text or "").encode().split(b"\n")
    digests = (xxhash.xxh64_digest(line, SPARK_HASH_SEED) for line in lines if line)
    return {int.from_bytes(digest, "big", signed=True) for digest in digests}


def reference_jaccard_similarity(*texts):
    left, right = (set((text or "").split("\n")) - {""} for text in texts)
    if len(left | right) < fingerprints.FEW_PARAGRAPHS:
        left, right = (
            set(re.split(fingerprints.CLAUSE_END, text or "")) - {""} for text in texts
        )
    return len(left & right) / len(left | right) if left | right else 1


def test_recovers_differences_of_any_size(spark):
    rng = random.Random(0)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\nb\na", "b\n\na")
    ] * 2
    for size in [*range(1, 60), 400, 20_000]:
        pairs.append(
            tuple(make_paragraphs(rng.sample(range(3 * size), size)) for _ in range(2))
        )
    df = with_conflicting_columns(make_df(spark, "old string, new string", pairs))

    results = compare_versions(df, "old", "new").collect()
    assert len(results) == len(pairs)
    for document, old_cells, [(new_cells, diff, similarity)] in results:
        old, new = compute_digests(document.old), compute_digests(document.new)
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert similarity == pytest.approx(
            reference_jaccard_similarity(document.old, document.new)
        )
        assert (old_cells == new_cells) == (old == new) and len(
            old_cells
        ) <= NUM_SUBTABLES * DEFAULT_WIDTH
    assert len({row.versions[0].difference.width for row in results}) >= 3


def test_stored_fingerprints_decode_small_edit_and_flag_large_edit_as_undecoded(spark):
    long_text = make_paragraphs(range(5_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 5_001))),
        (long_text, "something else"),
    ]
    serialized_df = make_df(spark, "old string, new string", pairs).select(
        fingerprints.format_fingerprint(fingerprint(col("old"))),
        fingerprints.format_fingerprint(fingerprint(col("new"))),
    )
    old, new = (fingerprints.parse_fingerprint(col(name)) for name in ("old", "new"))
    diff_df = make_df(spark, "old string, new string", serialized_df.collect()).select(
        difference(old, new)
    )

    [small_diff], [large_diff] = diff_df.collect()
    assert small_diff.decoded and not large_diff.decoded
    assert set(small_diff.removed) == compute_digests(make_paragraphs([0, 1]))
    assert set(small_diff.added) == compute_digests(make_paragraphs([5_000]))


@pytest.mark.parametrize("size", [0, 20])
def test_plan_has_no_python_udf_or_shuffle(spark, size):
    df = spark.range(size).selectExpr("string(id) AS old", "string(id % 2) AS new")
    comparison_df = compare_versions(df, "old", "new")
    assert not any(
        node in get_final_plan(comparison_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert comparison_df.count() == size


def test_edited_single_line_is_more_similar_than_unrelated_text(spark):
    line, unrelated = (generate_text(seed, 200).replace("\n", " ") for seed in (1, 2))
    rows = [
        (1, line, line[: len(line) * 3 // 4] + unrelated[:200], unrelated),
        *[(None,) * 4] * 2,
    ]
    versions_df = make_df(
        spark, "doc_id bigint, text string, edited string, next_text string", rows
    )
    report = queries.version_report(with_conflicting_columns(versions_df)).collect()
    null_row, duplicate_row, edited_row = sorted(report, key=lambda row: row.n_chars)
    assert 0.5 < edited_row.near_edited < 0.8 and edited_row.near_next < 0.05
    assert (edited_row.paragraphs_removed, edited_row.paragraphs_added) == (1, 1)
    assert null_row == duplicate_row and (
        null_row.n_chars,
        null_row.fingerprint,
        null_row.near_next,
    ) == (0, "[]", 1)


@pytest.mark.parametrize("rows", [0, 1, 99])
def test_with_next_text_handles_edge_case_rows(spark, rows):
    boundary_rows = [
        (-(2**63), "first", None, None, 0),
        (2**63 - 1, "last", None, None, 0),
    ]
    input_rows = [
        *boundary_rows,
        (21, "same id", None, None, 0),
        *make_edge_case_rows(30_000),
    ][:rows]
    sorted_rows = sorted(
        (row[0], row[1] or "") for row in input_rows if row[0] is not None
    )
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    expected += [(None, row[1] or "", "") for row in input_rows if row[0] is None]
    docs = with_conflicting_columns(create_documents_df(spark, input_rows)).withColumn(
        "range", lit(0)
    )
    assert_same_rows(with_next_text(docs, range_ids=3), expected)


def test_sparse_ids_do_not_increase_shuffled_rows(spark):
    shuffled_counts = []
    for id_expr in ("id % 5000", "xxhash64(id)"):
        with rows_moved(spark) as metrics:
            docs = spark.range(5_000).selectExpr(
                f"{id_expr} AS doc_id", "string(id) AS text"
            )
            assert "Python" not in get_final_plan(with_next_text(docs))
        shuffled_counts.append(metrics["shuffled"])
    assert shuffled_counts[1] < 1.01 * shuffled_counts[0]
