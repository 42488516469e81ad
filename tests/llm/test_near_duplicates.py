"""Test near-duplicate grouping against a brute-force comparison of full shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stockturn.llm import near_duplicates, queries
from stockturn.llm.bottom_k import InvertedIndex, SimilarityConfig
from stockturn.llm.corpus import read_corpus
from stockturn.llm.near_duplicates import group_near_duplicates, remove_near_duplicates
from stockturn.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, settings


def mutate_text(text, num_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def reference_duplicate_groups(texts):
    tokenized = [reference_split_words(text, lower=True) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    group_ids = list(range(len(shingles)))
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 4 * overlap >= 3 * len(shingles[left] | shingles[right]):
            low, high = sorted([group_ids[left], group_ids[right]])
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_id, group_id == i)
        for i, group_id in enumerate(group_ids)
    ]


def test_clusters_chains_and_threshold_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 4_000)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a  B", "a b c", "É", "é"]
    for seed, size in enumerate([40, 120, 300, 1_500]):
        texts += [
            mutate_text(generate_text(seed, size), rng.randint(0, size // 20), rng)
            for _ in range(40)
        ]
    chain_words = generate_text(9, 900).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 25)]
    for seed, shingle_counts in enumerate(
        [(3, 4), (75, 100), (74, 100), (750, 1_000), (749, 1_000)], 20
    ):
        texts += [
            " ".join(generate_text(seed, 1_004).split()[: count + 4])
            for count in shingle_counts
        ]
    rng.shuffle(texts)

    docs = documents(spark, texts)
    with settings(spark, CLUSTER_LIKE_CONF):
        groups = group_near_duplicates(docs).toArrow()
    assert_same_rows(groups, run_duckdb_query(NEAR_DUPLICATE_GROUPS, docs.toArrow()))
    assert_same_rows(groups, reference_duplicate_groups(texts))


@pytest.fixture
def tried(monkeypatch):
    """Record the number of candidate pairs (`guest` rows times other rows) per compared tile."""
    pair_counts = []
    original_compare = near_duplicates._compare

    def compare_spy(tiles_df, *args):
        counts_df = tiles_df.groupBy("tile").agg(
            expr("count_if(guest) * count_if(NOT guest) AS pairs")
        )
        pair_counts.extend(row.pairs for row in counts_df.collect())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return pair_counts


@pytest.mark.parametrize("count", [1, 2, 3, 40])
def test_inverted_index_counts_overlap_per_sketch(count):
    rng = np.random.default_rng(count)
    membership = rng.random((count + 20, 30)) < np.linspace(0, 1, 30)
    index = InvertedIndex(np.sort(np.where(membership[:count], np.arange(30), 30)), 30)
    for query_mask in [*membership, np.zeros(30, bool)]:
        expected = (membership[:count] & query_mask).sum(axis=1)
        assert (
            index.overlaps(np.flatnonzero(query_mask), query_mask).tolist()
            == expected.tolist()
        )


def test_prunes_candidates_with_too_many_unique_shingles(spark, tried):
    rng = random.Random(0)
    template = generate_text(3, 300)
    texts = [mutate_text(template, 14, rng) for _ in range(1_000)]
    texts += [mutate_text(text, 1, rng) for text in texts[:2]] + [
        " ".join(texts[2].split()[:230])
    ]

    groups = group_near_duplicates(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, [(n, n % 1_000) for n in range(len(texts))])
    assert sum(tried) < 30 * len(texts)


def test_comparison_count_is_linear_for_large_groups_and_boilerplate(spark, tried):
    rng = random.Random(0)
    original = generate_text(1, 150)
    template = generate_text(2, 120)
    texts = [generate_text(0, 100)] * 1_000 + [
        mutate_text(original, 1, rng) for _ in range(1_000)
    ]
    texts += [f"{template} {generate_text(10 + n, 30)}" for n in range(1_000)]

    groups = group_near_duplicates(documents(spark, texts)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups, [(n, n - n % 1_000 if n < 2_000 else n) for n in range(3_000)]
    )
    assert sum(tried) < 5_000


def test_deduplicates_edge_case_rows_keeping_lowest_id(spark):
    rows = make_edge_case_rows()
    long_text = max((row[1] or "" for row in rows), key=len)
    docs = create_documents_df(
        spark, [*rows, (99, f"{long_text} and more", None, None, None)]
    )
    deduplicated_df = remove_near_duplicates(with_conflicting_columns(docs))
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(create_documents_df(spark, set(rows)))
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_sketches_too_short_for_threshold():
    with pytest.raises(ValueError, match="too short"):
        SimilarityConfig(percent=20)


def test_query_matches_reference_sql(spark, datasets):
    docs = read_corpus(spark, datasets["sf0.01"], "documents").toArrow()
    groups = queries.near_duplicate_groups(spark, datasets["sf0.01"])
    assert_same_rows(groups, run_duckdb_query(NEAR_DUPLICATE_GROUPS, docs))
