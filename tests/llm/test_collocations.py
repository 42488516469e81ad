"""Test phrase counts and collocations against Python and SQL reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from stockturn.llm import collocations, queries, queries_sql
from stockturn.llm.collocations import mine_collocations
from stockturn.llm.hat_trie import MAX_ID, SHIFTS, HatTrie
from stockturn.llm.phrase_counts import PhraseCounter, count_phrases, merge_runs
from tests.llm.corpora import (
    run_duckdb_query,
    create_documents_df,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, make_df, settings

SMALL_LIMITS = {"held_phrases": 300, "partition_bytes": 2_000, "burst_keys": 8}


def reference_count_ngrams(rows):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split("[.,;:!?\x0a-\x0d]", text or ""):
            words = reference_split_words(segment, lower=True)
            for start in range(len(words)):
                for end in range(start, min(start + 3, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_mine_collocations(rows, min_count, top_k):
    counts = reference_count_ngrams(rows)
    for lang in {lang for lang, _ in counts}:
        frequent = {
            w: n
            for (ngram_lang, w), n in counts.items()
            if ngram_lang == lang and len(w) > 1 and n >= min_count
        }
        scored = []
        for words, count in frequent.items():
            if not any(
                words in (w[:-1], w[1:]) and 2 * n >= count for w, n in frequent.items()
            ):
                split_counts = [
                    (counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in range(1, len(words))
                ]
                scores = [
                    10**6 * count * count // (left * right)
                    for left, right in split_counts
                ]
                weakest_split = split_counts[scores.index(min(scores))]
                scored.append(
                    (-min(scores), -count, " ".join(words).encode(), *weakest_split)
                )
        for rank, (neg_score, count, phrase, *weakest_split) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -count, *weakest_split, counts[
                lang, ()
            ], -neg_score


def generate_corpus(seed, texts=60):
    """Yield synthetic rows from a small vocabulary with shared prefixes and control characters."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "a\x01",
        "a\x00",
        "ab",
        "É",
        "é",
        "\uffee",
        "😀",
        "x\xa0y",
        "New York City",
    ]
    separators = [" "] * 12 + ["\t", "  ", ".", ", ", "\n", "\x0b", "?!"]
    for doc_id in range(texts):
        text = "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        yield doc_id, text.rstrip(), rng.choice(["en", "en", "", "und", None]), "s", 0


def depth(node):
    return 1 + max(map(depth, node.children)) if isinstance(node, HatTrie) else 0


def test_trie_bursts_on_hot_prefixes_and_preserves_counts():
    rng = np.random.default_rng(0)
    trie = HatTrie(burst_keys=32)
    expected = Counter()
    for _ in range(30):
        ids = np.where(
            rng.random((3, 400)) < 0.6, MAX_ID, rng.integers(1, 500, (3, 400))
        )
        keys = sum(word_ids << shift for word_ids, shift in zip(ids, SHIFTS))
        trie.add(*np.unique(keys, return_counts=True))
        expected.update(keys.tolist())
    leaves = list(trie.leaves())
    assert sorted(pair for leaf in leaves for pair in zip(*leaf)) == sorted(
        expected.items()
    )
    assert trie.size == len(expected) and depth(trie) == 3
    assert max(len(keys) for keys, _ in leaves) <= 32


def test_hot_bigram_spills_sorted_runs_across_partitions():
    words = pa.array(
        [word for n in range(3_000) for word in (b"of", b"the", b"w%d" % n)]
    )
    counter = PhraseCounter(64)
    partition_sizes = Counter()
    counter.add("en", words, np.zeros(len(words), int), len(words))
    for block in pa.Table.from_batches(counter.spill(100)).to_pylist():
        phrases = block["phrases"].split(b"\n")
        assert phrases == sorted(phrases) and phrases[0] == block["first"]
        partition_sizes[block["partition"]] += sum(
            phrase.startswith(b"of the w") for phrase in phrases
        )
    assert (
        partition_sizes.total() == 3_000
        and max(partition_sizes.values()) < 300
        and counter.trie.size == 0
    )


def test_long_runs_are_merged_in_bounded_batches():
    runs = [[b"%04d" % n for n in range(0, 3_000, step)] for step in (1, 2, 3)]
    blocks = sorted(
        run[start : start + 10] for run in runs for start in range(0, len(run), 10)
    )
    batches = (
        pa.record_batch(
            {"first": block[:1], "phrases": [b"\n".join(block)], "counts": [[1] * 10]}
        )
        for block in blocks
    )
    merged = [
        list(zip(phrases.to_pylist(), counts))
        for phrases, counts in merge_runs(batches, 100)
    ]
    assert sum(merged, []) == sorted(Counter(sum(runs, [])).items())
    assert max(map(len, merged)) < 150


@pytest.mark.parametrize("layout", [{}, SMALL_LIMITS])
def test_collocations_match_reference_with_default_and_small_limits(spark, layout):
    rows = [*generate_corpus(1), *generate_corpus(1, texts=5)]
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "20"}):
        actual_df = mine_collocations(
            create_documents_df(spark, rows).repartition(3), 3, 40, **layout
        )
        assert_same_rows(actual_df, reference_mine_collocations(rows, 3, 40))


def test_counts_all_phrases_in_edge_case_rows(spark):
    unpunctuated_row = (
        30,
        " ".join(f"w{n % 1_001}" for n in range(600_000)),
        "en",
        None,
        0,
    )
    rows = [
        *make_edge_case_rows(long_words=2_000),
        unpunctuated_row,
        (31, "x" * 3_000_000 + " y", "en", None, 0),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "phrase", lit(1)
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in reference_count_ngrams(rows).items()
    ]
    assert_same_rows(count_phrases(docs, held_phrases=2_000), expected)


def test_counts_overlaps_and_excludes_subsumed_phrases(spark):
    texts = (
        ["New York City. new york!"] * 10
        + ["ha " * 12]
        + ["big apple pie", "big apple"] * 10
    )
    actual_df = mine_collocations(documents(spark, [*texts, "big apple"]))
    assert_same_rows(
        actual_df.drop("lang", "n"),
        [
            (1, "big apple", 21, 21, 21, 1_000_000),
            (2, "ha ha ha", 10, 12, 11, 757_575),
            (3, "new york city", 10, 20, 10, 500_000),
            (4, "big apple pie", 10, 21, 10, 476_190),
        ],
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    count = 10**15 - 1
    rows = [("en", "x y", count), ("en", "x", count), ("en", "y", count + 1)]
    counts_df = make_df(spark, "lang string, phrase string, count bigint", rows)
    candidates_df = counts_df.where("phrase = 'x y'").toDF("lang", "phrase", "a")
    assert (
        collocations._score_weakest_splits(candidates_df, counts_df).first().score
        == 999_999
    )


@pytest.mark.parametrize("texts", [[], [None, "", ". ,"], ["too rare"] * 9])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert mine_collocations(documents(spark, texts)).count() == 0


def test_query_matches_reference_sql(spark, datasets):
    docs = pq.read_table(f"{datasets['sf0.1']}/documents.parquet")
    expected = run_duckdb_query(queries_sql.COLLOCATIONS, docs)
    actual = queries.collocations(spark, datasets["sf0.1"]).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert max(actual["rank"].to_pylist()) == 2_000
