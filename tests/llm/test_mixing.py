"""Test highest-quotient block apportionment and per-source mixing targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockturn.llm import mixing, queries
from stockturn.llm.mixing import (
    apportion,
    compute_capped_targets,
    mix_documents,
    plan_mix,
)
from tests.llm.corpora import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import assert_same_rows

WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, None: 1}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1_500
        + ["mid"] * 500
        + ["tiny"] * 20
        + [None] * 300
        + ["unwanted"] * 50
    )
    rows = [
        (n, "w " * rng.randrange(100), None, source, 0)
        for n, source in enumerate(sources)
    ]
    return create_documents_df(spark, rows)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 80), st.lists(st.integers(0, 30), min_size=1, max_size=7).filter(any)
)
def test_apportion_matches_sequential_sainte_lague(seats, votes):
    allocated = [0] * len(votes)
    for _ in range(seats):
        allocated[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1),
            )
        ] += 1
    assert apportion(seats, votes) == allocated


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 25)), min_size=1),
)
def test_apportion_assigns_seats_over_limit_to_next_highest_quotient(seats, parties):
    (votes, limits), allocated = zip(*parties), [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            i for i in range(len(votes)) if votes[i] and allocated[i] < limits[i]
        ]:
            allocated[
                max(eligible, key=lambda i: Fraction(votes[i], 2 * allocated[i] + 1))
            ] += 1
    assert apportion(seats, votes, limits) == allocated


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 1_000), st.integers(1, 3)), min_size=1))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    targets = [Fraction(sum(sizes) * weight, sum(weights)) for weight in weights]
    while excess := sum(
        max(target - 3 * size, 0) for target, size in zip(targets, sizes)
    ):
        uncapped_weights = [
            weight * (target < 3 * size)
            for target, (size, weight) in zip(targets, sources)
        ]
        targets = [
            min(target, 3 * size) + excess * Fraction(weight, sum(uncapped_weights))
            for target, size, weight in zip(targets, sizes, uncapped_weights)
        ]
    assert compute_capped_targets(sizes, weights, 3) == targets


def test_plan_meets_shard_quotas_and_source_targets(skewed):
    plan = (
        plan_mix(skewed, WEIGHTS, shard_docs=200).toPandas().fillna({"source": "none"})
    )
    sources = plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "source_size": "max"}
    )
    shards = plan.groupby(["source", "shard"]).agg(
        {"taken": "sum", "quota": "max", "size": "count"}
    )

    assert (sources.taken - sources.target).abs().max() <= 32
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert sources.target["tiny"] == 3 * sources.source_size["tiny"]
    assert not sources.taken["unwanted"]
    assert (shards.taken == 32 * shards.quota).drop("tiny").all() and shards[
        "size"
    ].max() < 260
    for row in plan.itertuples():
        position_counts = Counter(
            i + span["first"] for span in row.spans for i in range(span["length"])
        )
        assert (
            set(position_counts) <= set(range(row.size))
            and max(position_counts.values(), default=0) <= 3
        )


@pytest.mark.parametrize("huge_docs", [0, 1, 1_000])
def test_small_sources_approximate_targets_with_or_without_skew(spark, huge_docs):
    rows = [(n, "w " * 5, None, f"tiny {n}", 0) for n in range(300)]
    rows += [(-n - 1, "w " * 320, None, "huge", 0) for n in range(huge_docs)]
    plan = plan_mix(create_documents_df(spark, rows), queries.source_weights).toPandas()
    sources = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (sources.taken - sources.target).abs().max() < 1
    assert (
        plan.taken.sum() == plan["size"].sum()
        and (plan.taken <= 3 * plan["size"]).all()
    )


def test_plan_depends_on_seed_but_not_partitioning(skewed):
    def get_sampled_sizes(docs, seed):
        plan = plan_mix(docs, WEIGHTS, shard_docs=200, seed=seed)
        return dict(plan.select("doc_id", "taken").collect())

    assert (
        get_sampled_sizes(skewed, 0)
        == get_sampled_sizes(skewed.repartition(5), 0)
        != get_sampled_sizes(skewed, 1)
    )


def test_mix_preserves_whole_documents_and_approximates_targets(skewed):
    docs = with_conflicting_columns(skewed)
    mixed = mix_documents(docs, WEIGHTS).collect()
    word_counts = defaultdict(int)
    for row in mixed:
        word_counts[row.source] += len(reference_split_words(row.text))
    assert set(mixed) <= set(docs.collect()) and max(Counter(mixed).values()) == 3
    assert sum(left == right for left, right in pairwise(mixed)) < 10
    for source, target in (
        plan_mix(skewed, WEIGHTS).select("source", "target").distinct().collect()
    ):
        assert abs(word_counts[source] - target) <= 100 + 32


def test_plan_includes_all_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    plan = plan_mix(docs, queries.source_weights).where("taken BETWEEN 0 AND 3 * size")
    assert_same_rows(
        plan.select("doc_id", "size"),
        [(row[0], len(reference_split_words(row[1]))) for row in rows],
    )
    assert mix_documents(docs, queries.source_weights).where("doc_id = 21").count() == 6


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_from_corpus_without_words(spark, texts):
    docs = documents(spark, texts)
    plan = plan_mix(docs, queries.source_weights)
    assert [row.taken for row in plan.collect()] == [0] * len(texts)
    assert mix_documents(docs, queries.source_weights).count() == 0


def test_rejects_source_count_above_broadcast_limit(skewed, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="over 4 sources"):
        plan_mix(skewed, WEIGHTS)


def test_query_assigns_source_weights_in_name_order(spark, datasets):
    plan = queries.source_mix(spark, datasets["sf0.01"]).toPandas()
    sources = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    assert list(sources.target / sources.target.min()) == pytest.approx(
        ([1, 2, 3] * 7)[:20]
    )
    assert (sources.taken - sources.target).abs().max() <= 32
