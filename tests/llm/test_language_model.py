"""Test language model counts, normalisation and held-out scores against a unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stockturn.llm import language_model, queries
from stockturn.llm.language_model import score_texts, train_language_model
from stockturn.llm.log_bilinear import (
    TOKENS_PER_GROUP,
    NUM_NOISE_SAMPLES,
    WORD_WIDTH,
    LogBilinear,
    NoiseContrastiveTrainer,
    WithinClassSoftmax,
)
from tests.llm.corpora import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    reference_split_words,
)


def random_log_bilinear_model(num_units=7, width=3):
    num_weights = 2 * (num_units + width) * width + num_units
    return LogBilinear(
        np.random.default_rng(0).normal(0, 0.5, num_weights), num_units, width
    )


def assert_unigram_scores(results, texts, train_texts):
    """Check results against add-one smoothed unigram scores. `texts` must be in result order."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*reference_split_words(text, lower=True), None]
    )
    total = counts.total()
    for row, text in zip(results, texts, strict=True):
        token_counts = [
            counts[token] for token in [*reference_split_words(text, lower=True), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == total
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert -math.inf < row.score < 0


def test_next_unit_probabilities_sum_to_one_in_every_context():
    network = random_log_bilinear_model()
    trigrams = np.indices((7, 7, 7)).reshape(3, -1)
    probs = np.exp(network.log_probabilities(trigrams, network.log_normalisers()))
    assert probs.reshape(49, 7).sum(axis=1) == pytest.approx(1)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = random_log_bilinear_model()
    trigrams = rng.integers(7, size=(3, 70))
    noise = rng.integers(7, size=(2, NUM_NOISE_SAMPLES))

    def loss(weights):
        model, total = LogBilinear(weights, 7, 3), 0
        for i, (prev2, prev1, unit) in enumerate(trigrams.T):
            predicted = (
                model.context[prev1] @ model.near + model.context[prev2] @ model.far
            )
            logits = (
                model.target @ predicted + model.bias - math.log(NUM_NOISE_SAMPLES / 7)
            )
            noise_logits = logits[noise[i // TOKENS_PER_GROUP]]
            total += (
                np.logaddexp(0, -logits[unit]) + np.logaddexp(0, noise_logits).sum()
            )
        return total

    deltas = 1e-5 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-5
        for delta in deltas
    ]
    trainer = NoiseContrastiveTrainer(network, np.full(7, 1 / 7), 0.1, rng)
    assert trainer.gradient(trigrams, noise) == pytest.approx(expected, abs=1e-3)


def test_within_class_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    masses = np.ones((2, 3))
    model = WithinClassSoftmax(rng.normal(0, 0.5, (3 + 4) * WORD_WIDTH), masses)
    contexts, (targets, noise) = rng.integers(4, size=30), rng.integers(3, size=(2, 30))

    def loss(weights):
        logits, _ = WithinClassSoftmax(weights, masses).scores()
        return np.logaddexp(
            0, [-logits[contexts, targets], logits[contexts, noise]]
        ).sum()

    deltas = 1e-5 * np.eye(len(model.weights))
    expected = [
        (loss(model.weights + delta) - loss(model.weights - delta)) / 2e-5
        for delta in deltas
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(expected, abs=1e-3)


def test_scores_match_reference_softmax_normalised_over_vocabulary(spark):
    train_df = documents(spark, [generate_text(seed, 60) for seed in range(5)])
    model = train_language_model(train_df, own_units=4, classes=3, listed_words=100)
    network = model.network
    within_class = model.within_class
    rng = np.random.default_rng(0)
    for weights in (network.weights, within_class.weights):
        weights[:] = rng.normal(0, 0.3, len(weights))
    word_stats = {row.word: row for row in model.counts.collect() if row.word}
    units = {
        word: n for n, word in enumerate([b"", *model.vocabulary.words[:4].to_pylist()])
    }

    def get_unit(word):
        [cell] = language_model._dictionary_encode_words([word or b"x"], 3)[2]
        return units.get(word, len(units) + cell // language_model.NUM_PREFIX_BUCKETS)

    def compute_word_probs(prev2, prev1):
        """Return probabilities by word, with each class's unseen word keyed by the class unit."""
        predicted = (
            network.context[prev1] @ network.near + network.context[prev2] @ network.far
        )
        unit_scores = np.exp(network.target @ predicted + network.bias)
        probs = {}
        for unit, unit_prob in enumerate(unit_scores / unit_scores.sum()):
            word_scores = {word: 1 for word in units if units[word] == unit} or {
                unit: 1
            } | {
                word: (row["count"] + 1)
                * math.exp(
                    within_class.context[prev1]
                    @ within_class.target[row.cell % len(within_class.target)]
                )
                for word, row in word_stats.items()
                if get_unit(word) == unit
            }
            probs |= {
                word: unit_prob * score / sum(word_scores.values())
                for word, score in word_scores.items()
            }
        assert len(probs) == len(word_stats) + 1 + 3 and sum(
            probs.values()
        ) == pytest.approx(1, 1e-5)
        return probs

    text = f"{generate_text(1, 15)} unseen {[*units][1].decode()}"
    history = [0, 0]
    expected = 0
    for word in [*text.encode().split(), b""]:
        probs = compute_word_probs(*history[-2:])
        expected += math.log10(probs[word if word in probs else get_unit(word)])
        history.append(get_unit(word))
    [result] = score_texts(documents(spark, [text]), model).collect()
    assert result.score == pytest.approx(expected, rel=1e-5)


def test_context_distinguishes_rare_words_regardless_of_partitioning(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a red-thing", "b blue-thing"], k=300))
        for _ in range(600)
    ]
    eval_df = documents(spark, ["a red-thing " * 9, "a blue-thing " * 9])
    scores = []
    for num_partitions in (1, 32):
        train_df = documents(spark, texts).repartition(num_partitions)
        model = train_language_model(train_df, own_units=0, classes=64)
        scores.append(
            [row.score for row in sorted(score_texts(eval_df, model).collect())]
        )
    assert scores[0] == pytest.approx(scores[1]) and scores[0][0] > scores[0][1] + 9


def test_learns_word_order_and_scores_are_independent_of_listed_words(spark):
    rng = random.Random(0)
    sequences = [[f"w{(start + n) % 40}" for n in range(400)] for start in range(600)]
    train_df = documents(
        spark, (" ".join([*words, f"u{n}"]) for n, words in enumerate(sequences))
    )
    eval_df = documents(
        spark, [" ".join(sequences[7]), " ".join(rng.sample(sequences[7], 400)), "u1 ?"]
    )
    models = (
        train_language_model(train_df.coalesce(2), 30, 64, listed_words=n)
        for n in (30, 999)
    )
    small_vocab_rows, full_vocab_rows = (
        sorted(score_texts(eval_df, model).collect()) for model in models
    )

    assert [row.score for row in small_vocab_rows] == pytest.approx(
        [row.score for row in full_vocab_rows]
    )
    in_order, shuffled, _ = small_vocab_rows
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.perplexity < 5 and shuffled.perplexity > 40


def test_counts_are_exact_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    results = score_texts(
        docs, train_language_model(docs, own_units=50, listed_words=80)
    ).collect()
    results.sort(key=lambda row: (str(row.doc_id), row.n_tokens))
    texts = [
        row[1]
        for row in sorted(
            rows, key=lambda row: (str(row[0]), len(reference_split_words(row[1])))
        )
    ]
    assert_unigram_scores(results, texts, texts)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    assert_unigram_scores(
        score_texts(documents(spark, ["a b"]), model).collect(), ["a b"], []
    )


def test_query_counts_are_exact_and_model_beats_baseline_on_held_out_documents(
    spark, datasets
):
    docs = read_rows(datasets["sf0.01"], "documents")
    results = queries.language_model_scores(spark, datasets["sf0.01"]).collect()
    train_texts = {
        doc_id: row["text"]
        for doc_id, row in docs.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }

    assert_unigram_scores(
        results, [docs[row.doc_id]["text"] for row in results], train_texts.values()
    )
    held_out = [row for row in results if row.held_out]
    assert {row.doc_id for row in held_out} == docs.keys() - train_texts.keys()
    assert sum(row.score > row.base_score for row in held_out) >= 0.95 * len(held_out)
