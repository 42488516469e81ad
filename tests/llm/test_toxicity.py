"""Tests for the toxicity classifier, using synthetic texts with placeholder toxic words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockturn.llm import convolution, queries, toxicity
from stockturn.llm.convolution import fit_network, hash_words
from stockturn.llm.sharded_examples import deduplicate_sharded_examples
from stockturn.llm.toxicity import (
    ToxicityModel,
    calibrate,
    score_toxicity,
    train_toxicity,
    remove_toxic_documents,
)
from tests.llm.corpora import (
    create_documents_df,
    documents,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 40) + " Zxqv! " * (n % 4 == 0) + generate_text(-n, 20)
        for n in range(1, 401)
    ]
    labels = [(n, None, int("Zxqv" in text)) for n, text in enumerate(texts)]
    labels += [(3, None, 0), (0, None, None), (None, None, 1)]
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        create_labels_df(spark, labels),
    )


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    rng = random.Random(0)
    texts = []
    toxic = np.arange(1_200) % 2 == 0
    for is_toxic in toxic:
        words = rng.choices([f"w{n}" for n in range(20)], k=10)
        words.insert(rng.randrange(10), "zxq qxz" if is_toxic else "qxz zxq")
        texts.append(" ".join(words).encode())
    texts = hash_words(texts)
    network = fit_network(texts[:1_000], toxic[:1_000])
    assert (
        np.mean((network.probabilities(texts[1_000:]) >= 0.5) == toxic[1_000:]) > 0.97
    )


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = hash_words(
        [
            b"",
            b"zxqv",
            generate_text(1, 50).encode(),
            f"{generate_text(2, 30)} zxqv".encode(),
        ]
    )
    unbatched_scores = [model.network.probabilities([text])[0] for text in texts]
    monkeypatch.setattr(convolution, "STRETCH_WORDS", 7)
    assert model.network.probabilities(texts) == pytest.approx(
        unbatched_scores, rel=1e-4
    )


def test_thresholds_are_calibrated_only_for_languages_with_enough_examples():
    scores = np.repeat(
        [0.9, 0.1, 0.32, 0.1, 0.9, 0.72, 0.2, 0.2], [9, 9, 9, 9, 9, 9, 2, 9]
    )
    toxic = np.repeat([True, False] * 4, [9, 9, 9, 9, 9, 9, 2, 9])
    languages = np.repeat(np.array(["en", "de", "fr", "es"], object), [18, 18, 18, 11])
    assert calibrate(scores, toxic, languages) == {"en": 0.5, "de": 0.3, "fr": 0.75}


def test_single_noisy_label_does_not_change_threshold():
    scores = np.array([0.9] * 8 + [0.8] + [0.1] * 30)
    toxic = np.arange(39) < 8
    assert calibrate(scores, toxic, np.array(["de"] * 39, object)) == {"de": 0.5}


def test_language_affects_rejection_but_not_score(spark, model):
    docs = create_documents_df(
        spark,
        [(n, "hello", lang, None, 0) for n, lang in enumerate(["en", "xx", None])],
    )
    scored = score_toxicity(docs, ToxicityModel(model.network, {"xx": 0.0})).collect()
    assert [row.score for row in scored] == pytest.approx([scored[0].score] * 3)
    assert [row.rejected for row in scored] == [False, True, False]


def test_keeps_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark, model):
    rows = make_edge_case_rows()
    docs = create_documents_df(
        spark, [*rows, (99, f"{generate_text(99, 300_000)} ZXQV", None, None, None)]
    )
    filtered_df = remove_toxic_documents(with_conflicting_columns(docs), model)
    assert_same_rows(
        filtered_df, with_conflicting_columns(create_documents_df(spark, rows))
    )


@pytest.mark.parametrize("labels", [[], [(n, 1, 0) for n in range(30)]])
def test_rejects_nothing_without_toxic_examples(spark, labels):
    docs = create_documents_df(spark, make_edge_case_rows(1_000))
    untrained_model = train_toxicity(docs, create_labels_df(spark, labels))
    assert_same_rows(remove_toxic_documents(docs, untrained_model), docs)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity(docs, create_labels_df(spark, [(1, 1, 1)]))
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_documents(spark, datasets):
    labels = read_rows(datasets["sf0.1"], "labels")
    scored = (
        queries.toxicity_scores(spark, datasets["sf0.1"]).where("held_out").collect()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    labelled = [
        (labels[row.doc_id], row.rejected) for row in scored if row.doc_id in labels
    ]
    outcomes = [
        (label["toxic"], label["quality"], rejected) for label, rejected in labelled
    ]
    toxic, high_quality, rejected = np.array(outcomes, bool).T
    assert (
        rejected[toxic & high_quality].mean() >= 0.95
        and rejected[~toxic].mean() <= 0.01
    )
    # Some low-quality sample documents are labelled toxic but no longer contain any toxic words.
    assert rejected[toxic].mean() >= 0.9


def test_removes_near_duplicate_examples_unless_labels_differ():
    texts = [
        generate_text(1, 200),
        generate_text(2, 200),
        f"{generate_text(1, 200)} again",
        "",
        "short",
        "short",
    ]
    hashed = hash_words(
        [text.encode() for text in [*texts, f"{generate_text(2, 200)} zxqv"]]
    )
    assert convolution.deduplicate_examples(hashed, np.arange(7) == 6) == [
        0,
        1,
        3,
        4,
        6,
    ]


def test_learns_toxic_near_duplicates_of_clean_texts_and_calibrates_scoring_network(
    spark, monkeypatch
):
    fit_calls = []

    def spy_fit_network(texts, *args, **kwargs):
        fit_calls.append((len(texts), fit_network(texts, *args, **kwargs)))
        return fit_calls[-1][1]

    monkeypatch.setattr(toxicity, "fit_network", spy_fit_network)
    texts = [generate_text(n // 2, 80) + " zxqv" * (n % 2) for n in range(500)]
    labels = create_labels_df(spark, [(n, None, n % 2) for n in range(400)])
    trained_model = train_toxicity(documents(spark, texts), labels)

    filtered_df = remove_toxic_documents(documents(spark, texts), trained_model)
    assert_same_rows(filtered_df.select("doc_id"), zip(range(0, 500, 2)))
    [(train_size, network)] = fit_calls
    assert (
        network is trained_model.network
        and train_size == 320
        and "en" in trained_model.thresholds
    )


def test_scores_and_gradients_match_reference_implementation():
    rng = np.random.default_rng(0)
    embeddings = np.vstack([np.zeros(2), rng.normal(size=(11, 2))])
    filter_banks = [rng.normal(size=(width, 2, 2)) for width in (1, 3)]
    dense_params = [*filter_banks, *(rng.normal(size=size) for size in (4, 4, 1))]
    network = convolution.ConvolutionalNetwork(
        embeddings, filter_banks, *dense_params[2:]
    )
    texts = hash_words([b"a b c d e a", b"", b"f g"])
    labels = np.array([True, False, True])

    def reference_score(hashes):
        hash_pairs = (divmod(value, 2**32) for value in hashes.tolist())
        word_vectors = [
            np.minimum(*(embeddings[half % 11 + 1] for half in pair))
            for pair in hash_pairs
        ]
        padded = [np.zeros(2)] * 3 + word_vectors + [np.zeros(2)] * 3
        max_pooled = [
            max(
                sum(
                    weights[filter_idx] @ padded[start + offset]
                    for offset, weights in enumerate(bank)
                )
                for start in range(len(word_vectors) + 3)
            )
            for bank in filter_banks
            for filter_idx in range(2)
        ]
        hidden = np.maximum(max_pooled + network.biases, 0)
        return 1 / (1 + np.exp(-(hidden @ network.output + network.intercept[0])))

    def loss():
        return -np.log(
            np.abs(1 - labels - np.array([reference_score(text) for text in texts]))
        ).mean()

    assert network.probabilities(texts) == pytest.approx(
        [reference_score(text) for text in texts]
    )
    dense_grads, row_indices, row_grads = network.gradients(
        network.embedding_rows(texts), labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for param, expected in zip(
        [*dense_params, embeddings[1:]], [*dense_grads, embedding_grads[1:]]
    ):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                expected[index], abs=1e-3
            )


def test_sharded_training_learns_words_and_thresholds(spark):
    texts = [
        generate_text(n, 20) + f" zxqv{n // 4 % 40}" * (n % 4 == 0)
        for n in range(3_360)
    ]
    rows = [(n, text, f"lang{n % 7}", None, 0) for n, text in enumerate(texts)]
    labels = create_labels_df(spark, [(n, None, int(n % 4 == 0)) for n in range(3_200)])
    sharded_model = train_toxicity(
        create_documents_df(spark, rows), labels, max_examples=320
    )

    assert len(sharded_model.thresholds) == 7
    filtered_df = remove_toxic_documents(
        create_documents_df(spark, rows[3_200:]), sharded_model
    )
    assert_same_rows(filtered_df, [row for row in rows[3_200:] if row[0] % 4])


def test_sharded_deduplication_matches_in_memory_deduplication(spark):
    texts = [
        f"{generate_text(n % 9, 40)} {generate_text(100 + n, n % 50)}"
        for n in range(150)
    ] + ["", "a", "a"]
    hashed = hash_words([text.encode() for text in texts])
    labels = np.arange(153) % 5 == 0
    rows = [
        (n, bool(labels[n]), convolution.bottom_k_sketch(text).view(np.int64).tolist())
        for n, text in enumerate(hashed)
    ]
    deduplicated_df = deduplicate_sharded_examples(
        make_df(spark, "draw bigint, label boolean, sketch array<bigint>", rows)
    )
    assert_same_rows(
        deduplicated_df.select("draw"),
        zip(convolution.deduplicate_examples(hashed, labels)),
    )
