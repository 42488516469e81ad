"""A convolutional text classifier in the style of Kim (EMNLP 2014).

Words are represented by their hashes. Filters of several widths are convolved over the word
embeddings, followed by max-over-time pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd

from stockturn.llm.learning import Adam, sigmoid
from stockturn.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    chunk_texts,
    offsets,
    mix64,
    window_hashes,
)

# Activations are computed in chunks of this many positions, regardless of text length.
STRETCH_WORDS = 1 << 13
BATCH_TEXTS = 16
RATE = 0.01
EMBEDDING_BOOST = 10
SKETCH_SIZE = 8


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Split each text into alphanumeric words and return their hashes."""
    hashes = []
    for chunk in chunk_texts(texts):
        words = Words(chunk, alphabet=LETTER_OR_DIGIT)
        hashes += np.split(words.hashes(), words.bounds[1:-1])
    return hashes


@dataclass
class ConvolutionalNetwork:
    """Embeddings, one filter bank (width, filter, dimension) per width, and the output layer.

    Each word hashes to two rows of `embeddings`, and its vector is their elementwise minimum, as
    in a count-min sketch. A neutral word therefore only inherits a predictive word's vector if both
    of its rows collide. Row 0 is the all-zero padding vector.
    """

    embeddings: np.ndarray
    banks: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters, starting with the embeddings."""
        return [self.embeddings, *self.banks, self.biases, self.output, self.intercept]

    def mark_words(self, word_hashes: np.ndarray, scores: np.ndarray) -> None:
        """Raise one hash-selected dimension of each word's embedding to at least its score."""
        dimension = mix64(word_hashes) % np.uint64(self.embeddings.shape[1])
        for rows in self.embedding_rows([word_hashes])[0].T:
            np.maximum.at(self.embeddings, (rows, dimension), scores)

    def embedding_rows(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Map each word hash in each text to its two row indices in `embeddings`."""
        buckets = np.uint32(len(self.embeddings) - 1)
        return [hashes.view(np.uint32).reshape(-1, 2) % buckets + 1 for hashes in texts]

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Predict the positive class probability for each text, given as word hashes."""
        if not texts:
            return np.empty(0)
        pooled, _ = self._pool(*self._lay_out(self.embedding_rows(texts)), locate=False)
        return sigmoid(
            np.maximum(pooled + self.biases, 0) @ self.output + self.intercept[0]
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss for texts given as embedding row indices.

        Returns the dense gradients (banks, biases, output and intercept), the embedding row indices
        in the windows selected by max pooling, and a gradient for each of those indices.
        """
        rows, starts = self._lay_out(texts)
        pooled, argmax = self._pool(rows, starts, locate=True)
        hidden = np.maximum(pooled + self.biases, 0)
        errors = (sigmoid(hidden @ self.output + self.intercept[0]) - labels) / len(
            texts
        )
        pooled_grads = errors[:, None] * self.output * (hidden > 0)

        bank_grads, active_rows, row_grads = [], [], []
        by_bank = (
            np.split(matrix, len(self.banks), axis=1)
            for matrix in (pooled_grads, argmax)
        )
        for bank, grads, positions in zip(self.banks, *by_bank, strict=True):
            windows = rows[positions[:, None, :] + np.arange(len(bank))[:, None]]
            left = self.embeddings[windows[..., 0]]
            right = self.embeddings[windows[..., 1]]
            bank_grads.append(np.einsum("tf,twfd->wfd", grads, np.minimum(left, right)))
            word_grads = grads[:, None, :, None] * bank
            for ids, is_min in (
                (windows[..., 0], left <= right),
                (windows[..., 1], left > right),
            ):
                active_rows.append(ids[ids > 0])
                row_grads.append((word_grads * is_min)[ids > 0])
        dense = [
            *bank_grads,
            pooled_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return dense, np.concatenate(active_rows), np.concatenate(row_grads)

    def _lay_out(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate texts, padded so no filter spans two. Return the rows and start offsets."""
        padding = np.zeros((max(map(len, self.banks)), 2), np.uint32)
        rows = np.concatenate(
            [part for text in texts for part in (padding, text)] + [padding]
        )
        return rows, offsets([len(padding) + len(text) for text in texts])

    def _pool(
        self, rows: np.ndarray, starts: np.ndarray, locate: bool
    ) -> list[np.ndarray]:
        """Return each filter's maximum activation per text and, if `locate`, its position."""
        pooled = np.full((len(self.biases), len(starts) - 1), -np.inf)
        argmax = np.zeros(pooled.shape, np.int64)
        for offset in range(0, starts[-1], STRETCH_WORDS):
            size = min(STRETCH_WORDS, starts[-1] - offset)
            chunk = rows[offset : offset + size + len(rows) - starts[-1]]
            vectors = np.minimum(*(self.embeddings.take(ids, 0) for ids in chunk.T))
            activations = np.concatenate(
                [
                    sum(
                        weights @ vectors[i : i + size].T
                        for i, weights in enumerate(bank)
                    )
                    for bank in self.banks
                ]
            )
            first, end = np.searchsorted(starts, [offset + 1, offset + size])
            texts = slice(first - 1, end)
            bounds = np.maximum(starts[texts] - offset, 0)
            chunk_max = np.maximum.reduceat(activations, bounds, axis=1)
            if locate:
                indices = [
                    part.argmax(axis=1)
                    for part in np.split(activations, bounds[1:], axis=1)
                ]
                improved = chunk_max > pooled[:, texts]
                argmax[:, texts][improved] = (
                    np.column_stack(indices) + bounds + offset
                )[improved]
            pooled[:, texts] = np.maximum(pooled[:, texts], chunk_max)
        return [pooled.T, argmax.T]


TrainingStep = Callable[[ConvolutionalNetwork, Sequence[np.ndarray], np.ndarray], None]


class Examples(Protocol):
    """A labelled dataset in `shards` similarly sized shards, with `positives` positive examples."""

    positives: int
    shards: int

    def __len__(self) -> int:
        """Return the number of examples."""

    def mark_words(self, network: ConvolutionalNetwork) -> None:
        """Initialize the embeddings from `estimate_marker_probabilities` over all texts."""

    def teach(self, network: ConvolutionalNetwork, train_shard: TrainingStep) -> None:
        """Train the network in place by passing every text through `train_shard`."""


class _LocalExamples:
    """In-memory implementation of `Examples`."""

    shards = 1

    def __init__(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        self.texts = texts
        self.labels = labels
        self.positives = labels.sum()

    def __len__(self) -> int:
        return len(self.texts)

    def mark_words(self, network: ConvolutionalNetwork) -> None:
        vocab, doc_freqs, pos_freqs = count_document_frequencies(
            self.texts, self.labels
        )
        network.mark_words(
            vocab,
            estimate_marker_probabilities(
                doc_freqs, pos_freqs, doc_freqs.sum(), pos_freqs.sum()
            ),
        )

    def teach(self, network: ConvolutionalNetwork, train_shard: TrainingStep) -> None:
        train_shard(network, self.texts, self.labels)


def fit_network(
    texts: Sequence[np.ndarray] | Examples,
    labels: np.ndarray | None = None,
    widths: Sequence[int] = (1, 2, 3),
    dimensions: int = 8,
    buckets: int = 2**18,
    epochs: int = 2,
    min_steps: int = 600,
    penalty: float = 1e-3,
    seed: int = 0,
) -> ConvolutionalNetwork:
    """Train on texts given as word hashes for `epochs` or `min_steps` batches, whichever is longer.

    All words share one embedding table with `buckets` rows. One hash-selected dimension of each
    word's vector is initialized to its naive Bayes score, and each width has one filter initialized
    to select each dimension (following Li et al., EMNLP 2017). The network therefore starts by
    counting predictive words, and `penalty` regularizes it towards that initialization. Otherwise,
    with only a few hundred examples, it would overfit to rare words that each explain one example.

    An `Examples` input provides its own labels and may be distributed. `min_steps` is per shard.
    """
    examples = texts if labels is None else _LocalExamples(texts, labels)
    num_examples = len(examples)
    total_steps = max(min_steps * examples.shards, epochs * num_examples // BATCH_TEXTS)
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((buckets + 1, dimensions), np.float32)
    banks = [
        (
            np.eye(dimensions) / width
            + rng.normal(0, 0.1, (width, dimensions, dimensions))
        )
        for width in widths
    ]
    banks = [bank.astype(np.float32) for bank in banks]
    output = np.ones(len(widths) * dimensions)
    intercept = (
        np.log([(examples.positives + 0.5) / (num_examples - examples.positives + 1)])
        - 2
    )
    network = ConvolutionalNetwork(
        embeddings, banks, np.zeros(len(output)), output, intercept
    )

    def train_shard(
        model: ConvolutionalNetwork, shard: Sequence[np.ndarray], targets: np.ndarray
    ) -> None:
        rows = model.embedding_rows(shard)
        shard_rng = deepcopy(rng)
        # Allocate steps in proportion to shard size so every text is sampled equally often.
        steps = -(-total_steps * len(rows) // num_examples)
        shuffles = [
            shard_rng.permutation(len(rows))
            for _ in range(steps * BATCH_TEXTS // len(rows) + 1)
        ]
        batches = np.concatenate(shuffles)[: steps * BATCH_TEXTS].reshape(
            steps, BATCH_TEXTS
        )
        adam = Adam(model.parameters()[1:], RATE)
        initial = [param.copy() for param in adam.parameters]
        for step, batch in enumerate(batches):
            grads, row_ids, row_grads = model.gradients(
                [rows[i] for i in batch], targets[batch]
            )
            l2_grads = (
                penalty * (param - init)
                for param, init in zip(adam.parameters, initial)
            )
            adam.rate = RATE * (1 - step / steps)
            adam.descend([grad + l2_grad for grad, l2_grad in zip(grads, l2_grads)])
            # Use plain SGD for the embeddings: adaptive updates would favour the rarest words.
            updates = np.float32(EMBEDDING_BOOST * adam.rate * row_grads)
            np.subtract.at(model.embeddings, row_ids, updates)

    examples.mark_words(network)
    embeddings[1:] += rng.normal(0, 0.01, (buckets, dimensions))
    if num_examples:
        examples.teach(network, train_shard)
    return network


def deduplicate_examples(
    texts: Sequence[np.ndarray], labels: np.ndarray, sketch_size: int = SKETCH_SIZE
) -> list[int]:
    """Return the indices of hashed texts that do not duplicate earlier texts with the same label.

    Duplicates would make every rare word in an example look predictive. A text is a near-duplicate
    if most of its bottom-k shingle hashes have already been seen. Near-duplicates with opposite
    labels are kept, since they isolate the features that separate the classes.
    """
    seen = {False: set(), True: set()}
    unique_indices = []
    for index, (text, label) in enumerate(zip(texts, labels, strict=True)):
        sketch = set(bottom_k_sketch(text, sketch_size).tolist())
        if 2 * len(sketch & seen[label]) <= len(sketch):
            unique_indices.append(index)
        seen[label] |= sketch
    return unique_indices


def bottom_k_sketch(text: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """Return the distinct values among the `size` smallest shingle hashes of a hashed text."""
    return np.unique(np.sort(window_hashes(text, min(max(len(text), 1), 5)))[:size])


def count_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct words with their overall and positive-class document frequencies."""
    unique_words = [np.empty(0, np.uint64), *map(pd.unique, texts)]
    is_positive = np.repeat(
        np.append(False, labels), [len(words) for words in unique_words]
    )
    codes, vocab = pd.factorize(np.concatenate(unique_words))
    return [vocab, np.bincount(codes), np.bincount(codes, is_positive).astype(np.int64)]


def estimate_marker_probabilities(
    doc_freqs: np.ndarray, pos_freqs: np.ndarray, all_holders: int, all_hits: int
) -> np.ndarray:
    """Estimate the posterior probability that each word is a marker of the positive class.

    `doc_freqs` and `pos_freqs` come from `count_document_frequencies`; `all_holders` and `all_hits`
    are their respective totals. The prior assumes one word in a thousand is a marker, with 95% of
    the texts containing it positive. Other words occur in positive texts at the base rate.
    """
    base_rate = (all_hits + 1) / (all_holders + 2)
    logits = pos_freqs * np.log(0.95 / base_rate) + (doc_freqs - pos_freqs) * np.log(
        0.05 / (1 - base_rate)
    )
    return sigmoid(logits - np.log(1000)).astype(np.float32) * (base_rate < 0.95)
