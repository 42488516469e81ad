"""A log-bilinear model that predicts the next unit from the previous two, and its trainers.

The model follows Mnih and Hinton (ICML 2007): context embeddings are projected by position-specific
matrices and summed into a predicted vector. A unit's logit is the dot product of its embedding with
that vector, plus a bias. Training uses noise-contrastive estimation (NCE), as in Mnih and Teh
(ICML 2012).

When a unit is a word class, a second log-bilinear softmax predicts the word within it, as in the
class-factored model of Botha and Blunsom (ICML 2014).
"""

from __future__ import annotations

import numpy as np

from stockturn.llm.learning import sigmoid

TOKENS_PER_STEP = 2048
# Tokens in a group share noise samples, so scoring them is a single matrix multiplication.
TOKENS_PER_GROUP = 64
NUM_NOISE_SAMPLES = 16
WORD_WIDTH = 8


class LogBilinear:
    """A log-bilinear model whose parameters are views into one flat `weights` vector."""

    def __init__(self, weights: np.ndarray, units: int, dim: int) -> None:
        self.weights = weights
        self.units = units
        self.width = dim
        embeddings, projections, self.bias = np.split(
            weights, [2 * units * dim, len(weights) - units]
        )
        self.context, self.target = embeddings.reshape(2, units, dim)
        self.near, self.far = projections.reshape(2, dim, dim)

    def __reduce__(self):
        return LogBilinear, (self.weights, self.units, self.width)

    @classmethod
    def from_unigram(cls, unigram: np.ndarray, dim: int, seed: int) -> LogBilinear:
        """Create a model that initially predicts the unigram distribution for every context."""
        units = len(unigram)
        model = cls(np.zeros(2 * (units + dim) * dim + units, np.float32), units, dim)
        model.context[:] = np.random.default_rng(seed).normal(0, 0.1, (units, dim))
        model.near[:] = model.far[:] = np.eye(dim)
        model.bias[:] = np.log(unigram)
        return model

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of `weights`."""
        return LogBilinear(weights.astype(np.float32), self.units, self.width)

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact softmax log normaliser for every context, indexed by [prev2, prev1].

        A logit is the sum of one term per context position, so its exponential factors. The sums
        over all target units for all contexts then reduce to one matrix multiplication.
        """
        prev1_logits = self.context @ self.near @ self.target.T + self.bias
        prev2_logits = self.context @ self.far @ self.target.T
        prev1_max = prev1_logits.max(axis=1, keepdims=True)
        prev2_max = prev2_logits.max(axis=1, keepdims=True)
        return (
            np.log(
                np.exp(prev2_logits - prev2_max) @ np.exp(prev1_logits - prev1_max).T
            )
            + prev2_max
            + prev1_max.T
        )

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each (prev2, prev1, target) trigram column."""
        prev1_proj = self.context @ self.near
        prev2_proj = self.context @ self.far
        log_probs = []
        for start in range(0, trigrams.shape[1], 4 * TOKENS_PER_STEP):
            prev2, prev1, target = trigrams[:, start : start + 4 * TOKENS_PER_STEP]
            predicted = prev1_proj.take(prev1, 0) + prev2_proj.take(prev2, 0)
            logits = (
                np.einsum("td,td->t", predicted, self.target.take(target, 0))
                + self.bias[target]
            )
            log_probs.append(logits - log_normalisers[prev2, prev1])
        return np.concatenate(log_probs)


class NoiseContrastiveTrainer:
    """Trains a copy of a model with Adagrad to distinguish true units from noise samples."""

    def __init__(
        self,
        model: LogBilinear,
        noise_probs: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        self.model = model.with_weights(model.weights)
        self.rate, self.random = learning_rate, rng
        self.cumulative_noise = np.cumsum(noise_probs)[:-1]
        self.log_noise = np.log(NUM_NOISE_SAMPLES * noise_probs).astype(np.float32)
        self.squares = np.ones_like(model.weights)

    def learn(self, trigrams: np.ndarray) -> None:
        """Train for one shuffled pass over the (prev2, prev1, target) columns of `trigrams`."""
        shuffled = trigrams.take(self.random.permutation(trigrams.shape[1]), axis=1)
        for start in range(0, shuffled.shape[1], TOKENS_PER_STEP):
            batch = shuffled[:, start : start + TOKENS_PER_STEP]
            draws = self.random.random(
                (-(-batch.shape[1] // TOKENS_PER_GROUP), NUM_NOISE_SAMPLES)
            )
            gradient = self.gradient(
                batch, np.searchsorted(self.cumulative_noise, draws)
            )
            self.squares += gradient * gradient
            self.model.weights -= self.rate * gradient / np.sqrt(self.squares)

    def gradient(self, trigrams: np.ndarray, noise_ids: np.ndarray) -> np.ndarray:
        """Compute the summed logistic loss gradient. `noise_ids` has one row per token group."""
        model, num_tokens = self.model, trigrams.shape[1]
        prev2, prev1, target = np.pad(
            trigrams, [(0, 0), (0, len(noise_ids) * TOKENS_PER_GROUP - num_tokens)]
        )
        prev2_emb = model.context.take(prev2, 0)
        prev1_emb = model.context.take(prev1, 0)
        true_emb = model.target.take(target, 0)
        noise_emb = model.target.take(noise_ids, 0)
        predicted = prev1_emb @ model.near + prev2_emb @ model.far
        grouped = predicted.reshape(len(noise_ids), TOKENS_PER_GROUP, model.width)

        offset = model.bias - self.log_noise
        true_error = (
            sigmoid(np.einsum("td,td->t", predicted, true_emb) + offset[target]) - 1
        )
        noise_error = sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) + offset[noise_ids][:, None]
        )
        true_error[num_tokens:] = noise_error.reshape(-1, NUM_NOISE_SAMPLES)[
            num_tokens:
        ] = 0

        grad_predicted = true_error[:, None] * true_emb + (
            noise_error @ noise_emb
        ).reshape(predicted.shape)
        grads = model.with_weights(np.zeros_like(model.weights))
        grads.near[:], grads.far[:] = (
            prev1_emb.T @ grad_predicted,
            prev2_emb.T @ grad_predicted,
        )
        _scatter_add_rows(grads.context, prev1, grad_predicted @ model.near.T)
        _scatter_add_rows(grads.context, prev2, grad_predicted @ model.far.T)
        _scatter_add_rows(grads.target, target, true_error[:, None] * predicted)
        _scatter_add_rows(
            grads.target, noise_ids.ravel(), noise_error.transpose(0, 2, 1) @ grouped
        )
        np.add.at(grads.bias, target, true_error)
        np.add.at(grads.bias, noise_ids.ravel(), noise_error.sum(axis=1).ravel())
        return grads.weights


class WithinClassSoftmax:
    """A log-bilinear softmax over the words in each class, conditioned on the previous unit.

    A word's bias is the log of its add-one smoothed count, and its embedding is shared by all words
    in its hashed prefix bucket. `masses[class, prefix]` sums those counts, so the model size is
    independent of the vocabulary. Each class also has an unseen-word entry with no bias or embedding.
    """

    def __init__(self, weights: np.ndarray, masses: np.ndarray) -> None:
        self.weights, self.masses = weights, masses
        self.target, self.context = np.split(
            weights.reshape(-1, WORD_WIDTH), [masses.shape[1]]
        )

    def __reduce__(self):
        return WithinClassSoftmax, (self.weights, self.masses)

    @classmethod
    def from_masses(
        cls, masses: np.ndarray, units: int, seed: int
    ) -> WithinClassSoftmax:
        """Create a model that initially predicts add-one smoothed frequencies for every context."""
        model = cls(
            np.zeros((masses.shape[1] + units) * WORD_WIDTH, np.float32), masses
        )
        model.context[:] = np.random.default_rng(seed).normal(
            0, 0.1, model.context.shape
        )
        return model

    def with_weights(self, weights: np.ndarray) -> WithinClassSoftmax:
        """Return a model of the same shape with a copy of `weights`."""
        return WithinClassSoftmax(weights.astype(np.float32), self.masses)

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return logits without biases, and exact log normalisers.

        They are indexed by [previous unit, prefix bucket] and [previous unit, class] respectively.
        """
        logits = self.context @ self.target.T
        return logits, np.log1p(np.exp(logits) @ self.masses.T).astype(np.float32)

    def gradient(
        self, prev1: np.ndarray, true_ids: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the logistic loss gradient, with one noise sample per true prefix bucket.

        Noise words are sampled in proportion to their add-one counts, which cancels the biases.
        """
        predicted = self.context.take(prev1, 0)
        grads = self.with_weights(0 * self.weights)
        grad_predicted = 0
        for prefix_ids, label in ((true_ids, 1), (noise_ids, 0)):
            prefix_emb = self.target.take(prefix_ids, 0)
            error = (sigmoid(np.einsum("td,td->t", predicted, prefix_emb)) - label)[
                :, None
            ]
            _scatter_add_rows(grads.target, prefix_ids, error * predicted)
            grad_predicted = grad_predicted + error * prefix_emb
        _scatter_add_rows(grads.context, prev1, grad_predicted)
        return grads.weights


class WithinClassTrainer:
    """Trains a copy of a model with Adagrad to distinguish words from same-class noise samples."""

    def __init__(
        self, model: WithinClassSoftmax, learning_rate: float, rng: np.random.Generator
    ) -> None:
        self.model = model.with_weights(model.weights)
        self.rate, self.random = learning_rate, rng
        self.squares = np.ones_like(model.weights)
        class_cdfs = (
            model.masses.cumsum(axis=1)
            / np.maximum(model.masses.sum(axis=1), 1)[:, None]
        )
        self.cumulative_noise = (
            class_cdfs + np.arange(len(class_cdfs))[:, None]
        ).ravel()

    def learn(self, examples: np.ndarray) -> None:
        """Train for one shuffled pass over the (previous unit, class, prefix bucket) columns."""
        shuffled = examples.take(self.random.permutation(examples.shape[1]), axis=1)
        for start in range(0, shuffled.shape[1], TOKENS_PER_STEP):
            prev1, class_ids, prefix_ids = shuffled[:, start : start + TOKENS_PER_STEP]
            draws = class_ids + self.random.random(len(class_ids))
            noise_ids = np.searchsorted(self.cumulative_noise, draws, "right") % len(
                self.model.target
            )
            gradient = self.model.gradient(prev1, prefix_ids, noise_ids)
            self.squares += gradient * gradient
            self.model.weights -= self.rate * gradient / np.sqrt(self.squares)


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add `values` into rows of `table`. Row indices may repeat.

    Uses flat indices because `np.add.at` is much faster on individual elements than on rows.
    """
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (indices[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
