"""Score document quality from text features and site-level priors, using empirical Bayes.

A logistic classifier predicts the probability that each document is high quality. Those
probabilities are the evidence for a three-level hierarchical model: the corpus has an overall
positive rate, each host's rate is drawn from a beta distribution around it, and each path's rate is
drawn around its host's. Prior strengths are estimated by the method of moments, so a sparse site
shrinks towards its parent's rate while a large one is dominated by its own data. The path's rate
then replaces the classifier's prior.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, try_divide

from stockturn.llm.learning import sigmoid
from stockturn.llm.text_statistics import (
    FEATURE_EXPRESSIONS,
    sample_quality_examples,
    compute_text_statistics,
)
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize, materialize_with_metrics

# Prior strength is a pseudo-count of documents: at least 1, and this value if sites do not vary.
MAX_PRIOR_STRENGTH = 1e9


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 50_000,
) -> DataFrame:
    """Classify each row's `text` and pool the predictions by `host` and `path` with `pool_by_site`.

    The classifier is trained on at most `max_examples` documents that have a `quality` in `labels`;
    if there are none, all scores are 0.5. Null text is treated as empty, other columns are ignored,
    and empty input produces empty output.
    """
    site_docs = docs.select("doc_id", "text", host.alias("host"), path.alias("path"))
    statistics = materialize(compute_text_statistics(site_docs, "host", "path"))
    features, targets = sample_quality_examples(statistics, labels, max_examples)
    weights, intercept = fit_logistic(features, targets)
    logit = sum(
        (col(name) * weight for name, weight in zip(FEATURE_EXPRESSIONS, weights)),
        lit(intercept),
    )
    predictions = statistics.withColumn("evidence", 1 / (1 + exp(-logit)))
    return pool_by_site(predictions, float(targets.sum() + 1) / (len(targets) + 2))


def pool_by_site(predictions: DataFrame, classifier_prior: float) -> DataFrame:
    """Combine each row's probability `evidence` with that of the other rows from the same site.

    `classifier_prior` is the positive rate that the evidence already assumes. Returns `doc_id`,
    `host`, `path`, `evidence`, the posterior means `host_rate` and `path_rate` (leave-one-out, to
    avoid double counting), the resulting probability `score`, and `kept` (`score` >= 0.5). A null
    host or path forms its own group, and duplicate rows are each counted.
    """
    predictions = predictions.select("doc_id", "host", "path", "evidence")
    path_totals, corpus_totals = materialize_with_metrics(
        predictions.groupBy("host", "path").agg(
            count("evidence").alias("rows"), F.sum("evidence").alias("good")
        ),
        size=F.sum("rows"),
        good=F.sum("good"),
    )
    corpus_rate = ((corpus_totals["good"] or 0) + 0.5) / (
        (corpus_totals["size"] or 0) + 1
    )
    host_totals = path_totals.groupBy("host").agg(
        F.sum("rows").alias("host_rows"), F.sum("good").alias("host_good")
    )
    site_totals = materialize(
        lookup_join(path_totals, host_totals, "host", nulls_match=True)
    )
    host_strength, path_strength = _estimate_prior_strengths(site_totals, corpus_rate)

    row_evidence = coalesce("evidence", lit(0.0))
    has_evidence = col("evidence").isNotNull().cast("int")

    def posterior_mean(
        sum_col: str, count_col: str, prior: Column, strength: float
    ) -> Column:
        return (col(sum_col) - row_evidence + strength * prior) / (
            col(count_col) - has_evidence + strength
        )

    evidence = coalesce("evidence", lit(classifier_prior))
    pos_weight = evidence * col("path_rate") / classifier_prior
    neg_weight = (1 - evidence) * (1 - col("path_rate")) / (1 - classifier_prior)
    return (
        lookup_join(predictions, site_totals, ["host", "path"], nulls_match=True)
        .withColumn(
            "host_rate",
            posterior_mean("host_good", "host_rows", lit(corpus_rate), host_strength),
        )
        .withColumn(
            "path_rate", posterior_mean("good", "rows", col("host_rate"), path_strength)
        )
        .withColumn(
            "score", coalesce(try_divide(pos_weight, pos_weight + neg_weight), evidence)
        )
        .selectExpr(
            *predictions.columns,
            "host_rate",
            "path_rate",
            "score",
            "score >= 0.5 AS kept",
        )
    )


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float = 1.0,
    tolerance: float = 1e-8,
) -> tuple[list[float], float]:
    """Fit a ridge logistic regression with damped Newton steps and return (weights, intercept)."""
    if not len(targets):
        return [0.0] * features.shape[1], 0.0
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(targets))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalty * weights @ weights / 2

    weights, previous_loss = np.zeros(design.shape[1]), math.inf
    while previous_loss - (current_loss := loss(weights)) > tolerance * current_loss:
        probs = sigmoid(design @ weights)
        previous_loss = current_loss
        hessian = design.T * (probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalty * weights
        )
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    coefficients = weights[:-1] / std
    return coefficients.tolist(), float(weights[-1] - coefficients @ mean)


def _estimate_prior_strengths(
    site_totals: DataFrame, corpus_rate: float
) -> tuple[float, float]:
    """Estimate the strengths of the host and path priors, as pseudo-counts of documents.

    For child groups of n rows drawn with correlation r around a parent of N rows and rate p, the
    expected sum of n * (child rate - p)^2 is p(1 - p) * (dof + r * (N - sum(n^2) / N - dof)), where
    `dof` is the number of child groups minus one. A beta prior of strength s has r = 1 / (s + 1).
    """
    stats = (
        site_totals.where("rows > 0")
        .selectExpr(
            "double(rows)",
            "host_rows",
            "good / rows AS rate",
            "host_good / host_rows AS above",
        )
        .selectExpr(
            "sum(rows) AS rows",
            "count(*) AS paths",
            "round(sum(rows / host_rows)) AS hosts",
            "sum(rows * host_rows) / sum(rows) AS host_size",
            "sum(rows * rows / host_rows) AS path_sizes",
            f"sum(rows * pow(above - {corpus_rate!r}, 2)) AS between_hosts",
            "sum(rows * pow(rate - above, 2)) AS between_paths",
            "sum(rows * above * (1 - above)) / sum(rows) AS within_hosts",
        )
        .first()
    )
    if not stats.paths:
        return MAX_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH

    def estimate_strength(
        sum_squares: float, variance: float, dof: float, weighted_size: float
    ) -> float:
        excess = sum_squares - variance * dof
        scale = variance * (stats.rows - weighted_size - dof)
        if dof < 1 or excess <= 0 or scale <= 0:
            return MAX_PRIOR_STRENGTH
        return min(max(scale / excess - 1, 1.0), MAX_PRIOR_STRENGTH)

    return (
        estimate_strength(
            stats.between_hosts,
            corpus_rate * (1 - corpus_rate),
            stats.hosts - 1,
            stats.host_size,
        ),
        estimate_strength(
            stats.between_paths,
            stats.within_hosts,
            stats.paths - stats.hosts,
            stats.path_sizes,
        ),
    )
