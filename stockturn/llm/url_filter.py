"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalises from the labelled URLs to lexically similar ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    regexp_extract,
    translate,
    when,
)

from stockturn.llm.learning import resolve_labels, sample_within_bytes, sigmoid
from stockturn.llm.words import mix64, window_hashes

NGRAM_SIZES = (3, 4, 5)
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that applies `verdict` to URLs on `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def block_chances(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Return the probability that each URL should be blocked."""
        rows, buckets, values = _extract_features(hosts, paths, len(self.weights) - 1)
        return sigmoid(np.bincount(rows, self.weights[buckets] * values, len(hosts)))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def train_url_model(
    labelled: DataFrame,
    buckets: int = 2**18,
    l2_penalty: float = 0.1,
    tolerance: float = 1e-4,
    max_examples: int = 5_000,
    max_bytes: int = 2**20,
) -> UrlModel:
    """Train on distinct (`url`, `blocked`) rows, capped at `max_examples` and `max_bytes` in total.

    Rows containing a null are ignored, and a URL with conflicting labels is treated as blocked.
    Accelerated gradient descent runs until the norm of the mean gradient is at most `tolerance`.
    """
    examples = resolve_labels(labelled, "url", "blocked").withColumn("key", md5("url"))
    sizes = examples.select("key", octet_length("url").alias("n_bytes"))
    sample = (
        examples.join(sample_within_bytes(sizes, max_examples, max_bytes), "key")
        .select("key", "label", url_host(col("url")), url_path(col("url")))
        .toArrow()
        .sort_by("key")
    )
    labels = sample["label"].to_numpy()
    rows, bucket_ids, values = _extract_features(
        sample[2].to_pylist(), sample[3].to_pylist(), buckets
    )
    bucket_ids, columns = np.unique(bucket_ids, return_inverse=True)

    # An upper bound on the curvature per weight gives each a step size that cannot overshoot.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + l2_penalty
    )
    weights = lookahead = np.zeros(len(bucket_ids))
    steps = 0
    while True:
        errors = sigmoid(np.bincount(rows, lookahead[columns] * values)) - labels
        gradient = np.bincount(columns, errors[rows] * values) + l2_penalty * lookahead
        if np.linalg.norm(gradient) <= tolerance * len(labels):
            return UrlModel(
                np.bincount(bucket_ids, lookahead, buckets + 1).astype(np.float32)
            )
        updated = lookahead - gradient / curvature
        steps = 0 if gradient @ (updated - weights) > 0 else steps + 1
        weights, lookahead = updated, updated + steps / (steps + 3) * (
            updated - weights
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_chance` and `verdict` columns.

    The longest rule matching the row's `url` applies, with ties broken by rule order. If no rule
    matches, the URL is blocked when its probability exceeds `threshold`; a model trained on no
    examples predicts 0.5. A null URL, or one without `://`, has an empty host and path.
    """

    @arrow_udf("double")
    def predict_proba(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.block_chances(hosts.to_pylist(), paths.to_pylist()))

    host, path = col("host"), col("path")
    rule_name = verdict = when(lit(False), lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = rule_name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return (
        pages.withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumns({"rule": rule_name, "block_chance": predict_proba(host, path)})
        .withColumn(
            "verdict",
            verdict.when(col("block_chance") > threshold, "block").otherwise("allow"),
        )
    )


def _extract_features(
    hosts: list[str], paths: list[str], buckets: int
) -> list[np.ndarray]:
    """Return sparse features as (rows, columns, values). Host and path each have near-unit norm."""
    num_urls = len(hosts)
    coo_parts = [(np.arange(num_urls), np.full(num_urls, buckets), np.ones(num_urls))]
    for field, texts in enumerate([hosts, paths]):
        sizes = np.array([len(text) + 2 for text in texts], np.int64)
        encoded = "".join(f"^{text}$" for text in texts).encode("utf-32-le")
        char_hashes = mix64(np.frombuffer(encoded, "<u4") + np.uint64(field << 32))
        row_ids = np.repeat(np.arange(num_urls), sizes)
        for ngram_size in NGRAM_SIZES:
            ngram_hashes = window_hashes(char_hashes, ngram_size)
            valid = np.flatnonzero(
                row_ids[: len(ngram_hashes)] == row_ids[ngram_size - 1 :]
            )
            columns = (ngram_hashes[valid] % np.uint64(buckets)).astype(np.int64)
            coo_parts.append(
                (
                    row_ids[valid],
                    columns,
                    (len(NGRAM_SIZES) * sizes[row_ids[valid]]) ** -0.5,
                )
            )
    return [np.concatenate(arrays) for arrays in zip(*coo_parts, strict=True)]
