"""Shared classifier training utilities: bounded sampling of labelled rows and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64


def sample_rows(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the `max_rows` rows with the lowest hashes, independent of partitioning.

    Intended for narrow rows. Hashes well above the expected cutoff are filtered out before the
    sort, so the cost of merging per-partition results does not grow with the table.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.where(row_hash < fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
        .toArrow()
    )


def sample_within_bytes(
    sizes_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample at most `max_rows` rows whose `n_bytes` sum to at most `max_bytes`.

    The rows only reference texts; the caller joins the result back to fetch their content.
    """
    sample = sample_rows(sizes_df.where(col("n_bytes") <= max_bytes), max_rows)
    within_budget = np.cumsum(sample["n_bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    sample_df = sizes_df.sparkSession.createDataFrame(
        sample.filter(within_budget), sizes_df.schema
    )
    return broadcast(sample_df.drop("n_bytes"))


def resolve_labels(labels_df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Deduplicate to one boolean `label` per key, dropping nulls. Conflicts resolve to true."""
    return (
        labels_df.select(key_col, col(label_col).cast("boolean").alias("label"))
        .dropna()
        .groupBy(key_col)
        .agg(F.max("label").alias("label"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, ICLR 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], learning_rate: float) -> None:
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update step. `gradients` must be in the same order as the parameters."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, (first_moment, second_moment), gradient in zip(
            self.parameters, self.moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
