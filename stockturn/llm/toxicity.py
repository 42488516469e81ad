"""Score documents for toxicity with a convolutional network and filter by per-language thresholds.

The score depends only on the text. The language just selects the threshold, because the network is
less confident on languages with few training examples.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from stockturn.llm.convolution import (
    ConvolutionalNetwork,
    fit_network,
    hash_words,
    bottom_k_sketch,
)
from stockturn.llm.learning import resolve_labels
from stockturn.llm.sharded_examples import ShardedExamples, deduplicate_sharded_examples
from stockturn.primitives.narrowing import prefilter_by_keys
from stockturn.primitives.numbering import number_rows
from stockturn.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

DEFAULT_THRESHOLD = 0.5
THRESHOLDS = [step / 20 for step in range(1, 20)]
# Hold out one in this many examples for calibration, if that yields `MIN_EXAMPLES` per class.
CALIBRATION_SHARE = 5
MIN_EXAMPLES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a calibrated threshold for each language with enough examples."""

    network: ConvolutionalNetwork
    thresholds: Mapping[str, float]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 24 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from all labelled texts, without truncation.

    Texts are partitioned into shards of at most roughly `max_examples` texts and `max_bytes` bytes.
    These limits only bound how much data a task holds at a time.

    Near-duplicates with the same label are deduplicated. For each language with enough examples, a
    fifth are held out of training to calibrate its threshold. Null labels are ignored, an id with
    conflicting labels is treated as toxic, and a model with no examples rejects nothing.
    """
    with scratch_scope():
        examples, train_stats = materialize_with_metrics(
            _prepare_examples(docs, resolve_labels(labels, "doc_id", "toxic")),
            texts=expr("count_if(NOT held_back)"),
            toxic=expr("count_if(label AND NOT held_back)"),
            size=expr("coalesce(sum(IF(held_back, 0, octet_length(text) + 1)), 0)"),
        )
        n_shards = math.ceil(
            max(train_stats["texts"] / max_examples, train_stats["size"] / max_bytes)
        )
        train_df = examples.where("NOT held_back").select("draw", "text", "label")
        network = fit_network(
            ShardedExamples(
                train_df, train_stats["texts"], train_stats["toxic"], n_shards, _words
            ),
            seed=seed,
        )
        return ToxicityModel(
            network, _calibrate_distributed(examples.where("held_back"), network)
        )


def calibrate(
    scores: np.ndarray,
    toxic: np.ndarray,
    languages: np.ndarray,
    counts: np.ndarray | None = None,
) -> dict[str, float]:
    """Select a threshold by F1 score for each language with at least `MIN_EXAMPLES` per class.

    Candidates range from 0.05 to 0.95. Among those within an example or two of the best F1, the one
    closest to the default is selected, so that a single noisy label does not shift the threshold.
    If given, `counts` is the number of examples that each entry represents.
    """
    counts = np.ones(len(scores), np.int64) if counts is None else counts
    candidates = np.array(sorted(THRESHOLDS, key=lambda t: abs(t - DEFAULT_THRESHOLD)))
    thresholds = {}
    for language in _languages_with_min_examples(toxic, languages, counts):
        mask = languages == language
        rejected = scores[mask] >= candidates[:, None]
        positives = counts[mask] * toxic[mask]
        f1 = 2 * (rejected @ positives) / (rejected @ counts[mask] + positives.sum())
        within_tolerance = f1 > f1.max() - 1 / positives.sum()
        thresholds[language] = float(candidates[within_tolerance][0])
    return thresholds


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row as the struct `document`, with `score`, `threshold` and `rejected`.

    The score ranges from 0 to 1 and covers the full `text`; null text is treated as empty. A row is
    rejected if its score is at or above the threshold for its `lang`. Null or uncalibrated
    languages use the default threshold. Rows are scored independently.
    """
    network = model.network

    @arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(_words(texts)))

    threshold = when(lit(False), DEFAULT_THRESHOLD)
    for language, value in model.thresholds.items():
        threshold = threshold.when(col("lang").cast("string") == language, value)
    return docs.select(
        struct("*").alias("document"),
        predict_scores(_valid_text()).alias("score"),
        threshold.otherwise(DEFAULT_THRESHOLD).alias("threshold"),
    ).withColumn("rejected", expr("score >= threshold"))


def remove_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents rejected by `score_toxicity`, preserving the input columns."""
    return score_toxicity(docs, model).where("NOT rejected").select("document.*")


def _prepare_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return deduplicated labelled examples with `text`, `draw`, `label`, `lang` and `held_back`."""

    @arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [
            bottom_k_sketch(word_hashes).view(np.int64) for word_hashes in _words(texts)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    labels = materialize(labels)
    texts_df = docs.select(
        "doc_id", _valid_text().alias("text"), col("lang").cast("string")
    )
    texts_df = prefilter_by_keys(texts_df, labels, "doc_id").withColumn(
        "draw", xxhash64("text")
    )
    distinct_examples = materialize(
        texts_df.select(
            "doc_id", "draw", "lang", compute_sketches("text").alias("sketch")
        )
        .join(labels, "doc_id")
        .groupBy("draw", "sketch")
        .agg(F.max("label").alias("label"), F.min("lang").alias("lang"))
    )
    examples = number_rows(
        deduplicate_sharded_examples(distinct_examples), "number", ["draw"]
    )
    is_holdout_candidate = (col("number") - 1) % CALIBRATION_SHARE == 0
    eligible_langs = (
        examples.where(is_holdout_candidate & isnotnull("lang"))
        .groupBy("lang")
        .agg(expr("least(count_if(label), count_if(NOT label)) AS rarer"))
        .where(f"rarer >= {MIN_EXAMPLES}")
    )
    is_holdout = is_holdout_candidate & col("lang").isin(
        [row.lang for row in eligible_langs.collect()]
    )
    splits = examples.select(
        "draw", "label", "lang", is_holdout.eqNullSafe(True).alias("held_back")
    )
    return texts_df.select("draw", "text").dropDuplicates(["draw"]).join(splits, "draw")


def _calibrate_distributed(
    examples: DataFrame, network: ConvolutionalNetwork
) -> dict[str, float]:
    """Run `calibrate` on a DataFrame, aggregating scores into bins between adjacent thresholds."""
    score_bin = size(
        F.filter(lit(THRESHOLDS), lambda threshold: col("score") >= threshold)
    )
    histogram = (
        score_toxicity(examples, ToxicityModel(network, {}))
        .groupBy("document.lang", "document.label", score_bin)
        .agg(F.min("score").alias("score"), F.count("*").alias("count"))
        .select("score", "label", "lang", "count")
    )
    return calibrate(*(column.to_numpy() for column in histogram.toArrow().columns))


def _languages_with_min_examples(
    toxic: np.ndarray, languages: np.ndarray, example_counts: np.ndarray
) -> list[str]:
    counts = Counter()
    for language, label, count in zip(languages, toxic, example_counts, strict=True):
        counts[language, label] += count
    unique_langs = sorted(set(languages) - {None})
    return [
        lang
        for lang in unique_langs
        if min(counts[lang, True], counts[lang, False]) >= MIN_EXAMPLES
    ]


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _words(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return hash_words(pc.utf8_lower(texts).cast(pa.binary()).to_pylist())
