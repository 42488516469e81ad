"""Data-parallel training of a convolutional network on any number of labelled texts.

Word counts are aggregated over the whole dataset. Each bounded shard then trains a replica of the
network from the same initial parameters, and the replicas are averaged (Zinkevich et al., NIPS
2010). Only parameters are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint

from stockturn.llm.convolution import (
    ConvolutionalNetwork,
    TrainingStep,
    count_document_frequencies,
    estimate_marker_probabilities,
)
from stockturn.llm.words import offsets
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize_with_metrics

Batches = Iterator[pa.RecordBatch]

# Round parameters to multiples of this step so that averages do not depend on summation order.
QUANTIZATION_STEP = 2.0**-32


@dataclass(frozen=True)
class ShardedExamples:
    """A training set of `count` materialized `rows`: `text`, `label` and a unique random `draw`."""

    rows: DataFrame
    count: int
    positives: int
    shards: int
    to_words: Callable[[pa.Array], list[np.ndarray]]

    def __len__(self) -> int:
        return self.count

    def mark_words(self, network: ConvolutionalNetwork) -> None:
        """Initialize the embeddings from each word's document frequencies across all rows."""
        to_words = self.to_words

        def count_frequencies(batches: Batches) -> Batches:
            for batch in batches:
                frequencies = count_document_frequencies(
                    to_words(batch["text"]), np.asarray(batch["label"])
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in frequencies], column_names
                )

        def init_embeddings(batches: Batches) -> ConvolutionalNetwork:
            replica = deepcopy(network)
            for batch in batches:
                keys, doc_counts, positive_counts = map(np.asarray, batch.columns)
                replica.mark_words(
                    keys.view(np.uint64),
                    estimate_marker_probabilities(
                        doc_counts, positive_counts, **totals
                    ),
                )
            return replica

        column_names = ["word", "holders", "hits"]
        word_counts, totals = materialize_with_metrics(
            self.rows.mapInArrow(
                count_frequencies, "word long, holders long, hits long"
            )
            .groupBy("word")
            .agg(F.sum("holders").alias("holders"), F.sum("hits").alias("hits")),
            all_holders=F.sum("holders"),
            all_hits=F.sum("hits"),
        )
        _merge_replicas(network, word_counts, init_embeddings, F.max("value"))

    def teach(self, network: ConvolutionalNetwork, train_step: TrainingStep) -> None:
        """Train one replica per shard and average each parameter over the shards that updated it."""
        to_words = self.to_words

        def train_replica(batches: Batches) -> ConvolutionalNetwork:
            replica, texts, labels = deepcopy(network), [], []
            for batch in batches:
                texts += to_words(batch["text"])
                labels += batch["label"].to_pylist()
            if texts:
                train_step(replica, texts, np.array(labels))
            return replica

        partitioned = self.rows.repartition(self.shards, "draw").sortWithinPartitions(
            "draw"
        )
        _merge_replicas(
            network,
            partitioned,
            train_replica,
            avg(rint(col("value") / QUANTIZATION_STEP)) * QUANTIZATION_STEP,
        )


def deduplicate_sharded_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates from a DataFrame, like `convolution.deduplicate_examples`.

    Expects materialized rows with `label` and `sketch`, and uses `draw` as their order.
    """
    sketch_values = examples.selectExpr("draw", "label", "explode(sketch) AS value")
    shared_values = (
        sketch_values.groupBy("label", "value")
        .agg(F.min("draw").alias("first"), F.max("draw").alias("last"))
        .where("first < last")
    )
    duplicate_values = lookup_join(
        sketch_values, shared_values.drop("last"), ["label", "value"]
    ).where("draw > first")
    return (
        examples.join(duplicate_values.groupBy("draw").count(), "draw", "left")
        .where("2 * coalesce(count, 0) <= size(sketch)")
        .drop("count", "sketch")
    )


def _merge_replicas(
    network: ConvolutionalNetwork,
    df: DataFrame,
    build_replica: Callable[[Batches], ConvolutionalNetwork],
    agg_expr: Column,
) -> None:
    """Build one replica per partition and merge the changed parameters into `network` in place.

    `agg_expr` aggregates each parameter's new `value` across the replicas that changed it.
    """
    starts = offsets([param.size for param in network.parameters()])

    def compute_updates(batches: Batches) -> Batches:
        for start, old, new in zip(
            starts, network.parameters(), build_replica(batches).parameters()
        ):
            indices = np.flatnonzero(old != new)
            values = new.flat[indices].astype(np.float64)
            yield pa.record_batch({"place": start + indices, "value": values})

    updates = (
        df.mapInArrow(compute_updates, "place long, value double")
        .groupBy("place")
        .agg(agg_expr)
    )
    indices, values = (column.to_numpy() for column in updates.toArrow().columns)
    for start, param in zip(starts, network.parameters()):
        in_range = (indices >= start) & (indices < start + param.size)
        param.flat[indices[in_range] - start] = values[in_range]
