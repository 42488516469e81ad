"""Train a log-bilinear language model on a full corpus and score texts with it.

Each text is tokenized into ASCII-lowercased words followed by one end token. The network predicts
*units*: the end token, one of the most frequent words, or a class of rarer words grouped by suffix
hash. A second softmax predicts the word within its class, with one extra entry for unseen words.
Every word's probability therefore depends on its context, and probabilities sum to one over an
open vocabulary of any size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    xxhash64,
)

from stockturn.llm.corpus import text_bytes
from stockturn.llm.log_bilinear import (
    LogBilinear,
    NoiseContrastiveTrainer,
    WithinClassSoftmax,
    WithinClassTrainer,
)
from stockturn.llm.words import (
    CHUNK_BYTES,
    Words,
    iter_batch_rows,
    chunk_texts,
    hash_ranges,
    offsets,
)
from stockturn.primitives.joins import lookup_join
from stockturn.session import shuffle_partitions
from stockturn.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-token sentinel in the counts table.
END = b""
# A word's *cell* combines its class (suffix hash) and prefix bucket. Each hashes this many bytes.
AFFIX_BYTES = 3
NUM_PREFIX_BUCKETS = 256
# Longer words are scored within their class, and their counts are joined instead of sent to tasks.
MAX_VOCAB_WORD_LENGTH = 64
# A task aggregates and flushes its buffered word counts once they reach this many rows.
MAX_BUFFERED_COUNTS = 1_000_000
# Per-task parameters are averaged in this many slices, as integer multiples of
# 1 / FIXED_POINT_SCALE, so the result does not depend on summation order.
NUM_SLICES = 64
FIXED_POINT_SCALE = 2.0**48


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts, in descending frequency, plus corpus totals.

    Unit 0 is the end token, the next `own_units` are the top words, and the rest are classes.
    `masses` holds the sum of add-one smoothed word counts per class and prefix bucket.
    """

    words: pa.Array
    counts: np.ndarray
    own_units: int
    unit_counts: np.ndarray
    masses: np.ndarray
    distinct: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.unit_counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Unit and within-class softmaxes, their vocabulary, and all token counts.

    `counts` has the columns `word`, `cell` and `count`.
    """

    network: LogBilinear
    within_class: WithinClassSoftmax
    vocabulary: Vocabulary
    counts: DataFrame


def train_language_model(
    docs_df: DataFrame,
    own_units: int = 1023,
    classes: int = 1024,
    embedding_dim: int = 16,
    listed_words: int = 2**18,
    num_phases: int = 4,
    tokens_per_shard: int = 1_000_000,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary and train a model on every token in the `text` column.

    Documents are hash-partitioned on `doc_id` and text into `num_phases` phases, then into shards
    of about `tokens_per_shard` tokens. Shards are larger if their number would exceed the shuffle
    partition count. Each shard trains a model replica, and Spark averages the replicas weighted by
    token count. This gives each replica enough data and makes the result independent of input
    partitioning. `listed_words` only sets how many counts tasks hold in memory; the other words
    are looked up with a join.

    Null text is treated as empty, duplicate rows are counted, and empty input gives a uniform model.
    """
    texts_df = docs_df.select("doc_id", text_bytes().alias("text"))
    counts_df = materialize(count_tokens(texts_df.select("text"), classes))
    vocabulary = _collect_vocabulary(
        counts_df, own_units, classes, max(listed_words, own_units)
    )
    unigram = (vocabulary.unit_counts + 1) / (vocabulary.unit_counts + 1).sum()
    network = LogBilinear.from_unigram(unigram, embedding_dim, seed)
    within_class = WithinClassSoftmax.from_masses(vocabulary.masses, len(unigram), seed)

    target_shards = round(vocabulary.tokens / (num_phases * tokens_per_shard))
    num_shards = min(max(target_shards, 1), shuffle_partitions(docs_df.sparkSession))
    row_hash = xxhash64("doc_id", "text")
    for phase in range(num_phases):
        phase_df = (
            texts_df.withColumn("draw", row_hash)
            .where(f"pmod(draw, {num_phases}) = {phase}")
            .repartitionById(
                num_shards, expr(f"int(pmod(xxhash64(draw), {num_shards}))")
            )
            .sortWithinPartitions("draw")
            .select("text")
        )
        network, within_class = _train_phase(
            phase_df,
            network,
            within_class,
            vocabulary,
            unigram,
            learning_rate / (1 + phase),
            seed + phase,
        )
    return LanguageModel(network, within_class, vocabulary, counts_df)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full `text` of each row.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under add-one unigram counts), `score` (under the model) and `perplexity`.
    Null or empty text is scored as a single end token. Each input row produces one output row,
    even if its id is null or duplicated. Other columns are ignored.
    """
    train_tokens = model.vocabulary.tokens
    vocab_size = model.vocabulary.distinct
    in_vocab_df = _score_in_vocab_words(
        docs_df, model.network, model.within_class, model.vocabulary
    )
    partial_scores_df = materialize(
        in_vocab_df.withColumn("row", monotonically_increasing_id())
    )
    corrections_df = (
        lookup_join(
            partial_scores_df.select("row", inline("unlisted")), model.counts, "word"
        )
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(F.col("count") + 1)).alias("gain"),
            F.sum("product").alias("products"),
        )
    )
    score = F.col("score") + F.col("gain") + F.col("products")
    log_total = math.log10(train_tokens + vocab_size + 1)
    base_score = F.col("log_counts") + F.col("gain") - F.col("n_tokens") * log_total
    return (
        partial_scores_df.join(corrections_df, "row", "left")
        .fillna(0, ["found", "gain", "products"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("found")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def count_tokens(texts_df: DataFrame, classes: int) -> DataFrame:
    """Return each `word` in a binary text column with its `cell` and exact `count`."""

    def aggregate_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(buffer).group_by(
            ["word", "cell"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).to_batches(100_000)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in chunk_texts(text for (text,) in iter_batch_rows(batches)):
            _, dictionary, cells, indices = _dictionary_encode_words(chunk, classes)
            buffer += [
                pa.record_batch(
                    {"word": dictionary, "cell": cells, "count": np.bincount(indices)}
                ),
                pa.record_batch({"word": [END], "cell": [-1], "count": [len(chunk)]}),
            ]
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield from aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield from aggregate_counts(buffer)

    partial_counts_df = texts_df.mapInArrow(
        count_partition, "word binary, cell long, count_sum long"
    )
    return partial_counts_df.groupBy("word", "cell").agg(
        F.sum("count_sum").alias("count")
    )


def _dictionary_encode_words(
    texts: list[bytes], classes: int
) -> tuple[Words, pa.Array, np.ndarray, np.ndarray]:
    """Return the words, their dictionary, each entry's cell, and each word's dictionary index."""
    words = Words(texts, lower=True)
    encoded = words.spellings().dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[indices] = np.arange(len(indices))
    starts = words.starts[representatives]
    lengths = words.lengths[representatives]
    affix_lengths = np.minimum(lengths, AFFIX_BYTES)
    class_ids = (
        hash_ranges(words.data, starts + lengths - affix_lengths, affix_lengths)
        % classes
    )
    prefix_ids = hash_ranges(words.data, starts, affix_lengths) % NUM_PREFIX_BUCKETS
    return (
        words,
        encoded.dictionary,
        (class_ids * NUM_PREFIX_BUCKETS + prefix_ids).astype(np.int64),
        indices,
    )


def _lookup_word_ranks(words: pa.Array, vocab_words: pa.Array) -> np.ndarray:
    """Return each word's index in `vocab_words`, or `len(vocab_words)` if it is missing."""
    return (
        pc.index_in(words, value_set=vocab_words).fill_null(len(vocab_words)).to_numpy()
    )


def _build_trigrams(words: Words, units: np.ndarray) -> np.ndarray:
    """Build one (prev2, prev1, target) column per token, including end tokens.

    The context at the start of each text is padded with end tokens.
    """
    sequence = np.concatenate([[0, 0], np.insert(units, words.bounds[1:], 0)])
    prev1 = sequence[1:-1]
    return np.stack([np.where(prev1 == 0, 0, sequence[:-2]), prev1, sequence[2:]])


def _collect_vocabulary(
    counts_df: DataFrame, own_units: int, classes: int, max_words: int
) -> Vocabulary:
    """Collect the top `max_words` words and totals by class, log2 count bucket and cell."""
    totals = (
        counts_df.groupBy(
            floor(F.col("cell") / NUM_PREFIX_BUCKETS),
            floor(log2("count")).alias("level"),
        )
        .agg(F.sum("count"), count("*"))
        .toArrow()
    )
    class_ids, count_buckets, token_counts, distinct_counts = (
        col.to_numpy() for col in totals.columns
    )
    # Filter out words too rare for the top `max_words` before sorting.
    cumulative_words = np.cumsum(np.bincount(count_buckets, distinct_counts, 1)[::-1])[
        ::-1
    ]
    min_count = 2 ** max(np.count_nonzero(cumulative_words >= max_words) - 1, 0)
    top_words = (
        counts_df.where(F.col("count") >= int(min_count))
        .where(length("word").between(1, MAX_VOCAB_WORD_LENGTH))
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .toArrow()
    )
    shortlist = top_words.slice(0, own_units)
    shortlist_cells = shortlist["cell"].to_numpy()
    shortlist_counts = shortlist["count"].to_numpy()
    class_totals = np.bincount(class_ids + 1, token_counts, classes + 1)
    class_tokens = class_totals[1:] - np.bincount(
        shortlist_cells // NUM_PREFIX_BUCKETS, shortlist_counts, classes
    )
    cell_totals = (
        counts_df.where("cell >= 0")
        .groupBy("cell")
        .agg(F.sum(F.col("count") + 1))
        .toArrow()
    )
    masses = np.bincount(
        *(col.to_numpy() for col in cell_totals.columns), classes * NUM_PREFIX_BUCKETS
    )
    masses = masses - np.bincount(shortlist_cells, shortlist_counts + 1, len(masses))
    return Vocabulary(
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
        own_units=len(shortlist),
        unit_counts=np.concatenate([class_totals[:1], shortlist_counts, class_tokens]),
        masses=masses.reshape(classes, NUM_PREFIX_BUCKETS),
        distinct=int(distinct_counts.sum()),
    )


def _train_phase(
    texts_df: DataFrame,
    network: LogBilinear,
    within_class: WithinClassSoftmax,
    vocabulary: Vocabulary,
    noise_probs: np.ndarray,
    learning_rate: float,
    seed: int,
) -> tuple[LogBilinear, WithinClassSoftmax]:
    """Train a replica of both softmaxes per partition and return their token-weighted average."""
    shortlist = pa.array(
        vocabulary.words[: vocabulary.own_units].to_pylist(), pa.binary()
    )
    num_classes = len(vocabulary.masses)
    total_tokens = vocabulary.tokens

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        unit_trainer = NoiseContrastiveTrainer(network, noise_probs, learning_rate, rng)
        num_tokens = 0
        word_trainer = WithinClassTrainer(within_class, learning_rate, rng)
        for chunk in chunk_texts(text for (text,) in iter_batch_rows(batches)):
            words, dictionary, cells, indices = _dictionary_encode_words(
                chunk, num_classes
            )
            ranks, (class_ids, prefix_ids) = _lookup_word_ranks(dictionary, shortlist)[
                indices
            ], divmod(cells[indices], NUM_PREFIX_BUCKETS)
            _, prev1, target = trigrams = _build_trigrams(
                words, 1 + ranks + class_ids * (ranks == len(shortlist))
            )
            unit_trainer.learn(trigrams)
            word_trainer.learn(
                np.stack([prev1[target > 0], class_ids, prefix_ids])[
                    :, ranks == len(shortlist)
                ]
            )
            num_tokens += len(indices) + len(chunk)
        if num_tokens:
            # The trailing 1 accumulates the total weight, used to normalise the sums.
            weights = np.concatenate(
                [unit_trainer.model.weights, word_trainer.model.weights, [1.0]]
            )
            scaled_weights = weights * (FIXED_POINT_SCALE * num_tokens / total_tokens)
            slices = np.array_split(scaled_weights.astype(np.int64), NUM_SLICES)
            yield pa.record_batch({"slice": np.arange(NUM_SLICES), "sums": slices})

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for slice_id, values in zip(
                batch["slice"].to_pylist(), batch["sums"], strict=True
            ):
                sums[slice_id] = sums[slice_id] + values.values.to_numpy()
        if sums:
            yield pa.record_batch({"slice": list(sums), "sums": list(sums.values())})

    schema = "slice long, sums array<long>"
    slice_totals = (
        texts_df.mapInArrow(train_partition, schema)
        .repartition("slice")
        .mapInArrow(sum_slices, schema)
        .toArrow()
    )
    if not len(slice_totals):
        return network, within_class
    sums = pc.list_flatten(slice_totals.sort_by("slice")["sums"]).to_numpy()
    unit_weights, word_weights = np.split(sums[:-1] / sums[-1], [len(network.weights)])
    return network.with_weights(unit_weights), within_class.with_weights(word_weights)


def _score_in_vocab_words(
    docs_df: DataFrame,
    network: LogBilinear,
    within_class: WithinClassSoftmax,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Score texts, treating words outside the in-memory vocabulary as unseen.

    Those words are returned in `unlisted` so the caller can correct the scores with a lookup join.
    """
    log_normalisers = network.log_normalisers()
    prefix_logits, class_normalisers = (
        table / np.float32(np.log(10)) for table in within_class.scores()
    )
    shortlist_size = vocabulary.own_units
    num_listed = len(vocabulary.words)
    end_count = vocabulary.unit_counts[0]
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)

    def score_chunk(doc_ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        words, dictionary, cells, indices = _dictionary_encode_words(
            texts, len(vocabulary.masses)
        )
        ranks = _lookup_word_ranks(dictionary, vocabulary.words)[indices]
        doc_indices = words.owners()
        class_ids, prefix_ids = divmod(
            cells[indices].astype(np.int32), NUM_PREFIX_BUCKETS
        )
        trigrams = _build_trigrams(
            words,
            1 + np.where(ranks < shortlist_size, ranks, shortlist_size + class_ids),
        )
        prev1 = trigrams[1][trigrams[2] > 0]
        is_unlisted = ranks == num_listed
        logits = prefix_logits[prev1, prefix_ids]
        in_class_scores = (
            log_counts[ranks]
            + logits * ~is_unlisted
            - class_normalisers[prev1, class_ids]
        )
        unit_scores = np.add.reduceat(
            network.log_probabilities(trigrams, log_normalisers).astype(np.float64),
            offsets(words.counts + 1)[:-1],
        )
        word_scores = np.bincount(
            doc_indices, in_class_scores * (ranks >= shortlist_size), len(doc_ids)
        )
        unlisted_fields = [
            dictionary.take(indices[is_unlisted]),
            pa.array(logits[is_unlisted]),
        ]
        num_unlisted = np.bincount(doc_indices[is_unlisted], minlength=len(doc_ids))
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": words.counts + 1,
                "n_known": words.counts - num_unlisted + (end_count > 0),
                "log_counts": np.bincount(doc_indices, log_counts[ranks], len(doc_ids))
                + np.log10(end_count + 1),
                "score": unit_scores / np.log(10) + word_scores,
                "unlisted": pa.ListArray.from_arrays(
                    offsets(num_unlisted),
                    pa.StructArray.from_arrays(unlisted_fields, ["word", "product"]),
                ),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in chunk_texts(batch["text"].to_pylist(), 2 * CHUNK_BYTES):
                yield score_chunk(batch["doc_id"].slice(row_offset, len(chunk)), chunk)
                row_offset += len(chunk)

    return docs_df.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_known long, log_counts double, score double, "
        "unlisted array<struct<word: binary, product: float>>",
    )
