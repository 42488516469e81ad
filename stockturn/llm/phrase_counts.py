"""Compute exact per-language counts of all phrases (n-grams) of up to three words in one shuffle.

Each task dictionary-encodes its words and counts phrases in a HAT-trie. When the trie is full it is
*spilled*: whole subtrees are decoded to text and emitted as one sorted run per prefix partition.
Runs are packed into blocks, so Spark shuffles one row per block instead of one per phrase. Each
partition's runs are then merged, and only phrases that meet the minimum count become rows.

Word ids are local to a task, so no vocabulary is broadcast and words are never identified by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, rtrim

from stockturn.llm.corpus import text_bytes
from stockturn.llm.hat_trie import (
    BURST_THRESHOLD,
    DEPTH,
    MAX_ID,
    SHIFTS,
    HatTrie,
    unpack_word_ids,
)
from stockturn.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    chunk_texts,
    hash_ranges,
    offsets,
    mix64,
)
from stockturn.session import shuffle_partitions

UNKNOWN_LANGUAGE = "und"
# Phrases never span these bytes.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER = bytes(value in PHRASE_DELIMITERS for value in range(256))
_IS_WORD_BYTE = bytes(value not in PHRASE_DELIMITERS + b" \t" for value in range(256))

# Phrases are counted in chunks of this many words, regardless of text length.
STRETCH_WORDS = 1 << 18
# A task also spills once the words in its vocabulary exceed this many bytes.
SPELLING_BYTES = 16 * 2**20
# Maximum phrases per block, and approximate maximum bytes decoded at a time.
BLOCK_PHRASES = 2048
SPELLED_BYTES = 2 * 2**20
# Salt each two-word prefix's subtree across this many partitions to limit skew from hot prefixes.
NUM_SALTS = 16

_BLOCK_SCHEMA = (
    "partition long, lang string, first binary, phrases binary, counts array<long>"
)


def count_phrases(
    docs: DataFrame,
    min_count: int = 1,
    held_phrases: int = 1_000_000,
    partition_bytes: int = 4 * 2**20,
    burst_keys: int = BURST_THRESHOLD,
) -> DataFrame:
    """Return the `count` per `lang` of each 1- to 3-word `phrase` seen at least `min_count` times.

    Words are split on spaces and tabs, and A to Z are lowercased. A phrase is a sequence of
    consecutive words with no `PHRASE_DELIMITERS` between them, joined by spaces; occurrences may
    overlap. The empty phrase holds the language's total word count.

    Null text is treated as empty, a null language becomes `und`, duplicate rows are each counted,
    and other columns are ignored. Each task buffers about `held_phrases` phrases, and there is one
    partition per `partition_bytes` of text. These two and `burst_keys` never affect the result.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(make_valid_utf8(lang).alias("lang"), text_bytes().alias("text"))
    num_tasks = shuffle_partitions(docs.sparkSession)
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = num_tasks * (total_bytes // (partition_bytes * num_tasks) + 1)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(burst_keys)
        for chunk in _iter_overlapping_chunks(batches):
            counter.add(*chunk)
            if counter.trie.size >= held_phrases or counter.out_of_words():
                yield from counter.spill(num_partitions)
        yield from counter.spill(num_partitions)

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (_, lang), blocks in groupby(_split_by_partition(batches), itemgetter(0)):
            for phrases, counts in merge_runs(map(itemgetter(1), blocks), held_phrases):
                frequent_indices = np.flatnonzero(counts >= min_count)
                columns = [
                    pa.repeat(lang, len(frequent_indices)),
                    phrases.take(frequent_indices),
                    counts[frequent_indices],
                ]
                yield pa.record_batch(columns, ["lang", "phrase", "count"])

    return (
        texts.mapInArrow(compute_partial_counts, _BLOCK_SCHEMA)
        .repartitionById(num_tasks, (col("partition") % num_tasks).cast("int"))
        .sortWithinPartitions("partition", "lang", "first")
        .mapInArrow(merge_partial_counts, "lang string, phrase binary, count long")
        .withColumn("phrase", rtrim(col("phrase").cast("string")))
    )


class PhraseCounter:
    """Accumulates one task's phrase counts between spills. Word ids are assigned per language."""

    def __init__(self, burst_keys: int) -> None:
        self.trie = HatTrie(burst_keys)
        self._clear()

    def add(
        self, lang: str, words: pa.Array, segment_ids: np.ndarray, num_starts: int
    ) -> None:
        """Count phrases that start in the first `num_starts` words and stay within one segment."""
        encoded = words.dictionary_encode()
        ids = self._number(
            lang, [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
        )
        self.trie.add(ids[-1:] << SHIFTS[0], np.array([num_starts]))

        ids = np.append(ids[encoded.indices.to_numpy()], [0] * DEPTH)
        segment_ids = np.append(segment_ids, [-1] * DEPTH)
        keys, valid_keys = 0, []
        for offset, shift in enumerate(SHIFTS):
            keys = keys | ids[offset : num_starts + offset] << shift
            valid_keys.append(
                keys[
                    segment_ids[offset : num_starts + offset]
                    == segment_ids[:num_starts]
                ]
            )
        self.trie.add(*np.unique(np.concatenate(valid_keys), return_counts=True))

    def out_of_words(self) -> bool:
        """Return whether another chunk could exhaust the word ids or the vocabulary is too large."""
        return (
            self._last_id + STRETCH_WORDS + DEPTH > MAX_ID
            or self._bytes > SPELLING_BYTES
        )

    def spill(self, num_partitions: int) -> Iterator[pa.RecordBatch]:
        """Flush the trie as blocks of sorted runs, one run per partition and language."""
        if not self.trie.size:
            return
        keys, counts = map(np.concatenate, zip(*self.trie.leaves()))
        languages, vocab, ranks = self._sorted_words()
        self._clear()

        keys = sum(
            ranks[ids] << shift for ids, shift in zip(unpack_word_ids(keys), SHIFTS)
        )
        order = np.argsort(keys)
        partition_ids = _assign_prefix_partitions(
            keys[order], vocab["hash"].to_numpy(), num_partitions
        )
        partition_ids, positions = np.divmod(
            np.sort(partition_ids * len(keys) + np.arange(len(keys))), len(keys)
        )
        keys, counts = keys[order[positions]], counts[order[positions]]

        words = vocab["word"]
        word_langs = vocab["lang"].to_numpy()
        lengths = pc.binary_length(words).to_numpy()
        cumulative_bytes = sum(lengths[ids] for ids in unpack_word_ids(keys)).cumsum()
        for start, end in _iter_run_ranges(cumulative_bytes // SPELLED_BYTES):
            ids = unpack_word_ids(keys[start:end])
            phrases = pc.binary_join_element_wise(*map(words.take, ids), b"")
            partition = partition_ids[start:end]
            lang = word_langs[ids[0]]
            boundaries = _find_run_boundaries(
                partition, lang, np.arange(end - start) // BLOCK_PHRASES
            )
            yield pa.record_batch(
                {
                    "partition": partition[boundaries[:-1]],
                    "lang": languages.take(lang[boundaries[:-1]]),
                    "first": phrases.take(boundaries[:-1]),
                    "phrases": pc.binary_join(
                        pa.ListArray.from_arrays(boundaries, phrases), b"\n"
                    ),
                    "counts": pa.ListArray.from_arrays(boundaries, counts[start:end]),
                }
            )

    def _clear(self) -> None:
        self.trie = HatTrie(self.trie.burst_keys)
        self._ids: dict[str, dict[bytes, int]] = {}
        self._last_id = self._bytes = 0

    def _number(self, lang: str, words: list[bytes]) -> np.ndarray:
        vocab = self._ids.setdefault(lang, {})
        new_words = [word for word in words if word not in vocab]
        vocab.update(
            zip(new_words, range(self._last_id + 1, self._last_id + 1 + len(new_words)))
        )
        self._last_id += len(new_words)
        self._bytes += sum(map(len, new_words))
        return np.array([vocab[word] for word in words])

    def _sorted_words(self) -> tuple[pa.Array, pa.RecordBatch, np.ndarray]:
        """Return the languages, the vocabulary sorted by language and word, and each id's rank.

        Each word has a trailing space, so phrases sort the same way word by word as byte by byte.
        Rank 0 is reserved for an absent word.
        """
        words = [b"", *(word + b" " for vocab in self._ids.values() for word in vocab)]
        lengths = np.array([len(word) for word in words])
        vocab_sizes = [1, *map(len, self._ids.values())]
        sorted_vocab = pa.record_batch(
            {
                "lang": np.repeat(np.arange(-1, len(self._ids)), vocab_sizes),
                "word": pa.array(words, pa.binary()),
                "hash": hash_ranges(
                    b"".join([*words, bytes(8)]), offsets(lengths)[:-1], lengths
                ),
                "id": [
                    0,
                    *(
                        word_id
                        for vocab in self._ids.values()
                        for word_id in vocab.values()
                    ),
                ],
            }
        ).sort_by([("lang", "ascending"), ("word", "ascending")])
        return (
            pa.array(list(self._ids)),
            sorted_vocab,
            np.argsort(sorted_vocab["id"].to_numpy()),
        )


def merge_runs(
    blocks: Iterable[pa.RecordBatch], buffer_size: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Merge blocks of sorted runs, ordered by ascending `first` phrase, into total counts.

    Phrases that sort before the current block's first phrase cannot appear in later blocks, so they
    are flushed whenever more than `buffer_size` phrases are buffered. A partition therefore does
    not need to fit in memory.
    """
    phrases = []
    counts = []
    remaining_capacity = buffer_size
    for batch in blocks:
        phrases.append(pc.split_pattern(batch["phrases"], b"\n").flatten())
        counts.append(batch["counts"].flatten().to_numpy())
        remaining_capacity -= len(counts[-1])
        if remaining_capacity < 0:
            merged, totals = _sum_counts_by_phrase(phrases, counts)
            num_finalized = pc.less(merged, batch["first"][-1]).true_count
            yield merged[:num_finalized], totals[:num_finalized]
            phrases = [merged[num_finalized:]]
            counts = [totals[num_finalized:]]
            remaining_capacity = max(buffer_size, len(merged) - num_finalized)
    if phrases:
        yield _sum_counts_by_phrase(phrases, counts)


def _sum_counts_by_phrase(
    phrases: list[pa.Array], counts: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Merge runs into a single sorted run of distinct phrases and their total counts."""
    all_phrases = pa.concat_arrays(phrases)
    order = pc.sort_indices(all_phrases).to_numpy()
    merged = all_phrases.take(order)
    is_new_phrase = pc.not_equal(merged[1:], merged[:-1]).to_numpy(zero_copy_only=False)
    group_starts = np.flatnonzero(np.append(True, is_new_phrase))
    return merged.take(group_starts), np.add.reduceat(
        np.concatenate(counts)[order], group_starts
    )


def _iter_overlapping_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield `PhraseCounter.add` arguments for all texts, in chunks that overlap by two words."""
    for batch in batches:
        rows = zip(batch["lang"].to_pylist(), batch["text"].to_pylist())
        for lang, lang_rows in groupby(sorted(rows, key=itemgetter(0)), itemgetter(0)):
            for texts in chunk_texts(text for _, text in lang_rows):
                words = Words(
                    [text + b"." for text in texts], lower=True, alphabet=_IS_WORD_BYTE
                )
                delimiter_offsets = np.flatnonzero(
                    np.frombuffer(words.data.translate(_IS_DELIMITER), bool)
                )
                tokens = words.spellings()
                segment_ids = np.searchsorted(delimiter_offsets, words.starts)
                for start in range(0, len(segment_ids), STRETCH_WORDS):
                    chunk_slice = slice(start, start + STRETCH_WORDS + DEPTH - 1)
                    num_starts = min(STRETCH_WORDS, len(segment_ids) - start)
                    yield lang, tokens[chunk_slice], segment_ids[
                        chunk_slice
                    ], num_starts


def _assign_prefix_partitions(
    keys: np.ndarray, word_hashes: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Hash-partition phrases by their first two words, salted by the third."""
    first, second, third = (word_hashes[ids] for ids in unpack_word_ids(keys))
    salted_hash = mix64(first * GOLDEN_RATIO_64 + second) + third % np.uint64(NUM_SALTS)
    return (salted_hash % np.uint64(num_partitions)).astype(np.int64)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches of blocks wherever the partition or language changes."""
    for batch in filter(len, batches):
        partition = batch["partition"].to_numpy()
        lang = batch["lang"].to_numpy(False)
        for start, end in _iter_run_ranges(partition, lang):
            yield (partition[start], lang[start]), batch[start:end]


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def _iter_run_ranges(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(_find_run_boundaries(*columns).tolist())
