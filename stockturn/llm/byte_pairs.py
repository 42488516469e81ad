"""Encode text to token IDs and decode it back with a byte-level BPE tokenizer.

Output matches the `tokenizers` library. Each task deduplicates the words in its texts and encodes
uncached words in a single trie traversal (see `word_trie`). There is no shuffle, and only the
fixed-size tokenizer is serialized to the tasks.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from stockturn.llm.word_splitting import WordSplitter
from stockturn.llm.word_trie import Merges
from stockturn.llm.words import chunk_texts, offsets

# Per-task memory budget for the word cache, and the Python overhead per cache entry.
CACHE_BYTES = 64 * 2**20
ENTRY_BYTES = 120

# Tokenizer file options that define plain byte-level BPE. A missing option is treated as disabled.
_REQUIRED = {
    "model": {"type": "BPE"},
    "pre_tokenizer": {"type": "ByteLevel", "use_regex": True},
    "decoder": {"type": "ByteLevel"},
}
_MUST_BE_OFF = (
    "normalizer",
    "add_prefix_space",
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
    "single_word",
    "lstrip",
    "rstrip",
)


@dataclass(frozen=True)
class BytePairModel:
    """A BPE model: vocabulary `ids`, `merges` in rank order, and `special` token IDs."""

    ids: Mapping[bytes, int]
    merges: Sequence[tuple[bytes, bytes]]
    special: Mapping[str, int]

    def __post_init__(self) -> None:
        merge_ranks = {
            left + right: rank for rank, (left, right) in enumerate(self.merges)
        }
        if (
            not {*merge_ranks, *(bytes([byte]) for byte in range(256))}
            <= self.ids.keys()
        ):
            raise ValueError("every byte and the result of every merge must have an id")
        for rank, pair in enumerate(self.merges):
            if any(merge_ranks.get(token, -1) > rank for token in pair):
                raise ValueError(f"merge {rank} uses a token that a later merge makes")


def read_tokenizer(path: str) -> BytePairModel:
    """Load a `tokenizers` JSON file, ignoring its truncation and padding settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    for name, options in _REQUIRED.items():
        if any(
            (spec[name] or {}).get(option) != value for option, value in options.items()
        ):
            raise ValueError(
                f"{path} is no byte-level BPE tokenizer: its {name} differs"
            )
    sections = [spec, spec["model"], spec["pre_tokenizer"], *spec["added_tokens"]]
    if enabled := [
        name for name in _MUST_BE_OFF if any(section.get(name) for section in sections)
    ]:
        raise ValueError(
            f"{path} uses options that are not supported: {', '.join(enabled)}"
        )

    # The file stores visible Latin-1 bytes as is and remaps the rest to code points from U+0100.
    remapped = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    byte_decoder = dict(zip(count(256), remapped))

    def token_to_bytes(token: str) -> bytes:
        return token.translate(byte_decoder).encode("latin-1")

    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = spec["model"]["vocab"].items()
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    return BytePairModel(
        {
            token_to_bytes(token): token_id
            for token, token_id in vocab
            if token not in special_ids
        },
        [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
        special_ids,
    )


def encode_texts(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Tokenize each row's `text` and return `doc_id` and `ids`, with no truncation or extra tokens.

    Special tokens in the text map to their own IDs. Null or empty text yields an empty array, and
    invalid UTF-8 is treated as U+FFFD. The output has exactly one row per input row, including rows
    with a null or duplicate `doc_id`. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder, offset = encoder or TextEncoder(model), 0
            for texts in chunk_texts(batch["text"].to_pylist()):
                doc_ids = batch["doc_id"].slice(offset, len(texts))
                yield pa.record_batch({"doc_id": doc_ids, "ids": encoder.encode(texts)})
                offset += len(texts)

    text = make_valid_utf8(coalesce("text", lit("")))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_ids(ids: Column | str, model: BytePairModel) -> Column:
    """Decode an array of token IDs to text, including special tokens.

    A null array returns null. Null and unknown IDs are skipped. Invalid UTF-8, such as a sequence
    truncated mid-character, is replaced with U+FFFD.
    """
    by_id = {token_id: token for token, token_id in model.ids.items()}
    by_id |= {token_id: token.encode() for token, token_id in model.special.items()}
    vocab = pa.array(
        [by_id.get(token_id, b"") for token_id in range(max(by_id) + 2)], pa.binary()
    )
    empty_id = len(vocab) - 1

    @arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        token_ids = arrays.flatten().fill_null(empty_id).to_numpy()
        tokens = vocab.take(
            np.where((token_ids < 0) | (token_ids > empty_id), empty_id, token_ids)
        )
        bounds = offsets(pc.list_value_length(arrays).fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens), b""
        ).to_pylist()
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pc.if_else(arrays.is_valid(), decoded, None)

    return decode(ids)


class TextEncoder:
    """Per-task BPE encoder that caches word encodings until they exceed `CACHE_BYTES`."""

    def __init__(self, model: BytePairModel) -> None:
        self._merges = Merges(model.merges)
        self._splitter = WordSplitter()
        self._ids = [model.ids[token] for token in self._merges.spellings]
        longest_first = sorted(model.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_ids = {
            token.encode(): array("i", [token_id]).tobytes()
            for token, token_id in model.special.items()
        }
        self._known = dict(self._special_ids)
        self._spent = 0

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token IDs of each text."""
        words, bounds = self._words(texts)
        distinct = words.dictionary_encode()
        encodings = self._look_up(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(encodings), np.int32)
        by_word = pa.ListArray.from_arrays(
            offsets(list(map(len, encodings))) // ids.itemsize, ids
        )
        in_order = by_word.take(distinct.indices)
        return pa.ListArray.from_arrays(in_order.offsets.take(bounds), in_order.values)

    def _words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into words and per-text offsets. Each special token is one word."""
        splits = [self._special.split(text) for text in texts]
        segments = [segment for parts in splits for segment in parts]
        is_start = self._splitter.starts(segments)
        segment_offsets = offsets(list(map(len, segments)))
        for special_idx in np.flatnonzero(
            [i % 2 for parts in splits for i in range(len(parts))]
        ):
            is_start[
                segment_offsets[special_idx] + 1 : segment_offsets[special_idx + 1]
            ] = False

        data = "".join(texts).encode()
        word_starts = np.flatnonzero(is_start)
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        word_offsets = np.append(char_offsets[word_starts], len(data)).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        bounds = np.searchsorted(word_starts, offsets(list(map(len, texts))))
        return pa.Array.from_buffers(pa.binary(), len(word_starts), buffers), bounds

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._spent > CACHE_BYTES:
            self._known, self._spent = dict(self._special_ids), 0
        cache, ids = self._known, self._ids
        for word, tokens in self._merges.encode(
            {word for word in words if word not in cache}
        ):
            cache[word] = encoding = array(
                "i", [ids[token] for token in tokens]
            ).tobytes()
            self._spent += len(word) + len(encoding) + ENTRY_BYTES
        return [cache[word] for word in words]
