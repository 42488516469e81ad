"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Lookup tables marking which byte values are word characters.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTER_OR_DIGIT = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words:
    """The words in a batch of texts, stored as byte ranges of a shared buffer.

    Text i contains the words from `bounds[i]` up to `bounds[i + 1]`, and its bytes follow the
    space separator at `data[gaps[i]]`. `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: Sequence[bytes], lower: bool = False, alphabet: bytes = NON_SPACE
    ) -> None:
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.inside = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.gaps = offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.gaps)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.lengths)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        buffers = [
            None,
            pa.py_buffer(offsets(self.lengths).astype(np.int32)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)


def chunk_texts(
    texts: Iterable[bytes], target_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Group whole texts into chunks of about `target_bytes` to bound downstream array sizes."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text)
        chunk_bytes += len(text) + 1
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, with list values as NumPy arrays."""

    def convert_column(column: pa.Array) -> Iterable:
        is_list = pa.types.is_list(column.type)
        return column.to_numpy(zero_copy_only=False) if is_list else column.to_pylist()

    for batch in batches:
        yield from zip(*map(convert_column, batch.columns), strict=True)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of contiguous segments."""
    starts = offsets(sizes)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range in `data`, which must end in eight padding bytes."""
    blocks = sliding_uint64_view(data)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ranges = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_blocks)
    block_offsets = 8 * places(extra_blocks) + 8
    tail_blocks = (
        blocks[starts[range_ids] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        range_ids,
        mix64(tail_blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each complete sliding window of `window_size` values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)
