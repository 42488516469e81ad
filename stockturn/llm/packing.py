"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). A histogram counts
the open context windows by fill level. Each document is placed at the level that minimizes the sum
of squared counts, which keeps gaps of many sizes available for an exact fit. Each task packs its
own documents as it reads them, so the corpus is tokenized once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockturn.llm.corpus import text_bytes
from stockturn.llm.tokenizing import ID_BYTES, Encoder
from stockturn.llm.words import chunk_texts

BATCH_TOKENS = 1 << 20
_PIECE_FIELDS = ("doc_id", "doc_tokens", "start", "length", "offset", "copy_id")


class Piece(NamedTuple):
    """A slice of token `ids` beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes
    copy_id: int = 0

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        """Return the token slice [`start`, `end`), with offsets relative to this piece."""
        token_ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(start=self.start + start, ids=token_ids)


class SumOfSquaresPacker:
    """Bin packer that tracks open windows by fill level and yields them as they close."""

    def __init__(self, capacity: int, max_open: int, min_fragment: int) -> None:
        self.capacity = capacity
        self.max_open = max_open
        self.min_fragment = min_fragment
        self.counts = np.zeros(capacity + 1, np.int32)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack all documents, first splitting any that exceed `capacity` into window-size pieces."""
        for document in documents:
            for start in range(0, document.length, self.capacity):
                yield from self._place(document.part(start, start + self.capacity))
            while self.open > self.max_open:
                yield from self._close_fullest()
        while self.open:
            yield from self._close_fullest()

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimizes the sum of squares.

        Ties go to the highest level. Level 0 is a new window. Empty and full windows are excluded
        from the sum.
        """
        from_counts = self.counts[: self.capacity - length + 1]
        to_counts = self.counts[length:]
        cost_delta = 2 * (to_counts - from_counts + 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][from_counts[1:] == 0] = np.iinfo(np.int32).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        level = self.best_level(piece.length)
        window = [*(self._take(level) if level else []), piece]
        if level + piece.length == self.capacity:
            yield window
        else:
            self._put(window, level + piece.length)

    def _close_fullest(self) -> Iterator[list[Piece]]:
        """Close the fullest window after filling its gap with trailing tokens from the emptiest."""
        level = int(np.flatnonzero(self.counts)[-1])
        window = self._take(level)
        gap = self.capacity - level
        while self.open and gap >= self.min_fragment:
            donor_level = int(np.flatnonzero(self.counts)[0])
            donor = self._take(donor_level)
            piece = donor.pop()
            split_offset = max(piece.length - gap, 0)
            if split_offset:
                donor.append(piece.part(0, split_offset))
            window.append(piece.part(split_offset, piece.length))
            gap -= window[-1].length
            if donor:
                self._put(donor, donor_level - window[-1].length)
        yield window

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self.open -= 1
        return self.windows[level].pop()

    def _put(self, window: list[Piece], level: int) -> None:
        self.counts[level] += 1
        self.open += 1
        self.windows[level].append(window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    by_word: bool = False,
    max_open: int = 4096,
    min_fragment: int = 32,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and pack all tokens into sequences.

    Returns `sequence_id` (unique but not consecutive), `n_tokens`, `ids` and `pieces`. Token ids
    are little-endian uint32 values, padded to `capacity` unless their count is a power of two.
    Each piece places `length` tokens at `offset` in the sequence, beginning at token `start` of
    document `doc_id`, which has `doc_tokens` in total. Its `copy_id` identifies the input row and
    distinguishes copies of a document repeated by a mix. For `by_word`, see `Encoder`.

    Each task keeps at most `max_open` windows open. When one must close, a gap of at least
    `min_fragment` tokens is filled by splitting another document; set `min_fragment` to `capacity`
    to disable this.

    Null or empty text encodes to just `eos_id`. Rows with null or duplicate ids are included, and
    other columns are ignored. The layout depends on the input partitioning.
    """
    if min(capacity, min_fragment) < 1:
        raise ValueError("capacity and min_fragment must be positive")
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    pad_bytes = pad_id.to_bytes(ID_BYTES, "little")
    pieces_type = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        copy_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition, by_word)
            doc_ids = iter(batch["doc_id"].to_pylist())
            for chunk in chunk_texts(batch["text"].to_pylist()):
                for token_ids in encoder.encode(chunk):
                    num_tokens = len(token_ids) // ID_BYTES + 1
                    yield Piece(
                        next(doc_ids),
                        num_tokens,
                        0,
                        token_ids + eos_bytes,
                        next(copy_ids),
                    )

    def serialize_window(window: list[Piece]) -> tuple[int, bytes, list[tuple]]:
        num_tokens, pieces = 0, []
        for piece in window:
            pieces.append((*piece[:3], piece.length, num_tokens, piece.copy_id))
            num_tokens += piece.length
        padding = (
            b"" if num_tokens.bit_count() == 1 else pad_bytes * (capacity - num_tokens)
        )
        return num_tokens, b"".join([*(piece.ids for piece in window), padding]), pieces

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SumOfSquaresPacker(capacity, max_open, min_fragment).pack(
            tokenize(batches)
        )
        next_sequence_id = TaskContext.get().partitionId() << 32
        while rows := list(
            map(serialize_window, islice(windows, max(BATCH_TOKENS // capacity, 1)))
        ):
            token_counts, token_ids, pieces = zip(*rows, strict=True)
            yield pa.record_batch(
                {
                    "sequence_id": next_sequence_id + np.arange(len(rows)),
                    "n_tokens": pa.array(token_counts, pa.int64()),
                    "ids": pa.array(token_ids, pa.binary()),
                    "pieces": pa.array(pieces, pieces_type),
                }
            )
            next_sequence_id += len(rows)

    piece_schema = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
    return docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).mapInArrow(
        pack_partition,
        f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{piece_schema}>>",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with its `sequence_id` and its slice of `ids`."""
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids",
        expr(f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"),
    )
