"""Find maximal repeats among texts that share an anchor, using an enhanced suffix array.

The bottom-up traversal of longest common prefix (LCP) intervals follows Abouelhoda, Kurtz and
Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinels for the byte preceding a suffix: the text starts there, or the preceding bytes differ.
START, DIVERSE = -1, -2


class Piece(NamedTuple):
    """A text that occurs `copies` times, with the shared anchor at offset `lead`."""

    text: bytes
    lead: int
    copies: int


class Repeat(NamedTuple):
    """A prefix of `length` bytes shared by the suffixes with ranks in [`first`, `end`)."""

    length: int
    first: int
    end: int


class SuffixArray:
    """A suffix array and LCP array over a set of pieces, stored as three integers per suffix.

    Suffix i starts at `offsets[i]` in piece `numbers[i]`. `common[i]` is the length of its LCP
    with the next suffix, or 0 if that is less than `min_length`.

    The array is sparse. Matches between pieces are aligned at the anchor, so a match can only begin
    where a piece begins or where two pieces, read backwards from the anchor, first differ. Each
    such distance from the anchor is a separately sorted section of the array, so only one suffix
    per piece needs to be materialized at a time.
    """

    def __init__(self, pieces: Sequence[Piece], min_length: int) -> None:
        self.pieces = pieces
        self.numbers = array("i")
        self.offsets = array("i")
        self.common = array("i")
        reversed_prefixes = sorted(piece.text[: piece.lead][::-1] for piece in pieces)
        distances = {common_prefix(*pair) for pair in pairwise(reversed_prefixes)}
        distances.update(piece.lead for piece in pieces if piece.copies > 1)
        for distance in sorted(distances, reverse=True):
            section = sorted(
                (
                    text[anchor_offset - distance :],
                    piece_index,
                    anchor_offset - distance,
                )
                for piece_index, (text, anchor_offset, _) in enumerate(pieces)
                if 0 <= anchor_offset - distance <= len(text) - min_length
            )
            for (suffix, piece_index, offset), (next_suffix, *_) in pairwise(
                [*section, (b"",)]
            ):
                shares_prefix = next_suffix.startswith(suffix[:min_length])
                self.numbers.append(piece_index)
                self.offsets.append(offset)
                self.common.append(
                    common_prefix(suffix, next_suffix) if shares_prefix else 0
                )

    def maximal_repeats(self) -> Iterator[Repeat]:
        """Yield the repeats that cannot be extended within the pieces, inner intervals first."""

        def iter_suffixes() -> Iterator[tuple[int, int, int]]:
            for piece_index, offset, lcp in zip(
                self.numbers, self.offsets, self.common
            ):
                text, _, copies = self.pieces[piece_index]
                prev_byte = text[offset - 1] if offset else START
                yield prev_byte, len(text) - offset if copies > 1 else 0, lcp

        return iter_maximal_intervals(iter_suffixes())

    def occurrences(self, repeat: Repeat) -> Iterator[tuple[int, int]]:
        """Return the start of each occurrence of a repeat, as (piece index, offset)."""
        ranks = slice(repeat.first, repeat.end)
        return zip(self.numbers[ranks], self.offsets[ranks])

    def is_outermost(self, repeat: Repeat) -> bool:
        """Return whether the repeat occurs wherever its first `min_length` bytes do."""
        return not self.common[repeat.first - 1] and not self.common[repeat.end - 1]

    def covered(self) -> Iterator[tuple[int, int, int]]:
        """Yield the spans covered by repeats, as (piece index, offset, length).

        All repeats in a piece contain its anchor, so they merge into a single span.
        """
        starts = {}
        ends = [0] * len(self.pieces)
        nested_repeats = []
        for repeat in self.maximal_repeats():
            # Suffixes in nested intervals are already covered by longer repeats.
            ranks, end = [], repeat.end
            while nested_repeats and nested_repeats[-1].first >= repeat.first:
                ranks += range(nested_repeats[-1].end, end)
                end = nested_repeats.pop().first
            for rank in (*ranks, *range(repeat.first, end)):
                piece_index = self.numbers[rank]
                offset = self.offsets[rank]
                starts.setdefault(piece_index, offset)
                ends[piece_index] = max(ends[piece_index], offset + repeat.length)
            if not self.is_outermost(repeat):
                nested_repeats.append(repeat)
        for piece_index, start in starts.items():
            yield piece_index, start, ends[piece_index] - start


def iter_maximal_intervals(
    suffixes: Iterable[tuple[int, int, int]],
) -> Iterator[Repeat]:
    """Scan sorted suffixes for the repeats that cannot be extended on either side.

    A suffix may represent several copies. Each is a tuple of its preceding byte, the length of the
    repeat among its own copies (0 if none), and its LCP length with the next suffix (0 for the
    last).

    Every LCP interval is right-maximal. It is also left-maximal unless the same byte precedes all
    its suffixes, which is propagated up from its child intervals.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (prev_byte, self_repeat_length, lcp) in enumerate(suffixes):
        first_rank = rank
        if prev_byte in (START, DIVERSE) and self_repeat_length > max(
            lcp, stack[-1][0]
        ):
            yield Repeat(self_repeat_length, rank, rank + 1)
        while lcp < stack[-1][0]:
            length, first_rank, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if prev_byte in (START, DIVERSE):
                yield Repeat(length, first_rank, rank + 1)
        if lcp > stack[-1][0]:
            stack.append([lcp, first_rank, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = DIVERSE


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent (start, end) ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
