"""A HAT-trie with batched updates for counting n-grams of word ids.

Based on Askitis and Sinha (ACSC 2007). Each trie node branches on one word id, and leaves are hash
tables small enough to fit in the CPU cache. A leaf that grows too large *bursts*: it splits at an
id boundary or, if most of its keys share one id, that id gets its own node.

A key packs up to `DEPTH` one-based ids into one integer, with the first word in the most
significant bits and 0 as padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stockturn.llm.words import mix64

DEPTH = 3
ID_BITS = 21
MAX_ID = (1 << ID_BITS) - 1
SHIFTS = tuple(ID_BITS * position for position in reversed(range(DEPTH)))
BURST_THRESHOLD = 1 << 15

Counts = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of distinct keys and their counts."""


def unpack_word_ids(keys: np.ndarray) -> list[np.ndarray]:
    """Unpack keys into arrays of their first, second and third word ids."""
    return [(keys >> shift) & MAX_ID for shift in SHIFTS]


class Container:
    """A linear-probing hash table of counts with load factor <= 0.5. Key 0 marks an empty slot."""

    def __init__(self) -> None:
        self.size = 0
        self._keys, self._counts = np.zeros((2, 1), np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for `keys`, which must be distinct."""
        if (min_capacity := 2 * (self.size + len(keys))) > len(self._keys):
            [existing] = self.leaves()
            self._keys, self._counts = np.zeros(
                (2, 1 << (min_capacity - 1).bit_length()), np.int64
            )
            self._place(*existing)
        self._place(keys, counts)
        self.size = int(np.count_nonzero(self._keys))

    def leaves(self) -> Iterator[Counts]:
        """Yield this table's keys and counts, unsorted."""
        occupied = np.flatnonzero(self._keys)
        yield self._keys[occupied], self._counts[occupied]

    def _place(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Insert or increment keys with vectorized probing. Collisions retry at the next slot."""
        mask = len(self._keys) - 1
        slots = mix64(keys.view(np.uint64)).view(np.int64) & mask
        while len(keys):
            empty = np.flatnonzero(self._keys[slots] == 0)
            self._keys[slots[empty]] = keys[empty]
            is_match = self._keys[slots] == keys
            matched = np.flatnonzero(is_match)
            collided = np.flatnonzero(~is_match)
            self._counts[slots[matched]] += counts[matched]
            keys = keys[collided]
            counts = counts[collided]
            slots = (slots[collided] + 1) & mask


class HatTrie:
    """A trie node that branches on the word at `depth`. Child n's key range starts at `lows[n]`."""

    def __init__(self, burst_keys: int = BURST_THRESHOLD, depth: int = 0) -> None:
        self.burst_keys = burst_keys
        self.depth = depth
        self.size = 0
        self.lows: list[int] = [0]
        self.children: list[HatTrie | Container] = [Container()]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts for `keys`, which must be distinct and in ascending order."""
        bounds = [*np.searchsorted(keys, self.lows).tolist(), len(keys)]
        branches = []
        for lower_bound, child, start, end in zip(
            self.lows, self.children, bounds, bounds[1:]
        ):
            if start < end:
                child.add(keys[start:end], counts[start:end])
            if isinstance(child, Container) and child.size > self.burst_keys:
                [(child_keys, child_counts)] = child.leaves()
                order = np.argsort(child_keys)
                branches += self._burst(
                    lower_bound, child_keys[order], child_counts[order]
                )
            else:
                branches.append((lower_bound, child))
        self.lows, self.children = map(list, zip(*branches))
        self.size = sum(child.size for child in self.children)

    def leaves(self) -> Iterator[Counts]:
        """Yield the keys and counts of each container in this subtree."""
        for child in self.children:
            yield from child.leaves()

    def _burst(
        self, lower_bound: int, keys: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, HatTrie | Container]]:
        """Split sorted keys into (lower bound, child) pairs, pivoting on the median key's word."""
        if len(keys) <= self.burst_keys:
            container = Container()
            container.add(keys, counts)
            return [(lower_bound, container)]
        span = 1 << SHIFTS[self.depth]
        pivot = int(keys[len(keys) // 2]) // span * span
        start, end = np.searchsorted(
            keys, [pivot - 1, pivot + span - 1], "right"
        ).tolist()
        left = self._burst(lower_bound, keys[:start], counts[:start])
        if 2 * (end - start) <= len(keys):
            return left + self._burst(pivot, keys[start:], counts[start:])
        node = HatTrie(self.burst_keys, self.depth + 1)
        node.add(keys[start:end], counts[start:end])
        right = (
            self._burst(pivot + span, keys[end:], counts[end:])
            if pivot + span < 2**63
            else []
        )
        return [*left, (pivot, node), *right]
