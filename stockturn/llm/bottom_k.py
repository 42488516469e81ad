"""Word shingle sets, bottom-k MinHash sketches and Jaccard similarity matching.

A sketch holds the k smallest values of one hash function over a set (Broder 1997). The k smallest
values of two sets' union are a uniform sample of it, and the fraction present in both sketches
estimates their Jaccard similarity. Sets are stored sorted, so a sketch is a prefix of its set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from stockturn.llm.words import Words, chunk_texts, offsets, places, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch sizes for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent`%. Each sketch size has a per-pair false negative rate below `miss_chance`.
    """

    percent: int = 75
    shingle_words: int = 5
    screen_size: int = 32
    sketch_size: int = 256
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive"
            )
        if not self.least_common(min(self.screen_size, self.sketch_size)):
            raise ValueError(
                "the sketches are too short for this percent and miss_chance"
            )

    def least_common(self, size: int) -> int:
        """Return a high-probability lower bound on the overlap of matching sets' full sketches."""
        p = self.percent / 100
        pmf = (math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def least_intersection(self, combined_size):
        """Return the minimum intersection size for two sets to match. Accepts arrays or columns."""
        return combined_size * self.percent / (100 + self.percent)


class InvertedIndex:
    """Index for counting each sketch's overlap with a query set without a full scan.

    Values are integer IDs below `n_values`, which itself pads short sketches. For a value present
    in most sketches, the posting list stores the sketches that *lack* it. The cost for pages built
    from one template therefore depends only on the deviations from it that they share.
    """

    def __init__(self, sketches: np.ndarray, n_values: int) -> None:
        sketch_ids, columns = np.nonzero(sketches < n_values)
        values = sketches[sketch_ids, columns]
        self.is_usual = 2 * np.bincount(values, minlength=n_values) > len(sketches)
        self.usual, is_rare = np.flatnonzero(self.is_usual), ~self.is_usual[values]
        is_missing = np.ones((len(self.usual), len(sketches)), bool)
        is_missing[
            np.searchsorted(self.usual, values[~is_rare]), sketch_ids[~is_rare]
        ] = False
        self.usual_held = len(self.usual) - is_missing.sum(axis=0)

        missing_indices, complement_ids = np.nonzero(is_missing)
        keys = np.concatenate([values[is_rare], self.usual[missing_indices]])
        self.members = np.concatenate([sketch_ids[is_rare], complement_ids])[
            np.argsort(keys)
        ]
        self.starts = offsets(np.bincount(keys, minlength=n_values))

    def overlaps(self, values: np.ndarray, query_mask: np.ndarray) -> np.ndarray:
        """Count each sketch's overlap with a query set, given as both `values` and `query_mask`."""
        missing = self.usual[~query_mask[self.usual]]
        probes = np.concatenate([values[~self.is_usual[values]], missing])
        sizes = self.starts[probes + 1] - self.starts[probes]
        hits = self.members[np.repeat(self.starts[probes], sizes) + places(sizes)]
        return (
            self.usual_held
            - len(missing)
            + np.bincount(hits, minlength=len(self.usual_held))
        )


class SetBlock:
    """A block of sets, indexed for vectorized comparison with a query set."""

    def __init__(
        self, sets: Sequence[np.ndarray], similarity: SimilarityConfig, min_overlap: int
    ) -> None:
        self.similarity = similarity
        self.enough = min_overlap
        self.sizes = np.array([len(hashes) for hashes in sets])
        self.values, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ranks, offsets(self.sizes)[1:-1])
        self.sketches = np.full((len(sets), similarity.sketch_size), len(self.values))
        for sketch, members in zip(self.sketches, self.sets, strict=True):
            sketch[: len(members)] = members[: len(sketch)]
        self.lists = InvertedIndex(self.sketches, len(self.values))

    def linked(self, hashes: np.ndarray, is_eligible: np.ndarray) -> Iterator[int]:
        """Yield the indices of eligible sets that match the query set `hashes`.

        A candidate must pass the sketch overlap filter, the union-sketch estimate and then the
        exact Jaccard check. The caller may clear entries of the `is_eligible` mask between results.
        """
        k = self.similarity.sketch_size
        percent = self.similarity.percent
        ranks = np.searchsorted(self.values, hashes)
        query_ids = ranks[self.values.take(ranks, mode="clip") == hashes]
        query_mask = np.zeros(len(self.values) + 1, bool)
        query_mask[query_ids] = True
        required = self.similarity.least_intersection(self.sizes + len(hashes))

        # The upper bound assumes that every value beyond a set's sketch is also in the query.
        overlaps = self.lists.overlaps(query_ids, query_mask)
        upper_bound = np.minimum(
            overlaps + np.maximum(self.sizes - k, 0), len(query_ids)
        )
        is_candidate = (overlaps >= np.minimum(required, self.enough)) & (
            upper_bound >= required
        )
        candidates = np.flatnonzero(is_eligible & is_candidate)
        shared = query_mask[self.sketches[candidates]]

        # A shared value's union rank is its query rank plus the candidate-only values before it.
        union_rank = np.searchsorted(
            ranks, self.sketches[candidates], "right"
        ) + np.cumsum(~shared, axis=1)
        hits = (shared & (union_rank <= k)).sum(axis=1)
        min_union = np.maximum(self.sizes[candidates], len(hashes))
        for i in candidates[
            hits >= np.minimum(min_union * percent / 100, self.enough)
        ].tolist():
            if (
                is_eligible[i]
                and np.count_nonzero(query_mask[self.sets[i]]) >= required[i]
            ):
                yield i


def iter_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in chunk_texts(texts):
        words = Words(chunk, lower=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield window_hashes(hashes[start:end], max(end - start, 1)).view(
                    np.int64
                )
            else:
                values = np.sort(shingles[start : end - width + 1].view(np.int64))
                yield values[np.concatenate([[True], values[1:] != values[:-1]])]
