"""Byte-pair encode a batch of words in a single depth-first traversal of their trie.

A token sequence is a valid encoding if and only if each adjacent pair is a valid encoding in
isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", NCMA 2023). The encoding of a
prefix is therefore determined by its *last token*: of the tokens ending there, the only one that is
compatible with the last token of the preceding prefix. The traversal stores this state for every
byte on the current path, so words with a common prefix reuse it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache

NUM_BYTE_TOKENS = 256
# Sentinel state for the empty prefix, which any token may follow.
START = -1
# Maximum size of each of the two LRU caches in a `Merges` instance.
MEMO_SIZE = 1 << 17

Node = tuple[bytes, dict[int, "Node"]]
"""A prefix at which a word ends or the trie branches, and its children keyed by next byte."""


def build_trie(words: Iterable[bytes]) -> Node:
    """Build a radix trie, in which each non-branching run of bytes is a single edge."""
    root: Node = (b"", {})
    for word in words:
        prefix, children = root
        while (depth := len(prefix)) < len(word):
            byte = word[depth]
            child = children.get(byte)
            if child is None:
                child = children[byte] = (word, {})
            elif not word.startswith(child_prefix := child[0]):
                while depth < len(word) and word[depth] == child_prefix[depth]:
                    depth += 1
                child = children[byte] = (word[:depth], {child_prefix[depth]: child})
            prefix, children = child
    return root


class Merges:
    """A BPE vocabulary built from a list of merges, with token IDs assigned in merge order.

    Tokens 0 to 255 are the single bytes. A merge that is unreachable, because an earlier one always
    consumes some of its bytes, produces no token.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]) -> None:
        self.spellings = [bytes([byte]) for byte in range(NUM_BYTE_TOKENS)]
        self._numbers = {
            token: token_id for token_id, token in enumerate(self.spellings)
        }
        self._halves: list[tuple[int, int]] = [(START, START)] * NUM_BYTE_TOKENS
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = self._numbers.get(left), self._numbers.get(right)
            if None not in pair and self._stay_apart(*pair):
                self._merged[pair] = self._numbers[left + right] = len(self.spellings)
                self.spellings.append(left + right)
                self._halves.append(pair)
        self._lengths = [len(token) for token in self.spellings]
        self._openings = {
            token[:end] for token in self.spellings for end in range(len(token) + 1)
        }
        self._may_follow = lru_cache(MEMO_SIZE)(self._stay_apart)
        self._endings = lru_cache(MEMO_SIZE)(self._find_endings)

    def encode(self, words: Collection[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct word with its token IDs, in no particular order."""
        is_valid_pair = self._may_follow
        find_suffix_tokens = self._endings
        lengths = self._lengths
        last_tokens, suffixes = [START], [b""]
        stack = [(0, build_trie(words))]
        while stack:
            parent_depth, (prefix, children) = stack.pop()
            del last_tokens[parent_depth + 1 :], suffixes[parent_depth + 1 :]
            suffix, end = suffixes[-1], len(prefix)
            for depth in range(parent_depth, end):
                suffix, candidates = find_suffix_tokens(
                    suffix + prefix[depth : depth + 1]
                )
                for token_id in candidates:
                    if is_valid_pair(last_tokens[-lengths[token_id]], token_id):
                        break
                last_tokens.append(token_id)
                suffixes.append(suffix)
            for child in children.values():
                stack.append((end, child))
            if prefix in words:
                token_ids = []
                while end:
                    token_ids.append(last_tokens[end])
                    end -= lengths[last_tokens[end]]
                yield prefix, token_ids[::-1]

    def _find_endings(self, data: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Return the longest suffix that prefixes a token, and its suffix tokens, longest first."""
        while data not in self._openings:
            data = data[1:]
        suffixes = (data[start:] for start in range(len(data)))
        return data, tuple(
            self._numbers[suffix] for suffix in suffixes if suffix in self._numbers
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        The merges that produced them are undone in reverse order. At each step, the pair spanning
        the boundary must not have a merge that applies before either of its tokens is consumed.
        If the same merge applies at two positions, the leftmost takes precedence.
        """
        if left == START:
            return True
        rank_limit = len(self.spellings)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
