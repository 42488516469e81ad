"""Vectorised word boundary detection for byte-level BPE pre-tokenization.

A word is a run of letters, digits or other symbols with an optional leading space; a run of
whitespace; or an apostrophe followed by an English contraction suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from stockturn.llm.words import offsets

UNKNOWN, LETTER, DIGIT, SIGN, BLANK = range(5)
# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class WordSplitter:
    """Finds word boundaries in a batch of texts.

    Character classes depend on the Unicode version, so each character is classified with the
    `tokenizers` library on first use and the result is cached.
    """

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def starts(self, texts: Sequence[str]) -> np.ndarray:
        """Return a mask of the characters that start a word in the concatenated texts."""
        # Two padding characters, each treated as a separate text, keep lookahead in bounds.
        code_points = np.frombuffer(
            "".join([*texts, "  "]).encode("utf-32-le"), np.uint32
        )
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[offsets([*map(len, texts), 1])] = True
        classes = self._classify(code_points)

        is_word_start = is_text_start.copy()
        is_word_start[1:] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_text_start[1:]
        )
        is_word_start[:-1] |= is_last_whitespace
        is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~is_text_start[matches + i]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:-2]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(code_points)
        unknown = np.flatnonzero(classes == UNKNOWN)
        for code_point in np.unique(code_points[unknown]).tolist():
            self._kinds[code_point] = self._ask(chr(code_point))
        classes[unknown] = self._kinds[code_points[unknown]]
        return classes

    def _ask(self, character: str) -> int:
        for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!")):
            if len(self._library.pre_tokenize_str(example + character)) == 1:
                return char_class
        return BLANK
