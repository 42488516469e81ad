"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockturn.llm.words import Words

ID_BYTES = 4
# Memory budget per task for the word cache, and Python's overhead per cache entry.
CACHE_BYTES = 96 * 2**20
ENTRY_BYTES = 120

# Matches a word ending in a Latin letter followed by a full stop or comma.
_BEFORE_MARK = re.compile(".*[a-zà-öø-ÿß][.,]")


class Encoder:
    """Encodes UTF-8 texts as token ids, packed into `bytes` as unsigned 32-bit integers.

    With `by_word`, each distinct word is encoded once and cached, which is several times faster.
    This is only correct for a tokenizer that lowercases, drops whitespace, and pre-tokenizes each
    run of letters as a separate word.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        # Each task has one core, so the library's threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _WordIdCache(self.tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self.by_word:
            return [
                _encode(self.tokenizer, text.decode(errors="replace")) for text in texts
            ]
        words = Words(texts)
        dict_encoded = words.spellings().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([self.known[word] for word in unique_words], pa.binary())
        ids_by_text = pa.ListArray.from_arrays(
            words.bounds, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


class _WordIdCache(dict):
    """A lazily populated cache of token ids by word, cleared when it exceeds `CACHE_BYTES`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spent = 0

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word.isalpha() and word.islower():
            ids = array(
                "I", [token.id for token in self.model.tokenize(text)]
            ).tobytes()
        elif word.isalpha():
            ids = self[word.lower()]
        elif _BEFORE_MARK.fullmatch(text):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = _encode(self.tokenizer, text)
        if self.spent > CACHE_BYTES:
            self.clear()
            self.spent = 0
        self.spent += len(word) + len(ids) + ENTRY_BYTES
        self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return array("I", encoding.ids).tobytes()
