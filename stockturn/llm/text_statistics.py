"""Per-document text statistics and the derived features used by the quality models."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockturn.llm.corpus import text_bytes
from stockturn.llm.learning import resolve_labels, sample_rows
from stockturn.llm.words import NON_SPACE, Words, chunk_texts, mix64, window_hashes

# The byte values counted for each column. A code point is counted once, at its leading byte.
CHARACTER_CLASSES = {
    "word_chars": bytes(n for n in range(256) if NON_SPACE[n] and not 0x80 <= n < 0xC0),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = (
    "n_words",
    *CHARACTER_CLASSES,
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
SHORT_WORD_BYTES = 3
REPEAT_NGRAM_SIZE = 3

FEATURE_EXPRESSIONS = {
    "log_words": "log10(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute `COUNT_COLUMNS` and `FEATURE_EXPRESSIONS` for each row's `text`.

    The output also includes `doc_id` and `passthrough_cols`. Words are split on ASCII whitespace.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in trigrams that occur more than once in the text. All values
    are zero for null or blank text.
    """
    texts_df = docs.select("doc_id", *passthrough_cols, text_bytes().alias("text"))
    schema = (
        texts_df.drop("text")
        .withColumns(dict.fromkeys(COUNT_COLUMNS, lit(None).cast("long")))
        .schema
    )

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                _compute_counts(chunk)
                for chunk in chunk_texts(batch["text"].to_pylist())
            ]
            columns = {name: batch[name] for name in ("doc_id", *passthrough_cols)}
            counts = {
                name: np.concatenate([part[name] for part in parts])
                for name in COUNT_COLUMNS
            }
            yield pa.record_batch(columns | counts)

    features = {
        name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()
    }
    return texts_df.mapInArrow(compute_batch_counts, schema).withColumns(features)


def sample_quality_examples(
    statistics: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and targets (`quality` is 1) for up to `max_examples` labelled documents."""
    resolved_labels = resolve_labels(labels, "doc_id", "quality")
    sample = sample_rows(
        statistics.select("doc_id", *FEATURE_EXPRESSIONS).join(
            resolved_labels, "doc_id"
        ),
        max_examples,
    )
    features = np.column_stack(
        [sample[name].to_numpy() for name in FEATURE_EXPRESSIONS]
    )
    return features, sample["label"].to_numpy()


def _compute_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts)
    doc_indices = words.owners()
    is_short = words.lengths <= SHORT_WORD_BYTES
    byte_arrays = (np.frombuffer(text, np.uint8) for text in texts)
    byte_counts = np.stack(
        [np.bincount(byte_array, minlength=256) for byte_array in byte_arrays]
    )
    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        name: byte_counts[:, list(values)].sum(axis=1)
        for name, values in CHARACTER_CLASSES.items()
    } | {
        "n_words": words.counts,
        "n_short_words": np.bincount(doc_indices[is_short], minlength=len(texts)),
        "n_repeat_words": np.bincount(
            doc_indices[_mark_repeated_words(words, doc_indices)], minlength=len(texts)
        ),
        "n_lines": np.array([len(lines) for lines in lines_by_doc]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc]
        ),
    }


def _mark_repeated_words(words: Words, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same document."""
    keys = window_hashes(words.hashes(), REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(
        doc_indices[: len(keys)] == doc_indices[REPEAT_NGRAM_SIZE - 1 :]
    )
    keys = (
        keys[starts]
        + mix64(np.arange(len(words.counts), dtype=np.uint64))[doc_indices[starts]]
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_NGRAM_SIZE)
    ] = True
    return is_repeated
