"""Tests for array-based word tokenisation and bounded sampling of classifier training data."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from stockturn.llm.learning import sample_rows, sample_within_bytes
from stockturn.llm.words import Words, chunk_texts

TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"A", b"\0", b"abcdefgh", b" ", b"\x0b"])).map(
        b"".join
    )
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    words = Words(texts, lower=True)
    expected = [word for text in texts for word in text.lower().split()]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_chunking_preserves_text_boundaries_and_order():
    texts = [b"aaaaaa", b"", b"b", b"cc", b"d"]
    assert list(chunk_texts(texts, 4)) == [[b"aaaaaa"], [b"", b"b", b"cc"], [b"d"]]


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    sizes_df = spark.range(5_000).selectExpr("id", "id % 100 AS n_bytes")
    sample = sample_rows(sizes_df, 50)
    assert len(sample) == 50 and sample.equals(sample_rows(sizes_df.repartition(3), 50))
    sampled_sizes = [
        row.id % 100 for row in sample_within_bytes(sizes_df, 50, 1_000).collect()
    ]
    assert 900 < sum(sampled_sizes) <= 1_000
