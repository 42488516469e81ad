"""Test that packing follows the sum-of-squares rule, needs little padding and is lossless."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockturn.llm import queries, tokenizing
from stockturn.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    explode_pieces,
    pack_documents,
)
from stockturn.llm.tokenizing import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_exact_cover(pieces, docs, tokenizer_path, capacity):
    """Assert that pieces cover each token of the (doc_id, text) pairs once, with no sequence gaps."""
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    encode = Tokenizer.from_file(tokenizer_path).encode
    for doc_id, text in docs:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and 0 < len(ids) == piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected and max(sequence_lengths.values()) <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_level_minimizes_sum_of_squares(counts, length):
    packer = SumOfSquaresPacker(10, 100, 1)
    packer.counts[1:10] = counts

    def compute_placement_cost(level):
        new_counts = packer.counts.copy()
        new_counts[level] -= 1
        new_counts[level + length] += 1
        return (new_counts[1:10] ** 2).sum(), -level

    feasible_levels = [
        level for level in range(11 - length) if level == 0 or packer.counts[level]
    ]
    assert packer.best_level(length) == min(feasible_levels, key=compute_placement_cost)


@pytest.mark.parametrize("min_fragment, max_open", [(100, 1_000), (1, 5)])
def test_utilization_is_high_with_whole_documents_or_few_open_windows(
    min_fragment, max_open
):
    rng = random.Random(0)
    packer = SumOfSquaresPacker(100, max_open, min_fragment)
    sizes = [rng.randint(1, 80) for _ in range(5_000)]

    def generate_pieces():
        for n, size in enumerate(sizes):
            assert packer.open <= max_open
            yield Piece(n, size, 0, bytes(4 * size))

    windows = list(packer.pack(generate_pieces()))
    assert sum(piece.length for window in windows for piece in window) == sum(sizes)
    assert sum(sizes) > 0.99 * 100 * len(windows)
    assert min_fragment == 1 or sum(map(len, windows)) == len(sizes)


def test_per_word_encoding_matches_full_text_encoding_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    tokenizer_json = Tokenizer.from_file(tokenizer_file()).to_str()
    word_encoder = Encoder(tokenizer_json, by_word=True)
    text_encoder = Encoder(tokenizer_json, by_word=False)
    rng, alphabet = random.Random(0), [*"".join(EDGE_CASE_TEXTS[1:]), *"J\u030céß×\x85"]
    alphabet += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        *[". ", ", ", ".", " Word"] * 4,
    ]
    for _ in range(300):
        texts = ["".join(rng.choices(alphabet, k=30)).encode() for _ in range(3)]
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packing_preserves_all_tokens_of_edge_case_rows(spark, name, by_word):
    rows = make_edge_case_rows(30_000)
    tokenizer_path = tokenizer_file(name)
    docs = with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2)
    sequences_df = pack_documents(
        docs, tokenizer_path, 1, capacity=96, by_word=by_word, min_fragment=4
    )
    assert_exact_cover(
        explode_pieces(sequences_df).collect(),
        [row[:2] for row in rows],
        tokenizer_path,
        96,
    )


@pytest.mark.parametrize(
    "texts, sizes", [([], []), (["a a a"], [(4, 4)]), (["a a"], [(3, 16)])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, texts, sizes):
    packed = pack_documents(
        documents(spark, texts), tokenizer_file(), 1, capacity=16
    ).collect()
    assert [(row.n_tokens, len(row.ids) // 4) for row in packed] == sizes


def test_manifest_covers_sample_corpus_with_little_padding(spark, datasets):
    docs = [
        tuple(row.values())
        for row in read_rows(datasets["sf0.001"], "documents").values()
    ]
    pieces = queries.packing_manifest(
        create_documents_df(spark, docs).coalesce(1)
    ).collect()
    assert_exact_cover(pieces, [row[:2] for row in docs], tokenizer_file(), 2048)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(sequence_ids)
    query_rows = queries.packed_pieces(spark, datasets["sf0.001"]).collect()
    assert sorted(map(tuple, query_rows)) == sorted(piece[:-1] for piece in pieces)
