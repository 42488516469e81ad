"""Test BPE encoding and decoding against `tokenizers` and a naive reference implementation."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockturn.llm import byte_pairs, queries
from stockturn.llm.byte_pairs import (
    BytePairModel,
    TextEncoder,
    decode_ids,
    encode_texts,
    read_tokenizer,
)
from stockturn.llm.word_trie import Merges
from tests.llm.corpora import (
    create_documents_df,
    documents,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df

FRAGMENTS = [
    *"'''   \n\t\r\xa0\u2003\x85\x1c\x00astdmSé1٣!<😀",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_PAIR_FILE)


@pytest.fixture(scope="module")
def model(path):
    return read_tokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(model):
    return TextEncoder(model)


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def reference_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_reference_with_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    words = {bytes(word) for size in range(10) for word in product(b"ab", repeat=size)}
    table = Merges(merges)
    actual = {
        word: [table.spellings[i] for i in ids] for word, ids in table.encode(words)
    }
    assert actual == {word: reference_merge(word, merges) for word in words}


def test_shared_prefix_is_encoded_once(model):
    table = Merges(model.merges)
    prefix = b" internationalisation"
    assert (
        len(dict(table.encode({prefix + bytes([suffix]) for suffix in b"abcdefgh"})))
        == 8
    )
    cache_stats = table._endings.cache_info()
    assert cache_stats.hits + cache_stats.misses == len(prefix) + 8


@example_settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_batch_encoding_matches_library(encoder, library, texts):
    assert encoder.encode(texts).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_pretokenization_matches_library_across_unicode_blocks(encoder, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x34000, 17),
        0x10FFFF,
    ]
    text = "".join(f"a{chr(code)}1 {chr(code)}'s" for code in code_points)
    assert encoder.encode([text]).to_pylist() == [encode_with_library(library, text)]


def test_cache_eviction_does_not_change_encoding(model, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHE_BYTES", 0)
    uncached_encoder = TextEncoder(model)
    text = "the same<|endoftext|> the same"
    for _ in range(3):
        assert uncached_encoder.encode([text]).to_pylist() == [
            encode_with_library(library, text)
        ]


def test_edge_case_rows_round_trip_without_truncation(spark, model, library):
    long_word_rows = [
        (30, "ab" * 100_000, None, None, 0),
        (31, "ab" * 100_000 + "c " * 9, None, None, 0),
    ]
    rows = make_edge_case_rows() + long_word_rows
    encoded_df = encode_texts(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    actual = encoded_df.withColumn("text", decode_ids("ids", model)).collect()
    assert_same_rows(
        [(row.doc_id, tuple(row.ids), row.text) for row in actual],
        [
            (doc_id, tuple(encode_with_library(library, text)), text or "")
            for doc_id, text, *_ in rows
        ],
    )
    assert encode_texts(documents(spark, []), model).count() == 0
    # Synthetic input: the byte 0xFF is not valid UTF-8.
    invalid_utf8_df = encode_texts(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), model
    )
    assert invalid_utf8_df.first().ids == encode_with_library(library, "a\ufffd")


def test_decoding_arbitrary_ids_matches_library(spark, model, library):
    rng = random.Random(0)
    id_pool = [*range(94, 188), 50_256, 50_257, 99_999, *rng.sample(range(50_000), 100)]
    id_lists = [rng.choices(id_pool, k=rng.randrange(9)) for _ in range(500)]
    df = make_df(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        None,
        "a",
    ]
    assert_same_rows(
        df.select(decode_ids("ids", model)), [(text,) for text in expected]
    )


def test_query_matches_library_without_shuffle(spark, datasets, library):
    def build_expected_row(row):
        ids = encode_with_library(library, row["text"])
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
        )

    actual_df = queries.token_round_trips(spark, datasets["sf0.01"])
    assert_same_rows(
        actual_df,
        map(build_expected_row, read_rows(datasets["sf0.01"], "documents").values()),
    )
    assert "Exchange" not in get_final_plan(actual_df)


def test_rejects_unsupported_tokenizers(model):
    with pytest.raises(ValueError, match="byte-level|not supported"):
        read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
        )
    with pytest.raises(ValueError, match="later merge"):
        BytePairModel(model.ids, [(b"t", b"he"), (b"h", b"e")], {})
