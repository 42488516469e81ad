"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

The directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Text models
are trained on a subset of the document folds. Results flag the remaining folds as `held_out` so
they can be used to evaluate accuracy.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
)

from stockturn.llm.byte_pairs import decode_ids, encode_texts, read_tokenizer
from stockturn.llm.collocations import mine_collocations
from stockturn.llm.corpus import fold, read_corpus, text_bytes
from stockturn.llm.fingerprints import compare_versions, format_fingerprint
from stockturn.llm.language_model import score_texts, train_language_model
from stockturn.llm.mixing import Source, plan_mix
from stockturn.llm.near_duplicates import group_near_duplicates
from stockturn.llm.packing import explode_pieces, pack_documents
from stockturn.llm.quality_rules import apply_quality_rules
from stockturn.llm.repeat_tree import find_all_repeat_groups
from stockturn.llm.repeats import remove_repeats
from stockturn.llm.site_quality import score_quality
from stockturn.llm.toxicity import score_toxicity, train_toxicity
from stockturn.llm.url_filter import UrlRule, classify_urls, train_url_model
from stockturn.llm.vector_codes import encode_vectors, train_codebooks
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize

BYTE_PAIR_FILE = "byte_bpe_50k.json"
# This tokenizer discards whitespace, so words can be encoded independently.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = fold(7) == 2
    scores = score_texts(docs, train_language_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes and spans removed per document by 200-byte substring deduplication."""
    n_bytes = length(text_bytes("document.text")).cast("long")
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all occurrences of every maximal repeat of at least 200 bytes."""
    return find_all_repeat_groups(read_corpus(spark, data_dir, "documents"))


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, with `source` as host, `lang` as path."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir)
    scores = score_quality(docs, labels, host=col("source"), path=col("lang"))
    return scores.select(
        "doc_id", "kept", "score", *scores.columns[1:-2], _is_held_out()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and apply its language's rejection threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    return (
        score_toxicity(docs, train_toxicity(docs, training_labels(spark, data_dir)))
        .withColumn("doc_id", col("document.doc_id"))
        .withColumn("predicted", expr("int(score >= 0.5)"))
        .select("doc_id", _is_held_out(), "score", "predicted", "threshold", "rejected")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return packing_manifest(read_corpus(spark, data_dir, "documents")).drop("ids")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and the base or learned rule that rejects it, if any."""
    results = apply_quality_rules(
        read_corpus(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return group_near_duplicates(read_corpus(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix using `source_weights`."""
    plan = plan_mix(read_corpus(spark, data_dir, "documents"), source_weights)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "quota",
        "block",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, its quantization error and its label's total error."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    encoded = materialize(
        encode_vectors(embeddings, codebooks).select(
            "row.vec_id", "row.label", "code", "error"
        )
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, "label", nulls_match=True).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    tokenizer = read_tokenizer(_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir))
    return encode_texts(read_corpus(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language by association score."""
    return mine_collocations(read_corpus(spark, data_dir, "documents"))


def url_filter_results(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model fit on `labelled_urls`."""
    classified = classify_urls(pages, train_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def version_report(versions: DataFrame) -> DataFrame:
    """Fingerprint each `text` and compare it with its `edited` version and `next_text`."""
    edited = col("versions")[0]
    next_doc = col("versions")[1]
    return compare_versions(versions, "text", "edited", "next_text").select(
        "document.doc_id",
        length(coalesce("document.text", lit(""))).cast("long").alias("n_chars"),
        sha2(text_bytes("document.edited"), 256).alias("edited_sha256"),
        format_fingerprint(col("fingerprint")).alias("fingerprint"),
        format_fingerprint(edited.fingerprint).alias("edited_fingerprint"),
        edited.likeness.alias("near_edited"),
        next_doc.likeness.alias("near_next"),
        size(edited.difference.removed).alias("paragraphs_removed"),
        size(edited.difference.added).alias("paragraphs_added"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels (four of five folds)."""
    return read_corpus(spark, data_dir, "labels").where(~_is_held_out())


def source_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign weights to the sources by cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return one row per piece with its token ids and their checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = explode_pieces(
        pack_documents(docs, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    )
    placement_cols = ("doc_tokens", "sequence_id", "offset", "copy_id")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (fold(5) == 0).alias("held_out")
