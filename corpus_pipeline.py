"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns, including
extra columns with arbitrary names. No stage truncates long texts, and every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockturn.llm.corpus import read_corpus, tune_for_text
from stockturn.llm.mixing import mix_documents
from stockturn.llm.near_duplicates import remove_near_duplicates
from stockturn.llm.queries import packing_manifest, source_weights, training_labels
from stockturn.llm.repeats import deduplicate_substrings
from stockturn.llm.toxicity import train_toxicity, remove_toxic_documents
from stockturn.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the dataset's labels and drop the documents it flags.

    Null text is scored as empty text, and a null language uses the default threshold. Documents
    scoring at or above the threshold are dropped. Duplicate rows are all kept or all dropped.
    """
    return remove_toxic_documents(
        docs, train_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Rows with null or blank text, or with a null id, never match other documents. Identical rows
    with a non-null id are deduplicated to one row.
    """
    tune_for_text(spark)
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every remaining substring of at least 200 bytes that occurs more than once.

    No rows are dropped, and null and empty texts are unchanged. Duplicate rows count as separate
    occurrences.
    """
    tune_for_text(spark)
    return deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights, then shuffle them.

    Null and blank texts are dropped, and a null source is treated as its own source. Duplicate
    rows count separately. Ties between sources are broken by name, in ascending order.
    """
    tune_for_text(spark)
    return mix_documents(docs, source_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack their chunks into 2048-token sequences.

    Null or empty text yields a single end token. Every row is packed regardless of its id, and
    each chunk is uniquely identified by `copy_id` and `start`.
    """
    tune_for_text(spark)
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
