"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockturn.llm.corpus import tune_for_text
from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "One\u00a0WORD\u2003still\x1cone",
    "ÄÖ äö İ ΟΔΟΣ e\u0301 \u0301x 😀 \x00 nul\x00l",
    "it's <|endoftext|> 12\r\n\r\nit's <|endoftext|> 12\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document score kept size version bucket start length row word count host path rule verdict "
    "label copies shard fingerprint versions ranges cut node ids first rejected threshold"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeilnorsté", k=rng.randint(2, 6)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(
        spark, [(n, text, "en", f"s{n % 3}", 0) for n, text in enumerate(texts)]
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples matching `DOCUMENT_SCHEMA`."""
    return make_df(tune_for_text(spark), DOCUMENT_SCHEMA, rows)


def make_edge_case_rows(long_words: int = 300_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, nulls in every column and a duplicate."""
    rows = [(n, text, "en", "a", None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (21, generate_text(21, 80), None, None, 5)
    long_row = (20, generate_text(20, long_words), "de", "b", 1)
    return [
        *rows,
        long_row,
        duplicate_row,
        duplicate_row,
        (None, generate_text(22, 60), "en", "a", 7),
        (None,) * 5,
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, quality, toxic) tuples."""
    return make_df(spark, "doc_id bigint, quality int, toxic int", rows)


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words in pure Python, as a reference implementation."""
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def read_rows(data_dir: str, table: str) -> dict[int, dict]:
    """Read a sample table into a dict of rows keyed by `doc_id`."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def run_duckdb_query(
    query: str, table: pa.Table, table_name: str = "documents"
) -> pa.Table:
    """Run a query against one Arrow table in an in-process DuckDB."""
    with duckdb.connect() as connection:
        connection.register(table_name, table)
        return connection.sql(query).to_arrow_table()
