"""Compress vectors to one byte per subvector using integer-only product quantisation.

Following Jégou, Douze and Schmid (PAMI 2011), a vector is split into subvectors, and each is
replaced by the index of the nearest centroid in its codebook. Distances and sums are exact (see
`exact_products`), so codes and codebooks are deterministic across clusters and partitionings.

Training scans the vectors once per iteration and never shuffles them. Each task emits one partial
sum per codebook component, and only the aggregated totals are collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrow_udf, asc_nulls_last, col, struct

from stockturn.llm.exact_products import exact_product, find_nearest_centroids

# Approximate number of components or distances that a task processes at a time.
BLOCK_CELLS = 1 << 19
# Codebooks are serialised to every task, so their total number of components is capped.
MAX_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids of shape (subvector, centroid, dimension), with x as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return a version fingerprint: the SHA-256 of the comma-separated decimal components."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale finite vectors to integers, zero-pad and split to (subvector, row, dimension)."""
        parts, _, width = self.entries.shape
        lengths = pc.list_value_length(vectors).to_numpy()
        if lengths.max(initial=0) > parts * width:
            raise ValueError(
                f"these codebooks are for at most {parts * width} components"
            )
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        if np.abs(scaled).max(initial=0) >= 2.0**40:
            raise OverflowError(
                "scaled components must fit 40 bits; use a smaller scale"
            )
        padded = np.zeros((len(vectors), parts * width), np.int64)
        padded[np.arange(parts * width) < lengths[:, None]] = scaled
        return np.ascontiguousarray(
            padded.reshape(len(vectors), parts, width).swapaxes(0, 1)
        )

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Apply `cut` in blocks to bound the size of the vector-to-centroid distance matrix."""
        parts, entries, width = self.entries.shape
        size = max(BLOCK_CELLS // (parts * max(entries, width, 1)), 1)
        return (
            self.cut(vectors.slice(start, size))
            for start in range(0, len(vectors), size)
        )


def train_codebooks(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    iterations: int = 6,
    scale: int = 4096,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> Codebooks:
    """Fit one codebook per subvector on all valid vectors using k-means (Lloyd's algorithm).

    Centroids are initialised from the vectors with the lowest keys, nulls last and ties broken by
    vector. Each iteration assigns subvectors to their nearest centroid (lowest index on ties) and
    updates each centroid to the floor of its cluster's mean. Empty clusters keep their centroid.

    A vector is invalid if it is null or contains a null, NaN or infinity. Vectors are zero-padded
    to the maximum length, rounded up to a multiple of `parts`. Rows are not deduplicated. With
    fewer vectors than `entries`, each codebook has one centroid per vector and may be empty.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("there must be at least one part, and from 1 to 256 entries")
    valid_df = df.where(_is_valid_vector(vector_col)).select(
        col(key_col).alias("key"), _as_double_array(vector_col)
    )
    max_dim = valid_df.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max_dim // parts)
    if parts * entries * width > MAX_COMPONENTS:
        raise ValueError(
            f"codebooks for {max_dim} components are too large; use fewer entries"
        )
    seeds = (
        valid_df.orderBy(asc_nulls_last("key"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    empty_codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    codebooks = replace(
        empty_codebooks, entries=empty_codebooks.cut(seeds.combine_chunks())
    )
    for _ in range(iterations if codebooks.entries.size else 0):
        centroids = _compute_centroids(valid_df.select("vector"), codebooks)
        if np.array_equal(centroids, codebooks.entries):
            break
        codebooks = replace(codebooks, entries=centroids)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Return each row with a valid vector as the struct `row`, along with its `code` and `error`.

    The code has one byte per subvector, and the error is the squared distance between the scaled
    vector and its assigned centroids. Rows are encoded independently, regardless of the names or
    values of their other columns. Empty input produces empty output.
    """

    @arrow_udf("code binary, errors array<long>")
    def encode(vectors: pa.Array) -> pa.Array:
        nearest = [
            find_nearest_centroids(block, codebooks.entries)
            for block in codebooks.blocks(vectors)
        ]
        codes, errors = (
            np.concatenate(column, axis=1).T.ravel() for column in zip(*nearest)
        )
        offsets = np.arange(0, len(codes) + 1, len(codebooks.entries), dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes.astype(np.uint8))]
        code_array = pa.Array.from_buffers(pa.binary(), len(vectors), buffers)
        error_array = pa.ListArray.from_arrays(offsets, errors)
        return pa.StructArray.from_arrays([code_array, error_array], ["code", "errors"])

    return (
        df.where(_is_valid_vector(vector_col))
        .select(
            struct("*").alias("row"),
            encode(_as_double_array(vector_col)).alias("coded"),
        )
        .selectExpr(
            "row", "coded.code", "aggregate(coded.errors, 0L, (a, b) -> a + b) AS error"
        )
    )


def decode_vectors(code_col: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct vectors from their codes, including padding. A null code decodes to null."""
    part_ids = np.arange(len(codebooks.entries))

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        def reconstruct(code: bytes) -> np.ndarray:
            return (
                codebooks.entries[part_ids, np.frombuffer(code, np.uint8)].ravel()
                / codebooks.scale
            )

        return pa.array(
            [code and reconstruct(code) for code in codes.to_pylist()],
            pa.list_(pa.float64()),
        )

    return decode(code_col)


def _as_double_array(vector_col: str) -> Column:
    return col(vector_col).cast("array<double>").alias("vector")


def _is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is finite. Nulls fail too, as `array_contains` then returns null."""
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(col(vector_col).cast("array<double>"), float(value))
        for value in ("nan", "inf", "-inf")
    )
    return ~(has_nan | has_pos_inf | has_neg_inf)


def _compute_centroids(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Return the updated centroids after one k-means iteration over all vectors."""
    parts, entries, width = codebooks.entries.shape
    shape = (parts, entries, width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            for block in codebooks.blocks(batch["vector"]):
                assignments, _ = find_nearest_centroids(block, codebooks.entries)
                one_hot = (
                    assignments[:, None, :] == np.arange(entries)[:, None]
                ).astype(np.int64)
                sums[..., :-1] += exact_product(one_hot, block).astype(object)
                sums[..., -1] += one_hot.sum(axis=-1).astype(object)
        cells = np.flatnonzero(sums)
        totals = pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": cells, "total": totals})

    partial_sums = vectors.mapInArrow(sum_partition, "cell long, total decimal(38,0)")
    aggregated = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, object)
    totals.ravel()[aggregated["cell"].to_numpy()] = [
        int(total) for total in aggregated["total"].to_pylist()
    ]
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(
        counts > 0, sums // np.maximum(counts, 1), codebooks.entries
    ).astype(np.int64)
