"""Tests for product quantisation against a reference using arbitrary-precision Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from stockturn.llm import queries
from stockturn.llm.exact_products import (
    exact_product,
    limb_bits,
    find_nearest_centroids,
    split_limbs,
)
from stockturn.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, make_df, settings

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_query_rows(rows, num_subspaces=8, num_centroids=16, iterations=6):
    """Compute the expected `vector_codes` query rows from (id, vector, label) tuples."""
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows = [row for row in valid_rows if all(map(math.isfinite, row[1]))]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = -(-max((len(row[1]) for row in valid_rows), default=0) // num_subspaces)
    int_vectors = [
        [math.floor(4096 * x) for x in row[1]] + [0] * width * num_subspaces
        for row in valid_rows
    ]
    codebook_values, codes, errors = [], [""] * len(valid_rows), [0] * len(valid_rows)
    for subspace in range(num_subspaces):
        points = [
            vector[subspace * width : (subspace + 1) * width] for vector in int_vectors
        ]
        codebook = points[:num_centroids]
        for iteration in range(iterations + 1):
            assignments = [
                min(
                    (sum((x - y) ** 2 for x, y in zip(point, centroid)), n)
                    for n, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for cluster_id in {n for _, n in assignments if iteration < iterations}:
                cluster_points = [
                    point
                    for point, (_, n) in zip(points, assignments)
                    if n == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(column) // len(cluster_points)
                    for column in zip(*cluster_points)
                ]
        codebook_values += [
            str(component) for centroid in codebook for component in centroid
        ]
        codes = [f"{code}{n:02x}" for code, (_, n) in zip(codes, assignments)]
        errors = [error + distance for error, (distance, _) in zip(errors, assignments)]
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    return [
        (row[0], *encoded, error_by_label[row[2]], digest)
        for row, *encoded in zip(valid_rows, codes, errors)
    ]


def query(spark, tmp_path, rows, partitions=3):
    df = make_df(spark, EMBEDDING_SCHEMA, rows).withColumns(
        dict.fromkeys(("row", "code", "coded", "error", "key", "vector"), lit("clash"))
    )
    df.repartition(partitions).write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.vector_codes(spark, str(tmp_path))


def random_rows(count, spread, centre=0, size=16):
    rng = random.Random(count)
    vectors = (
        [centre + rng.uniform(-spread, spread) for _ in range(size)]
        for _ in range(count)
    )
    return [
        (-n, vector, rng.choice([1, 1, 2, None])) for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("terms", [1, 8, 9, 5_000])
@pytest.mark.parametrize("bits", [3, 26, 29, 63])
def test_products_are_exact_and_limbs_fit_float_precision(terms, bits):
    rng = np.random.default_rng(terms)
    left, right = (rng.integers(-(2**bits), 2**bits - 1, (terms, 5)) for _ in range(2))
    left[:, 0], right[:, 0], left[:, 1] = 2**bits - 1, 2**bits - 1, -(2**bits)
    expected = left.T.astype(object) @ right.astype(object)
    assert ((exact_product(left.T, right).astype(object) - expected) % 2**64 == 0).all()
    max_limb = max(
        int(np.abs(limb).max()) for limb in split_limbs(left, limb_bits(terms))
    )
    assert terms * max_limb**2 < 2**53


def test_distinguishes_distances_beyond_float_precision():
    offset = 2**30
    centroids = np.array([[[-offset, 2], [-offset, 1], [-offset, -1]]])
    nearest, distance = find_nearest_centroids(np.array([[[offset, 0]]]), centroids)
    assert (nearest.item(), distance.item()) == (1, 2**62 + 1)
    with pytest.raises(OverflowError):
        find_nearest_centroids(np.array([[[4 * offset, 0]]]), centroids)


def test_query_matches_reference_on_sample_data(spark, datasets):
    rows = pq.read_table(f"{datasets['sf0.01']}/embeddings.parquet").to_pylist()
    expected = reference_query_rows(
        [(row["vec_id"], row["embedding"], row["label"]) for row in rows]
    )
    assert_same_rows(queries.vector_codes(spark, datasets["sf0.01"]), expected)


EDGE_CASE_ROWS = [
    (1, None, 1),
    (2, [0.5, None] * 8, 1),
    *((3, [0.5] * 15 + [float(value)], 2) for value in ("nan", "inf", "-inf")),
    (None, [-1e-9] * 16, None),
    (4, [], 2),
    (5, [0.25] * 17, None),
    *[(-99, [0.125] * 16, 3)] * 3,
]
CASES = {
    "odd rows": EDGE_CASE_ROWS + random_rows(40, 1),
    "several limbs": random_rows(60, 5_000, centre=1e6),
    "ties everywhere": [(n, [n % 3 / 4096] * 8, 0) for n in range(50)],
    "fewer vectors than entries": random_rows(5, 1),
    "one long vector": random_rows(1, 1, size=20_000),
    "only empty vectors": [(1, [], 1), (2, [], None)],
    "nothing usable": EDGE_CASE_ROWS[:5],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_on_edge_cases(spark, tmp_path, case):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(
            query(spark, tmp_path, CASES[case]), reference_query_rows(CASES[case])
        )


def test_reported_error_matches_reconstruction_error(spark):
    df = make_df(spark, EMBEDDING_SCHEMA, random_rows(300, 1))
    codebooks = train_codebooks(df, parts=4, entries=200, iterations=2)
    round_trip_df = encode_vectors(df, codebooks).withColumn(
        "back", decode_vectors("code", codebooks)
    )
    for result in round_trip_df.collect():
        residuals = (
            np.floor(np.array(result.row.embedding) * 4096)
            - np.array(result.back) * 4096
        )
        assert len(result.code) == 4 and result.error == (residuals**2).sum()
    assert (
        df.select(decode_vectors(lit(None).cast("binary"), codebooks)).first()[0]
        is None
    )
