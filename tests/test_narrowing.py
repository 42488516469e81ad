"""Tests that prefiltering keeps all matching rows for any key type and reads few extra rows."""

from __future__ import annotations

from datetime import date

import pytest

from stockturn.operators.ledgers import join_purchase_dates
from stockturn.primitives import narrowing
from stockturn.primitives.narrowing import KeyFilter, prefilter_by_keys
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_final_plan,
    make_df,
    rows_moved,
    settings,
)


@pytest.mark.parametrize(
    "wanted_type, staged_type",
    [
        ("int", "bigint"),
        ("bigint", "smallint"),
        ("decimal(20,0)", "bigint"),
        ("decimal(9,2)", "decimal(9,2)"),
        ("double", "int"),
        ("string", "bigint"),
        ("string", "string"),
    ],
)
def test_purchase_dates_match_with_and_without_broadcast(
    spark, wanted_type, staged_type
):
    orders_df = spark.range(0, 700, 7).selectExpr(
        f"CAST(id AS {wanted_type}) source_order_id", "id"
    )
    staging_df = spark.range(2_000).selectExpr(
        f"CAST(id AS {staged_type}) source_order_id", "DATE '2025-01-02' purchase_date"
    )
    for conf in ({}, NO_BROADCAST_CONF):
        with settings(spark, conf):
            joined_df = join_purchase_dates(orders_df, staging_df).select(
                "id", "purchase_date"
            )
            assert_same_rows(
                joined_df, [(n, date(2025, 1, 2)) for n in range(0, 700, 7)]
            )


@pytest.mark.parametrize(
    "keys",
    [
        [
            "-9223372036854775808L",
            "9223372036854775807L",
            "9223372036854775806L",
            "0L",
            "NULL",
        ],
        ["''", "'a\\'b'", "'\\\\'", "'é\U0001f514'", "'\\uffee'"],
        # Synthetic test bytes that are not valid UTF-8.
        ["string(X'FF')", "'a'"],
        ["bigint(NULL)"],
    ],
)
def test_prefilter_handles_edge_case_keys(spark, tmp_path, keys):
    spark.sql(f"SELECT explode(array({', '.join(keys)})) AS id").write.parquet(
        f"{tmp_path}/keys"
    )
    df = spark.read.parquet(f"{tmp_path}/keys")
    with settings(spark, NO_BROADCAST_CONF):
        assert prefilter_by_keys(df, df, "id").count() == sum(
            "NULL" not in key for key in keys
        )


def test_prefilter_keeps_all_matching_rows_and_skips_other_files(spark, tmp_path):
    spark.range(100_000, numPartitions=10).write.parquet(str(tmp_path / "history"))
    history_df = spark.read.parquet(str(tmp_path / "history"))
    expected_ids = range(95_000, 99_000, 2)
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        rows = prefilter_by_keys(
            history_df, spark.range(95_000, 99_000, 2), "id"
        ).collect()
    assert set(expected_ids) <= {row.id for row in rows} and len(rows) < 1.01 * len(
        expected_ids
    )
    assert metrics["read"] < 20_000


def test_outlier_keys_get_separate_ranges(spark):
    recent_keys = range(10**12, 10**12 + 5_000)
    keys = [(key,) for key in [*recent_keys, 7, 10**12 - 10**6, 2**62]]
    key_filter = KeyFilter.of(make_df(spark, "id bigint", keys), "id")
    assert len(key_filter.ranges) <= narrowing.MAX_RANGES
    assert (
        sum(high - low + 1 for low, high in key_filter.ranges)
        == key_filter.count
        == len(keys)
    )


def test_filter_size_scales_with_key_count_up_to_limit(spark, monkeypatch):
    def make_hashed_ids(count):
        return spark.range(count).selectExpr("xxhash64(id) AS id")

    history_df = make_hashed_ids(400_000)
    with settings(spark, NO_BROADCAST_CONF):
        for count in (1_000, 200_000):
            assert (
                count
                <= prefilter_by_keys(history_df, make_hashed_ids(count), "id").count()
                < count + 1_500
            )
        monkeypatch.setattr(narrowing, "MAX_BLOCKS", 4)
        assert "Broadcast" not in get_final_plan(
            prefilter_by_keys(make_hashed_ids(9), make_hashed_ids(1_000), "id")
        )


def test_large_filter_is_built_only_for_much_larger_table(spark):
    def make_hashed_ids(count):
        return spark.range(count).selectExpr("xxhash64(id) AS id")

    key_filter = KeyFilter.of(make_hashed_ids(600_000), "id")
    with rows_moved(spark) as metrics:
        assert key_filter.sieve(make_hashed_ids(900_000)).count() >= 600_000
    assert metrics["bytes_returned"] < 200_000
    assert 600_000 <= key_filter.sieve(make_hashed_ids(12_000_000)).count() < 650_000
