"""Tests that batch profiling shuffles each record once and pre-aggregates heavy duplicates."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stockturn.analytics.loads import profile_batches
from stockturn.primitives import hot_keys
from stockturn.queries import audits, audits_sql
from tests.odd_data import write_dataset
from tests.staged_rows import HOT_KEY_LIMITS, generate_staged_rows, make_near_duplicates
from tests.support import assert_same_rows, rows_moved, run_sql

ROWS = 40_000


def test_records_are_shuffled_once(spark):
    columns = (
        "id DIV 20 % 2 AS batch_id",
        "id DIV 20 AS source_order_id",
        "id % 20 AS quantity",
    )
    with rows_moved(spark) as metrics:
        profile = profile_batches(generate_staged_rows(spark, ROWS, *columns)).collect()
    assert_same_rows(
        profile, [(n, ROWS // 2, 0, ROWS // 2, 0, 0, ROWS // 40) for n in (0, 1)]
    )
    assert 0 < metrics["shuffled"] < 2 * ROWS


@pytest.mark.parametrize("order", ["7L", "bigint(NULL)"])
def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, order):
    staging_df = generate_staged_rows(
        spark, ROWS, "id % 2 AS batch_id", f"{order} AS source_order_id"
    )
    with rows_moved(spark) as metrics:
        profile = (
            profile_batches(staging_df).select("batch_id", "reloaded_rows").collect()
        )
    assert_same_rows(profile, [(0, 0), (1, ROWS // 2)])
    assert 0 < metrics["shuffled"] < 100


@pytest.mark.parametrize("limits", HOT_KEY_LIMITS)
def test_compares_all_columns_for_any_hot_key_limits(
    spark, tmp_path, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(hot_keys, name, limit)
    data_dir = write_dataset(tmp_path, {})
    pq.write_table(make_near_duplicates(spark).toArrow(), f"{data_dir}/staging.parquet")
    expected = run_sql(audits_sql.BATCH_LOAD_PROFILE, data_dir)
    assert_same_rows(audits.batch_load_profile(spark, data_dir), expected)
