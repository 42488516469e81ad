"""Tests that staging compaction partitions its shuffle by order, except for hot keys."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from stockturn.operators.repairs import deduplicate_staging
from stockturn.plans.maintenance import compact_staging
from stockturn.primitives import hot_keys
from stockturn.queries import audits, audits_sql
from tests.odd_data import write_dataset
from tests.staged_rows import HOT_KEY_LIMITS, generate_staged_rows, make_near_duplicates
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    rows_moved,
    run_sql,
    settings,
)

ROWS = 40_000


def test_order_address_is_not_shuffled_in_full_for_each_line(spark, warehouse):
    line_exprs = (
        "1L AS batch_id",
        "id DIV 5 AS source_order_id",
        "id % 5 AS source_item_id",
    )
    address_exprs = (
        f"sha2(concat({n}, ':', id DIV 5), 512) AS address{n}" for n in (1, 2, 3)
    )
    with warehouse.publish() as txn:
        txn.append(
            "staging", generate_staged_rows(spark, ROWS, *line_exprs, *address_exprs)
        )
    with rows_moved(spark) as metrics:
        compacted_df = compact_staging(warehouse)
    assert compacted_df.count() == ROWS
    assert 0 < metrics["bytes_shuffled"] < ROWS * 3 * 128


@pytest.mark.parametrize("order", ["7L", "bigint(NULL)"])
def test_hot_order_is_deduplicated_map_side_and_spread_across_partitions(spark, order):
    columns = (
        "1L AS batch_id",
        f"{order} AS source_order_id",
        "id % 2000 AS source_item_id",
    )
    with settings(spark, CLUSTER_LIKE_CONF), rows_moved(spark) as metrics:
        deduped_df = deduplicate_staging(generate_staged_rows(spark, ROWS, *columns))
        copies, partition_ids = zip(
            *deduped_df.select("copies", spark_partition_id()).collect()
        )
    assert copies == (ROWS // 2000,) * 2000
    assert len(set(partition_ids)) > 4
    assert 0 < metrics["shuffled"] < ROWS / 5


@pytest.mark.parametrize("limits", HOT_KEY_LIMITS)
def test_deduplicates_on_all_columns_for_any_hot_key_limits(
    spark, tmp_path, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(hot_keys, name, limit)
    data_dir = write_dataset(tmp_path, {})
    pq.write_table(make_near_duplicates(spark).toArrow(), f"{data_dir}/staging.parquet")
    expected = run_sql(audits_sql.COMPACT_STAGING, data_dir)
    assert_same_rows(audits.compact_staging(spark, data_dir), expected)
