"""Tests for column pruning, predicate pushdown and partial aggregation in physical plans."""

from __future__ import annotations

import re

import pytest
from stockturn.queries import audits, estimates, insights, reports
from tests.support import CLUSTER_LIKE_CONF, get_final_plan, settings, table


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def columns_read(plan: str, table_name: str) -> set[str]:
    read_schemas = re.findall(
        rf"/{table_name}\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    return {
        column for schema in read_schemas for column in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query, columns",
    [
        (estimates.approx_hot_skus, {"sku"}),
        (insights.stock_cover, {"source_order_id", "sku", "quantity", "purchase_date"}),
        (
            audits.price_drift,
            {"source_order_id", "sku", "quantity", "currency", "price"},
        ),
    ],
)
def test_staging_scan_prunes_unused_columns(spark, datasets, query, columns):
    assert (
        columns_read(get_final_plan(query(spark, datasets["sf0.001"])), "staging")
        == columns
    )


def test_demand_date_filter_is_pushed_down(spark, datasets):
    plan = get_final_plan(insights.stock_cover(spark, datasets["sf0.001"]))
    assert "GreaterThanOrEqual(purchase_date,2025-08-11)" in plan


def test_customer_filter_is_pushed_down(spark, datasets):
    plan = get_final_plan(reports.customer_line_lookup(spark, datasets["sf0.001"]))
    assert "EqualTo(customer_id," in plan


def test_non_primary_keys_are_audited_in_one_shuffle(spark, datasets):
    plan = get_final_plan(audits.duplicate_key_audit(spark, datasets["sf0.001"]))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
