"""A run computes each key set once and avoids rescanning data for what it learned on write."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from stockturn.plans import history
from stockturn.plans.processing import read_processing_inputs, process
from stockturn.plans.schema import ensure_tables
from stockturn.policy import DEFAULT_POLICY
from stockturn.primitives.joins import stack
from stockturn.primitives.narrowing import KeyFilter, prefilter_by_keys
from stockturn.schemas import PENDING, PROCESSED
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    rows_moved,
    settings,
    table,
)

ROWS = 20_000


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


def generate_table(spark, name, *columns):
    """Generate `ROWS` rows for a table from SQL expressions over a zero-based `id` column."""
    return stack(
        [table(spark, name, []), spark.range(0, ROWS, 1, 2).selectExpr(*columns)]
    )


def publish(warehouse, **rows_by_table):
    with warehouse.publish() as draft:
        ensure_tables(draft)
        for name, rows in rows_by_table.items():
            draft.append(name, table(draft.spark, name, rows))


def test_key_ranges_are_computed_on_write(spark, warehouse):
    items = generate_table(spark, "order_items", "id AS item_id", "NULL AS order_id")
    staged = generate_table(
        spark, "staging", "1 AS batch_id", "nullif(id, 0) AS source_order_id"
    )
    with warehouse.publish() as draft:
        ensure_tables(draft)
        draft.append("order_items", items)
        route_condition = expr("source_order_id IS NULL OR source_order_id <= 500")
        draft.admit("staging", draft.route("staging", staged, route_condition))
        with rows_moved(spark) as metrics:
            history.update_key_ranges(draft)
    assert metrics["read"] == 0
    assert_same_rows(
        warehouse.table("key_ranges").drop("partition_name"),
        [
            ("order_items", "item_id", 0, ROWS - 1),
            ("order_items", "order_id", None, None),
            ("staging", "source_order_id", 1, 500),
        ],
    )


def test_first_run_does_not_rescan_appended_rows(spark, warehouse):
    headers = generate_table(
        spark, "order_headers", "id AS order_id", "id AS source_order_id"
    )
    with warehouse.publish() as draft:
        ensure_tables(draft)
        draft.append("order_headers", headers)
        with rows_moved(spark) as metrics:
            candidates = history.near(
                draft, "order_headers", headers, "source_order_id"
            )
            open_headers = history.read_open_order_tables(draft).order_headers
        assert metrics["read"] == metrics["written"] == 0
        assert candidates.count() == open_headers.count() == ROWS


def test_carryover_rows_keep_duplicates_and_are_read_without_key_scan(spark, warehouse):
    publish(
        warehouse,
        order_headers=[{"order_id": -1, "source_order_id": -1, "status": PROCESSED}],
    )
    headers = generate_table(
        spark, "order_headers", "id AS order_id", "id DIV 2 AS source_order_id"
    )
    staged = [
        {"batch_id": 1, "source_order_id": order_id} for order_id in (7, 7, None, -1)
    ]
    with warehouse.publish() as draft:
        draft.append("order_headers", headers)
        draft.append("staging", table(spark, "staging", staged))
        carryover = history.read_open_order_tables(draft).staging
        with rows_moved(spark) as metrics:
            assert_same_rows(carryover, [(7, None), (7, None)])
    assert 0 < metrics["read"] < 10


def test_open_order_keys_are_computed_once_per_run(spark, warehouse, monkeypatch):
    computed_keys = []
    build_key_filter = KeyFilter.of
    run_date = date(2025, 1, 6)

    def key_filter_spy(keys_df, key):
        computed_keys.append(key)
        return build_key_filter(keys_df, key)

    def run(*orders):
        """Append each (order_id, source_order_id) with two identical lines, then run processing."""
        computed_keys.clear()
        line = {
            "batch_id": 1,
            "product_id": 1,
            "quantity": 1,
            "purchase_date": run_date,
        }
        rows = [
            dict(zip(("order_id", "source_order_id"), order), **line)
            for order in orders
        ]
        with warehouse.publish() as draft:
            for name, copies in {
                "order_headers": 1,
                "order_items": 2,
                "staging": 2,
            }.items():
                draft.append(name, table(spark, name, rows * copies))
            process(
                draft,
                read_processing_inputs(draft, DEFAULT_POLICY),
                run_date,
                DEFAULT_POLICY,
            )
            return draft.added("purchases").select(
                "source_order_id", "purchase_date", "status"
            )

    monkeypatch.setattr(KeyFilter, "of", key_filter_spy)
    product = {"product_id": 1, "stock_id": 1, "sku": "X", "quantity": 1}
    publish(warehouse, products=[product], stock=[product])

    purchases = run((1, 10), (2, 10), (3, 20), (4, None))
    assert_same_rows(purchases, [(10, run_date, PROCESSED), (20, run_date, PENDING)])
    first_run_keys = list(computed_keys)

    purchases = run((5, 10), (6, 30), (None, 40))
    assert_same_rows(purchases, [(20, run_date, PENDING), (30, run_date, PENDING)])
    assert (first_run_keys, sorted(computed_keys)) == (
        [],
        ["order_id", "source_order_id"],
    )


def test_rows_staged_before_first_run_are_still_prefiltered(spark, warehouse):
    publish(
        warehouse, staging=[{"batch_id": 1, "source_order_id": n} for n in (1, 2, None)]
    )
    headers = table(spark, "order_headers", [{"order_id": 1, "source_order_id": 2}])
    with warehouse.publish() as draft:
        draft.append("order_headers", headers)
        staging = prefilter_by_keys(
            history.read_open_order_tables(draft).staging, headers, "source_order_id"
        )
        assert_same_rows(staging.select("source_order_id"), [(2,)])
