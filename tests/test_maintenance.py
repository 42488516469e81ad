"""Tests that merges and repairs are idempotent and cause no data loss."""

from __future__ import annotations

import pytest

from stockturn import allocate
from stockturn.operators import ledgers, report, stock
from stockturn.plans import maintenance
from stockturn.plans.processing import materialize_report
from stockturn.plans.schema import attach_tables
from stockturn.plans.takeover import repair_warehouse
from stockturn.schemas import PENDING, PROCESSED, WAREHOUSE_TABLES
from tests.support import assert_same_rows, get_final_plan, make_shop_tables, table


@pytest.fixture
def stored(warehouse, datasets):
    attach_tables(warehouse, datasets["odd"])
    return warehouse.snapshot()


def test_customer_upsert_is_idempotent(warehouse, stored):
    first_run_df = maintenance.refresh_customers(warehouse)
    assert_same_rows(warehouse.table("customers"), first_run_df.drop("outcome"))
    second_run_df = maintenance.refresh_customers(warehouse)
    assert_same_rows(second_run_df.select("outcome").distinct(), [("unchanged",)])


def test_staging_compaction_preserves_columns_and_removes_duplicates(warehouse, stored):
    compacted_df = maintenance.compact_staging(warehouse)
    assert (
        compacted_df.selectExpr("sum(copies)").first()[0]
        == stored.table("staging").count()
    )
    assert warehouse.table("staging").columns == list(WAREHOUSE_TABLES["staging"])
    assert maintenance.compact_staging(warehouse).where("copies > 1").isEmpty()


def test_ledger_key_repair_only_changes_order_id(warehouse, stored):
    assert not maintenance.repair_ledger_keys(warehouse).isEmpty()
    for name in ("fulfilments", "purchases"):
        after_df = warehouse.table(name)
        before_df = stored.table(name)
        assert_same_rows(after_df.drop("order_id"), before_df.drop("order_id"))
    assert maintenance.repair_ledger_keys(warehouse).isEmpty()


def test_header_deduplication_commits_once_and_preserves_child_rows(warehouse, stored):
    assert not maintenance.collapse_duplicate_headers(warehouse).isEmpty()
    assert warehouse.snapshot().version == stored.version + 1
    for name in maintenance.HEADER_CHILD_TABLES:
        after_df = warehouse.table(name)
        before_df = stored.table(name)
        assert_same_rows(after_df.drop("order_id"), before_df.drop("order_id"))
    assert maintenance.collapse_duplicate_headers(warehouse).isEmpty()


def test_materialize_report_overwrites_instead_of_appending(warehouse, stored):
    assert_same_rows(materialize_report(warehouse), materialize_report(warehouse))


def test_key_lookups_use_predicate_pushdown(stored):
    tables = stored.tables
    lines_df = report.order_line_report(
        tables.order_items, tables.order_headers, tables.products
    )
    row = lines_df.dropna().first()
    filtered_df = report.filter_lines(lines_df, source_order_id=row.source_order_id)

    assert f"EqualTo(source_order_id,{row.source_order_id})" in get_final_plan(
        filtered_df
    )
    assert {line.source_order_id for line in filtered_df.collect()} == {
        row.source_order_id
    }
    stock_df = stock.select_stock(tables.stock, [1, 999])
    assert "In(stock_id" in get_final_plan(stock_df) and stock_df.count() == 1


def test_purchases_include_all_pending_lines_and_skip_unstaged_orders(spark):
    tables = make_shop_tables(
        spark, {"X": 5, "Y": 0}, [[("X", 1), ("Y", 1)], [("X", 2)], [("X", 3)]]
    )
    staging_df = table(
        spark, "staging", [{"source_order_id": order_id} for order_id in (1, 1, 2)]
    )
    allocation = allocate(tables).stored()
    columns = ("source_order_id", "product_id", "status")

    processed_df = ledgers.build_processed_purchases(allocation, staging_df).select(
        *columns
    )
    pending_df = ledgers.build_pending_purchases(
        allocation, staging_df, fanout=True
    ).select(*columns, "copies")
    entries_df = ledgers.build_purchase_entries(
        allocation, staging_df, tables.purchases, fanout=True
    )
    assert_same_rows(processed_df, [(2, 1, PROCESSED)])
    assert_same_rows(pending_df, [(1, 1, PENDING, 2), (1, 2, PENDING, 2)])
    assert_same_rows(
        entries_df.select(*columns),
        [(1, 1, PENDING), (1, 2, PENDING)] * 2 + [(2, 1, PROCESSED)],
    )


def test_warehouse_repair_preserves_rows_and_is_idempotent(warehouse, stored):
    change_count = repair_warehouse(warehouse).count()
    repaired = warehouse.snapshot()
    assert repair_warehouse(warehouse).count() == 0

    assert 0 < change_count == warehouse.table("repair_log").count()
    for name in WAREHOUSE_TABLES:
        assert_same_rows(warehouse.table(name), repaired.table(name))
        if name not in ("customers", "order_headers"):
            assert repaired.table(name).count() == stored.table(name).count()
