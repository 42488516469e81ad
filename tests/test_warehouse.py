"""Tests for warehouse publishing, table resets and scratch storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, lit

from stockturn import Warehouse
from stockturn.plans.schema import attach_tables, create_warehouse, reset_tables
from stockturn.schemas import DROP_ORDER, FOREIGN_KEYS, WAREHOUSE_TABLES
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from tests.support import assert_same_rows, table


def add_stock(warehouse, stock_id, *labels):
    with warehouse.publish(*labels) as draft:
        draft.append("stock", table(draft.spark, "stock", [{"stock_id": stock_id}]))


def stock_ids(source):
    return sorted(row.stock_id for row in source.table("stock").collect())


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_writes_are_visible_to_readers_only_after_publish(spark, warehouse):
    add_stock(warehouse, 1)
    old_snapshot = warehouse.snapshot()
    with warehouse.publish("second") as draft:
        draft.replace("stock", table(spark, "stock", [{"stock_id": 2}]))
        assert stock_ids(draft) == [2]
        assert stock_ids(warehouse) == [1] and not warehouse.has_published("second")

    reopened = Warehouse(spark, warehouse.root)
    assert stock_ids(reopened) == [2] and reopened.has_published("second")
    assert stock_ids(old_snapshot) == [1]


def test_failed_run_publishes_nothing(spark, warehouse):
    add_stock(warehouse, 1)
    with pytest.raises(ZeroDivisionError), warehouse.publish("failed") as draft:
        draft.append("stock", table(spark, "stock", [{"stock_id": 2}]))
        run_concurrently(spark, lambda: None, lambda: 1 / 0)
    assert stock_ids(warehouse) == [1] and not warehouse.has_published("failed")
    assert len(warehouse.parts_on_disk("stock")) == 1


def test_publish_increments_version_and_rejects_duplicate_labels(warehouse):
    for version in range(1, 10):
        with warehouse.publish(f"run {version}"):
            pass
        assert warehouse.snapshot().version == version
    with pytest.raises(ValueError, match="run 3"):
        add_stock(warehouse, 1, "run 3")


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    add_stock(warehouse, 1)
    copy = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    assert stock_ids(copy) == [1]
    assert all(
        file.is_relative_to(tmp_path / "copy")
        for file in get_input_files(copy.table("stock"))
    )


def test_settled_rows_are_not_rewritten(warehouse):
    add_stock(warehouse, 1)
    add_stock(warehouse, 2)
    rewritten_counts = []
    for _ in range(2):
        with warehouse.publish() as draft:
            df = draft.unsettled("stock")
            rewritten_counts.append(
                draft.settle("stock", df, expr("stock_id = 1"), lit(True))
            )
    assert rewritten_counts == [2, 1] and stock_ids(warehouse) == [1, 2]


def test_second_concurrent_writer_to_commit_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as draft:
        draft.append("stock", table(spark, "stock", [{"stock_id": 1}]))
        add_stock(Warehouse(spark, warehouse.root), 2)
    assert stock_ids(warehouse) == [2]


def test_create_warehouse_adds_missing_tables_with_schemas_queryable_in_sql(
    spark, warehouse
):
    add_stock(warehouse, 1)
    assert set(create_warehouse(warehouse)) == WAREHOUSE_TABLES.keys() - {"stock"}
    version = warehouse.snapshot().version
    assert create_warehouse(warehouse) == [] and warehouse.snapshot().version == version

    warehouse.register_views()
    for name, schema in WAREHOUSE_TABLES.items():
        assert spark.table(name).dtypes == list(schema.items())
    assert_same_rows(spark.sql("SELECT stock_id FROM stock"), [(1,)])


def test_child_tables_are_dropped_before_parent_tables():
    assert all(
        DROP_ORDER.index(key.table) < DROP_ORDER.index(key.parent)
        for key in FOREIGN_KEYS
    )


def test_reset_can_truncate_tables_without_dropping_them(warehouse):
    add_stock(warehouse, 1, "batch-1")
    assert reset_tables(warehouse, drop=False) == (["stock"], [])
    assert stock_ids(warehouse) == [] and not warehouse.has_published("batch-1")


def test_reset_deletes_parts_written_by_this_process_and_reports_the_rest(
    spark, warehouse, datasets, tmp_path
):
    attach_tables(warehouse, datasets["odd"])
    add_stock(warehouse, 1_000)
    # This process does not own the copied parts, so they simulate an earlier process's output.
    root = str(shutil.copytree(tmp_path / "warehouse", tmp_path / "inherited"))
    unowned_files = get_input_files(Warehouse(spark, root).table("stock"))
    unowned_parts = Warehouse(spark, root).parts_on_disk("stock")
    add_stock(Warehouse(spark, root), 2_000)
    owned_files = set(get_input_files(Warehouse(spark, root).table("stock"))) - set(
        unowned_files
    )

    assert reset_tables(Warehouse(spark, root)) == (list(DROP_ORDER), unowned_parts)
    assert reset_tables(Warehouse(spark, root)) == ([], unowned_parts)
    assert all(file.exists() for file in unowned_files)
    assert owned_files and not any(file.exists() for file in owned_files)
    with pytest.raises(LookupError):
        Warehouse(spark, root).table("stock")


def test_publish_deletes_empty_and_superseded_parts(spark, warehouse):
    for version in range(1, 5):
        with Warehouse(spark, warehouse.root, keep_versions=2).publish() as draft:
            draft.replace("stock", table(spark, "stock", [{"stock_id": 0}]))
            draft.replace("stock", table(spark, "stock", [{"stock_id": version}]))
            draft.append("stock", table(spark, "stock", []))
    assert len(warehouse.parts_on_disk("stock")) == 2
    assert stock_ids(draft.base) == [3] and stock_ids(warehouse) == [4]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope():
        [scoped_files] = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
        assert all(file.exists() for file in scoped_files)

    assert not any(file.exists() for file in scoped_files)
    checkpoint_dir = urlparse(get_checkpoint_folder(spark)).path
    assert all(
        file.exists() and file.is_relative_to(checkpoint_dir) for file in unscoped_files
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_folder(session) == "hdfs:///shared"
