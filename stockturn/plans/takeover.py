"""Atomically repair a legacy warehouse whose key constraints were never enforced."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from stockturn.operators import repairs
from stockturn.plans.maintenance import HEADER_CHILD_TABLES
from stockturn.plans.validation import require_all_keys
from stockturn.primitives.joins import stack
from stockturn.schemas import FOREIGN_KEYS, LEDGERS, PRIMARY_KEYS
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize, scratch_scope
from stockturn.sources.tables import Tables
from stockturn.sources.warehouse import Warehouse

# Columns that a repair may modify, by table.
REPAIRABLE_COLUMNS = {
    "order_headers": ("customer_id", "status"),
    "order_items": ("order_id", "product_id"),
    "stock": ("product_id",),
    "fulfilments": ("order_id",),
    "purchases": ("order_id", "product_id"),
}


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Repair key constraint violations, append the changes to `repair_log`, and return them.

    1. Set orphaned foreign keys to null.
    2. Merge customers with the same tax id into the lowest `customer_id`, and remap their headers.
    3. Repair ledger rows to reference a header of their own order.
    4. Merge headers with the same order and customer into the lowest `order_id`.

    The log has one entry per changed value, and one per removed row with the surviving row's id as
    `new_value`. Item, stock and ledger rows are never removed. If any constraint is still violated
    afterwards, for example by a duplicate SKU, nothing is published.
    """
    with scratch_scope(), warehouse.publish() as draft:
        base_tables = draft.base.tables
        repaired = _nullify_dangling_ids(base_tables)

        customer_merges = materialize(
            repairs.plan_customer_merges(base_tables.customers)
        )
        repaired["customers"] = base_tables.customers.join(
            customer_merges, "customer_id", "left_anti"
        )
        headers = materialize(
            repairs.remap_merged_keys(
                repaired["order_headers"], customer_merges, "customer_id"
            )
        )

        for name in LEDGERS:
            repaired[name] = repairs.repair_order_ids(repaired[name], headers).select(
                *repaired[name].columns
            )

        header_merges = materialize(repairs.plan_header_merges(headers))
        repaired["order_headers"] = repairs.merge_headers(headers, header_merges)
        for name in HEADER_CHILD_TABLES:
            repaired[name] = repairs.remap_merged_keys(repaired[name], header_merges)

        write_tasks = (partial(draft.rewrite, *table) for table in repaired.items())
        written = dict(zip(repaired, run_concurrently(draft.spark, *write_tasks)))
        change_logs = [
            _build_update_log(name, written[name]) for name in REPAIRABLE_COLUMNS
        ]
        change_logs += [
            _build_removal_log("customers", customer_merges),
            _build_removal_log("order_headers", header_merges),
        ]
        run_concurrently(
            draft.spark,
            lambda: draft.append("repair_log", stack(change_logs)),
            lambda: require_all_keys(draft.tables),
        )
        return draft.added("repair_log")


def _nullify_dangling_ids(tables: Tables) -> dict[str, DataFrame]:
    """Set orphaned foreign keys to null.

    Each row keeps its original values in the `was` struct, so building the log needs no join.
    """
    repaired = {
        name: tables[name].withColumn("was", struct(*columns))
        for name, columns in REPAIRABLE_COLUMNS.items()
    }
    for key in FOREIGN_KEYS:
        repaired[key.table] = repairs.nullify_orphaned_keys(
            repaired[key.table], tables[key.parent], key.column
        )
    return repaired


def _build_update_log(name: str, df: DataFrame) -> DataFrame:
    stack_args = [
        f"'{column}', string(was.{column}), string({column})"
        for column in REPAIRABLE_COLUMNS[name]
    ]
    return df.selectExpr(
        f"'{name}' AS table_name",
        f"{PRIMARY_KEYS[name]} AS row_id",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, old_value, new_value)",
    ).where("NOT old_value <=> new_value")


def _build_removal_log(name: str, merges: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[name]
    return merges.where(f"{key} != kept_id").selectExpr(
        f"'{name}' AS table_name",
        f"{key} AS row_id",
        f"'{key}' AS column_name",
        f"string({key}) AS old_value",
        "string(kept_id) AS new_value",
    )
