"""Warehouse maintenance jobs to execute between runs. Each is atomic and idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stockturn.operators import repairs
from stockturn.operators.normalise import upsert_customers
from stockturn.primitives.joins import stack
from stockturn.schemas import FOREIGN_KEYS, LEDGERS, PRIMARY_KEYS
from stockturn.session import run_concurrently
from stockturn.sources.scratch import materialize
from stockturn.sources.warehouse import Warehouse

HEADER_CHILD_TABLES = tuple(
    key.table for key in FOREIGN_KEYS if key.parent == "order_headers"
)


def compact_staging(warehouse: Warehouse) -> DataFrame:
    """Rewrite staging without duplicates from reloads, and return it with occurrence counts."""
    with warehouse.publish() as draft:
        deduplicated = repairs.deduplicate_staging(draft.table("staging")).hint(
            "rebalance", "batch_id"
        )
        return draft.rewrite(
            "staging", deduplicated.sortWithinPartitions("batch_id", "source_order_id")
        )


def refresh_customers(warehouse: Warehouse) -> DataFrame:
    """Upsert customers from the latest staging data, and return them with each row's outcome."""
    with warehouse.publish() as draft:
        tables = draft.tables
        return draft.rewrite(
            "customers", upsert_customers(tables.staging, tables.customers)
        )


def repair_ledger_keys(warehouse: Warehouse) -> DataFrame:
    """Repair ledger rows to reference a header of their own order, and return the repaired rows."""
    with warehouse.publish() as draft:

        def repair_ledger(ledger: str) -> DataFrame:
            repaired_ledger = repairs.repair_order_ids(
                draft.table(ledger), draft.table("order_headers")
            )
            return (
                draft.rewrite(ledger, repaired_ledger)
                .where("repaired")
                .selectExpr(
                    f"'{ledger}' AS ledger",
                    f"{PRIMARY_KEYS[ledger]} AS row_id",
                    "source_order_id",
                    "old_order_id",
                    "order_id",
                )
            )

        return stack(
            run_concurrently(
                draft.spark, *(partial(repair_ledger, ledger) for ledger in LEDGERS)
            )
        )


def collapse_duplicate_headers(warehouse: Warehouse) -> DataFrame:
    """Deduplicate headers by order and customer, remapping items and ledger rows to the survivor.

    Returns the applied merge plan (see `plan_header_merges`).
    """
    with warehouse.publish() as draft:
        headers = draft.table("order_headers")
        merges = materialize(repairs.plan_header_merges(headers))
        tables = {
            name: repairs.remap_merged_keys(draft.table(name), merges)
            for name in HEADER_CHILD_TABLES
        }
        tables["order_headers"] = repairs.merge_headers(headers, merges)
        run_concurrently(
            draft.spark, *(partial(draft.replace, *table) for table in tables.items())
        )
        return merges
