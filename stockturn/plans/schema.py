"""Create and drop warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from stockturn.schemas import DROP_ORDER, WAREHOUSE_TABLES
from stockturn.session import run_concurrently
from stockturn.sources.tables import Tables, table_path
from stockturn.sources.warehouse import Draft, Warehouse


class ResetResult(NamedTuple):
    """Result of a reset: the truncated `tables`, in order, and the directories `left` on disk."""

    tables: list[str]
    left: list[str]


def ensure_tables(draft: Draft) -> list[str]:
    """Create any of the eight core tables that do not exist, and return their names."""
    return [
        name for name, schema in WAREHOUSE_TABLES.items() if draft.create(name, schema)
    ]


def create_warehouse(warehouse: Warehouse) -> list[str]:
    """Run and publish `ensure_tables` as a standalone job, preserving existing tables and data."""
    with warehouse.publish() as draft:
        return ensure_tables(draft)


def attach_tables(warehouse: Warehouse, dataset_dir: str) -> None:
    """Initialize a warehouse from the eight core tables in `dataset_dir`, without copying data."""
    with warehouse.publish() as draft:
        for name, schema in WAREHOUSE_TABLES.items():
            draft.attach(name, schema, table_path(dataset_dir, name))


def copy_tables(
    warehouse: Warehouse, tables: Tables, names: Iterable[str]
) -> dict[str, int]:
    """Append the named core tables to a warehouse, and return the rows copied per table."""
    names = list(names)
    with warehouse.publish() as draft:
        for name in names:
            draft.create(name, WAREHOUSE_TABLES[name])
        copy_tasks = (partial(draft.append, name, tables[name]) for name in names)
        return dict(zip(names, run_concurrently(draft.spark, *copy_tasks)))


def reset_tables(warehouse: Warehouse, drop: bool = True) -> ResetResult:
    """Truncate all tables, children before parents, and also drop them if `drop` is true.

    Report and quarantine tables are reset last. The record of published batches is cleared so they
    can be reloaded. Attached data is never modified. See `Warehouse.sweep` for which files are
    deleted.
    """
    with warehouse.publish() as draft:
        names = [
            name
            for name in dict.fromkeys((*DROP_ORDER, *draft.stored))
            if name in draft
        ]
        for name in names:
            draft.truncate(name)
            if drop:
                draft.drop(name)
        draft.labels, draft.marks = frozenset(), {}
    return ResetResult(names, warehouse.sweep())
