"""Partition pruning and caching for reads of historical warehouse data.

A run looks up two kinds of keys, each supported by regular warehouse tables:

- Keys in the current batch, which are mostly new. Tables are partitioned by the write that stored
  their rows, and `key_ranges` holds the min and max key of each partition. The batch keys are
  converted to a partition filter, so files in other partitions are never opened.
- Keys of open orders, which may span the entire history. Their rows are cached across runs in the
  `open_<table>` tables, so only partitions written since then need to be scanned.

Partitions are immutable, and any partition not listed in these tables is scanned. No job has to
keep them up to date, and they never affect results. Small tables and tables that contain only rows
from the current run are read in full.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit

from stockturn.operators.orders import filter_unprocessed_headers
from stockturn.primitives.joins import find_missing_keys, stack, anti_join
from stockturn.primitives.narrowing import KeyFilter, mark_prefiltered
from stockturn.schemas import (
    PRIMARY_KEYS,
    RANGE_TRACKED_KEYS,
    STORED_IN,
    WAREHOUSE_TABLES,
)
from stockturn.session import is_broadcastable, run_concurrently
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import Tables, small_table
from stockturn.sources.warehouse import Draft, Snapshot

KEY_RANGES = {
    "table_name": "string",
    "column_name": "string",
    "partition_name": "string",
    "lowest": "bigint",
    "highest": "bigint",
}


def should_prune(snapshot: Snapshot, name: str) -> bool:
    """Return whether a table has historical partitions and is large enough to be worth pruning."""
    base_snapshot = snapshot.base if isinstance(snapshot, Draft) else snapshot
    return bool(base_snapshot.partitions(name)) and not is_broadcastable(
        snapshot.table(name)
    )


def near(snapshot: Snapshot, name: str, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key is in `keys_df`, as input to an exact join."""
    if not should_prune(snapshot, name):
        return snapshot.table(name)
    return _scan_for_keys(snapshot, name, KeyFilter.of(keys_df, key)).drop(STORED_IN)


def read_matching_or_max_id(
    snapshot: Snapshot, name: str, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows an insert needs: those from `near` plus the max-id row, which may repeat.

    Only the primary key and `key` are selected. The result can be reused without another lookup.
    """
    columns = (PRIMARY_KEYS[name], key)
    if not should_prune(snapshot, name):
        return snapshot.table(name).select(*columns)
    max_id_df = (
        read_max_id_candidates(snapshot, name)
        .orderBy(desc(PRIMARY_KEYS[name]))
        .limit(1)
    )
    return materialize(
        near(snapshot, name, keys_df, key).union(max_id_df).select(*columns)
    )


def read_by_ids(draft: Draft, name: str, ids_df: DataFrame) -> DataFrame:
    """Like `near`, but by primary key. Ids written by this run are not looked up in history."""
    if not should_prune(draft, name):
        return draft.table(name)
    key = PRIMARY_KEYS[name]
    is_historical = _in_partitions(draft.base.partitions(name))
    current_df = draft.partitioned(name).where(~is_historical)
    candidates_df = _scan_for_keys(
        draft, name, KeyFilter.of(find_missing_keys(ids_df, current_df, key), key)
    )
    return current_df.drop(STORED_IN).union(
        candidates_df.where(is_historical).drop(STORED_IN)
    )


def read_max_id_candidates(snapshot: Snapshot, name: str) -> DataFrame:
    """Return a set of rows guaranteed to include the table's maximum id."""
    lower_bounds = [part.lowest_id for part in snapshot.stored[name].parts]
    lower_bounds += [
        row.highest for row in _get_key_ranges(snapshot, name, PRIMARY_KEYS[name])
    ]
    min_id = max(set(lower_bounds) - {None}, default=None)
    return (
        snapshot.table(name) if min_id is None else read_from_id(snapshot, name, min_id)
    )


def read_from_id(snapshot: Snapshot, name: str, min_id: int) -> DataFrame:
    """Return the rows whose id is at least `min_id`."""
    key = PRIMARY_KEYS[name]
    if not _get_key_ranges(snapshot, name, key):
        return snapshot.table(name).where(f"{key} >= {min_id}")
    pruned_df = _prune_partitions(
        snapshot, name, key, lambda _, max_id: max_id >= min_id
    )
    return pruned_df.where(f"{key} >= {min_id}").drop(STORED_IN)


def read_open_order_tables(draft: Draft) -> Tables:
    """Return the tables with most headers, items and staging rows of fulfilled orders filtered out.

    For staging, only the order id and purchase date columns are guaranteed. No order is fulfilled
    before the first header is published, so nothing is filtered until then. Tables that are
    filtered here, or contain only rows from this run, are tagged with `mark_prefiltered` so that
    downstream steps do not recompute their keys.
    """
    table_specs = {
        "order_headers": ("source_order_id", list(WAREHOUSE_TABLES["order_headers"])),
        "order_items": ("order_id", list(WAREHOUSE_TABLES["order_items"])),
        "staging": ("source_order_id", ["source_order_id", "purchase_date"]),
    }

    def build_tables(prefiltered: Mapping[str, DataFrame]) -> Tables:
        overrides = {
            name: mark_prefiltered(df, table_specs[name][0])
            for name, df in prefiltered.items()
        }
        return Tables(
            lambda name: overrides[name] if name in overrides else draft.table(name)
        )

    if not draft.base.partitions("order_headers"):
        new_tables = [
            name
            for name in table_specs
            if name in draft and not draft.base.partitions(name)
        ]
        return build_tables({name: draft.table(name) for name in new_tables})
    open_headers_df = filter_unprocessed_headers(draft.unsettled("order_headers"))
    large_tables = [
        name for name in table_specs if not is_broadcastable(draft.table(name))
    ]
    key_names = sorted({table_specs[name][0] for name in large_tables})
    filter_tasks = (partial(KeyFilter.of, open_headers_df, key) for key in key_names)
    key_filters = dict(zip(key_names, run_concurrently(draft.spark, *filter_tasks)))
    read_tasks = (
        partial(
            _read_and_cache_by_keys,
            draft,
            name,
            key_filters[table_specs[name][0]],
            table_specs[name][1],
        )
        for name in large_tables
    )
    return build_tables(
        dict(zip(large_tables, run_concurrently(draft.spark, *read_tasks)))
    )


def update_key_ranges(draft: Draft) -> None:
    """Add min/max key statistics for the partitions missing from `key_ranges`.

    This run's partitions use the statistics collected on write. For the rest, keys are scanned once.
    """
    existing_ranges = []
    written_ranges = []
    key_dfs = []
    for name, key in RANGE_TRACKED_KEYS:
        existing_ranges += (known_ranges := _get_key_ranges(draft, name, key))
        missing_partitions = draft.partitions(name) - {
            row.partition_name for row in known_ranges
        }
        if missing_partitions and not is_broadcastable(draft.table(name)):
            written_partitions = {
                part
                for part in missing_partitions
                if (part, key) in draft.written_ranges
            }
            written_ranges += [
                (name, key, part, *draft.written_ranges[part, key])
                for part in written_partitions
            ]
            if partitions_to_scan := missing_partitions - written_partitions:
                keys_df = draft.partitioned(name).where(
                    _in_partitions(partitions_to_scan)
                )
                key_dfs.append(keys_df.select(lit(name), lit(key), STORED_IN, key))
    if not written_ranges and not key_dfs:
        return
    ranges_df = small_table(draft.spark, KEY_RANGES, existing_ranges + written_ranges)
    if key_dfs:
        group_columns = list(KEY_RANGES)[:3]
        ranges_df = ranges_df.union(
            stack(keys_df.toDF(*group_columns, "value") for keys_df in key_dfs)
            .groupBy(*group_columns)
            .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        )
    draft.replace("key_ranges", ranges_df.repartition(1))


def _read_and_cache_by_keys(
    draft: Draft, name: str, keys: KeyFilter, columns: Sequence[str]
) -> DataFrame:
    """Return exactly the rows matching `keys` and cache them for the next run.

    The cache table records its own coverage. Alongside the data rows, each with its source
    partition in `found_in`, it holds a key-only marker row for each key looked up and a
    `found_in`-only marker row for each partition scanned. Marker rows are written to separate
    files, which are skipped when reading the data rows.
    """
    cache_table, [key], partitions = (
        f"open_{name}",
        keys.keys.columns,
        draft.partitions(name),
    )

    def scan_partitions(keys: KeyFilter, partition_names: Collection[str]) -> DataFrame:
        df = _scan_for_keys(draft, name, keys).where(_in_partitions(partition_names))
        return df.selectExpr(*columns, f"{STORED_IN} AS found_in")

    cached_partitions, candidate_dfs = set(), []
    if cache_table in draft:
        cache_df = draft.table(cache_table)
        cached_partitions = partitions & {
            row.found_in for row in cache_df.where(isnull(key)).collect()
        }
        cached_keys_df = cache_df.where("found_in IS NULL")
        candidate_dfs = [
            keys.sieve(cache_df.where(col("found_in").isin(*cached_partitions))),
            scan_partitions(
                KeyFilter.of(anti_join(keys.keys, cached_keys_df, key), key),
                cached_partitions,
            ),
        ]
    # An inner join is safe as the keys are distinct. A semi join would reread them per union branch.
    matched_df = stack(
        [*candidate_dfs, scan_partitions(keys, partitions - cached_partitions)]
    ).join(keys.keys, key)
    partition_markers_df = small_table(
        draft.spark, {"found_in": "string"}, zip(partitions)
    ).coalesce(1)
    draft.replace(
        cache_table,
        stack([matched_df.hint("rebalance"), keys.keys, partition_markers_df]),
    )
    return (
        draft.table(cache_table)
        .where(f"{key} IS NOT NULL AND found_in IS NOT NULL")
        .select(*columns)
    )


def _scan_for_keys(snapshot: Snapshot, name: str, key_filter: KeyFilter) -> DataFrame:
    return key_filter.sieve(
        _prune_partitions(
            snapshot, name, key_filter.keys.columns[0], key_filter.may_lie_between
        )
    )


def _prune_partitions(
    snapshot: Snapshot, name: str, key: str, range_predicate: Callable[[int, int], bool]
) -> DataFrame:
    """Read a table, skipping partitions whose known key range is empty or fails the predicate."""
    skipped_partitions = [
        row.partition_name
        for row in _get_key_ranges(snapshot, name, key)
        if row.lowest is None or not range_predicate(row.lowest, row.highest)
    ]
    return snapshot.partitioned(name).where(
        _in_partitions(snapshot.partitions(name) - set(skipped_partitions))
    )


def _in_partitions(partitions: Collection[str]) -> Column:
    return col(STORED_IN).isin(*sorted(partitions))


def _get_key_ranges(snapshot: Snapshot, name: str, key: str) -> list[Row]:
    """Return the `key_ranges` rows for a key column, limited to the table's current partitions."""
    if "key_ranges" not in snapshot:
        return []
    partitions = snapshot.partitions(name)
    rows = _collect_key_ranges(snapshot.table("key_ranges"))
    return [
        row
        for row in rows
        if row[:2] == (name, key) and row.partition_name in partitions
    ]


@lru_cache(maxsize=4)
def _collect_key_ranges(ranges_df: DataFrame) -> list[Row]:
    """Collect the key ranges to the driver: at most two rows per partition, about a dozen per run."""
    return ranges_df.collect()
