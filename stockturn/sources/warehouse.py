"""A directory of versioned Parquet tables with atomic multi-table commits.

Every write goes to a new partition, called a *part*, and nothing is ever overwritten. A run is
committed by adding one small JSON manifest that lists the parts of every table::

    <root>/<table>/stored_in=part-<unique>/*.parquet
    <root>/staging/stored_in=part-<unique>/batch_id=<number>/*.parquet
    <root>/_versions/<number>.json

Uncommitted writes are invisible to readers. A single writer is assumed; if two writers overlap,
the later commit fails.

Only parts that the current process named and wrote itself are ever deleted. Paths read from a
manifest or directory listing never are, so orphaned parts from earlier processes are only reported.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from stockturn.schemas import (
    PARTITION_KEYS,
    PRIMARY_KEYS,
    RANGE_TRACKED_KEYS,
    STORED_IN,
    Schema,
    to_ddl,
)
from stockturn.session import run_concurrently, apply_runtime_defaults
from stockturn.sources.files import FileSystem, ManagedFolder
from stockturn.sources.scratch import write_parquet
from stockturn.sources.tables import (
    Tables,
    empty_table,
    partition_name,
    read_partitions,
)

# Lineage column holding the batch ID of appended rows. It is not part of the table's schema.
_LOADED_BY = "loaded_by_batch"
_PART_PREFIX = f"{STORED_IN}=part"


@dataclass
class _ManagedPart:
    """A part written by this process, and the latest version that references it."""

    folder: ManagedFolder
    last_listed: int | None = None


# Keyed by root, then path, and shared by all `Warehouse` instances in this process.
_MANAGED_PARTS: dict[str, dict[str, _ManagedPart]] = {}


@dataclass(frozen=True)
class Part:
    """Parquet data of one table. The rows of a `settled` part are not expected to change."""

    path: str
    lowest_id: int | None = None
    settled: bool = False


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the parts that hold its rows."""

    schema: Schema
    parts: tuple[Part, ...] = ()


class RouteResult(NamedTuple):
    """All `rows` written by `Draft.route`, plus the `part` and `count` of the matching rows."""

    rows: DataFrame
    part: Part
    count: int


@dataclass
class Snapshot:
    """A view of the tables at one warehouse version, unaffected by later commits.

    `labels` identify completed runs, and `marks` hold the high-water marks of recurring jobs.
    """

    spark: SparkSession
    version: int
    labels: frozenset[str]
    stored: dict[str, StoredTable]
    marks: dict[str, int] = field(default_factory=dict)
    _opened: dict[tuple, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def __contains__(self, name: str) -> bool:
        return name in self.stored

    @property
    def tables(self) -> Tables:
        """An accessor for all tables, for operators that read several."""
        return Tables(self.table)

    def table(self, name: str) -> DataFrame:
        """Read one table."""
        if name not in self:
            raise LookupError(f"the warehouse has no table {name!r}")
        return self._read(name, self.stored[name].parts)

    def unsettled(self, name: str) -> DataFrame:
        """Read the rows of a table that `Draft.settle` has not finalized."""
        return self._read(
            name, [part for part in self.stored[name].parts if not part.settled]
        )

    def partitioned(self, name: str) -> DataFrame:
        """Read a table with its `stored_in` partition column, to allow partition pruning."""
        return self._read(name, self.stored[name].parts, {STORED_IN: "string"})

    def partitions(self, name: str) -> set[str]:
        """Return a table's `stored_in` values, or an empty set if the table does not exist."""
        parts = self.stored[name].parts if name in self else ()
        return {partition_name(part.path) for part in parts}

    def by_batch(self, name: str) -> DataFrame:
        """Read the rows appended by batch loads, with the load's `batch_id` as the first column."""
        df = self._read(name, self.stored[name].parts, {_LOADED_BY: "bigint"})
        return df.where(f"{_LOADED_BY} IS NOT NULL").withColumnRenamed(
            _LOADED_BY, "batch_id"
        )

    def part_paths(self) -> set[str]:
        """Return the part paths of all tables."""
        return {part.path for table in self.stored.values() for part in table.parts}

    def _read(
        self, name: str, parts: Sequence[Part], extra: Schema | None = None
    ) -> DataFrame:
        schema = {**(extra or {}), **self.stored[name].schema}
        if not parts:
            return empty_table(self.spark, schema)
        ddl, *paths = cache_key = (to_ddl(schema), *(part.path for part in parts))
        if cache_key not in self._opened:
            if STORED_IN in schema or name in PARTITION_KEYS:
                self._opened[cache_key] = read_partitions(self.spark, schema, paths)
            else:
                self._opened[cache_key] = self.spark.read.schema(ddl).parquet(*paths)
        return self._opened[cache_key]


class Draft(Snapshot):
    """An open transaction that builds the next version. Only it can read its uncommitted writes.

    Different tables may be written from different threads. `written_ranges` holds the min and max
    of each of the `RANGE_TRACKED_KEYS` in the parts written so far, by partition and key.
    """

    def __init__(
        self, warehouse: Warehouse, labels: Sequence[str], batch_id: int | None
    ) -> None:
        base = warehouse.snapshot()
        if duplicate_labels := base.labels.intersection(labels):
            raise ValueError(
                f"already published: {', '.join(sorted(duplicate_labels))}"
            )
        super().__init__(
            base.spark, base.version + 1, base.labels | set(labels), dict(base.stored)
        )
        self.marks = dict(base.marks)
        self.base = base
        self.batch_id = batch_id
        self.appended: dict[str, list[Part]] = {}
        self.written: list[str] = []
        self.written_ranges: dict[tuple[str, str], tuple[int | None, int | None]] = {}
        self._warehouse = warehouse

    def create(self, name: str, schema: Schema) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if name in self:
            return False
        self.stored[name] = StoredTable(dict(schema))
        return True

    def attach(self, name: str, schema: Schema, path: str) -> None:
        """Register existing Parquet data as a part of a table. The data must not change."""
        self.create(name, schema)
        part = Part(FileSystem(self.spark, path).absolute(path))
        self._set_parts(name, *self.stored[name].parts, part)

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to a table, creating it if needed, and return the number written."""
        self.create(name, dict(df.dtypes))
        tagged_df = df.withColumn(_LOADED_BY, lit(self.batch_id))
        return self._add_part(
            name, *self._write(name, tagged_df, extra={_LOADED_BY: "bigint"})
        )

    def route(self, name: str, df: DataFrame, condition: Column) -> RouteResult:
        """Write the rows matching `condition` and the remaining rows to separate parts in one pass.

        `df` must have the table's column types and may have extra columns. Matching rows are only
        added to the table by `admit`; the remaining rows are deleted when the draft ends.
        """
        paths = [self._warehouse.new_part(name) for _ in range(2)]
        self.written += paths
        matched_partition, unmatched_partition = map(partition_name, paths)
        range_metrics = _build_range_metrics(name, dict(df.dtypes), condition)
        stats = write_parquet(
            df.withColumn(
                STORED_IN,
                when(condition, matched_partition).otherwise(unmatched_partition),
            ),
            posixpath.dirname(paths[0]),
            partition_by=(STORED_IN, *PARTITION_KEYS.get(name, ())),
            mode="append",
            inside=count_if(condition),
            size=F.count("*"),
            **range_metrics,
        )
        self._keep_ranges(paths[0], range_metrics, stats)
        counts = stats["inside"], stats["size"] - stats["inside"]
        non_empty_paths = [path for path, count in zip(paths, counts) if count]
        written_df = read_partitions(self.spark, dict(df.dtypes), non_empty_paths)
        return RouteResult(written_df, Part(paths[0]), counts[0])

    def admit(self, name: str, route_result: RouteResult) -> int:
        """Append the rows that matched in `route`, and return their count."""
        return self._add_part(name, route_result.part, route_result.count)

    def replace(self, name: str, df: DataFrame, affected: Column | None = None) -> int:
        """Overwrite a table with `df`, and return how many rows match `affected` (default: all)."""
        self.create(name, dict(df.dtypes))
        part, count = self._write(name, df, affected)
        self._set_parts(name, part)
        return count

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table like `replace`, also writing extra columns that describe the change.

        Returns the rows as written. Readers of the table see only its declared columns.
        """
        schema = dict(df.dtypes)
        part, _ = self._write(name, df, extra=schema)
        self._set_parts(name, part)
        return self._read(name, self.stored[name].parts, schema)

    def settle(self, name: str, df: DataFrame, final: Column, affected: Column) -> int:
        """Overwrite only the `unsettled` rows with `df`, and return how many match `affected`.

        Rows matching `final`, which must not be null, go to a settled part that later calls keep.
        This avoids a full rewrite of tables in which only recent rows change.
        """
        (final_part, final_count), (unsettled_part, unsettled_count) = run_concurrently(
            self.spark,
            lambda: self._write(name, df.where(final), affected),
            lambda: self._write(name, df.where(~final), affected),
        )
        settled_parts = [part for part in self.stored[name].parts if part.settled]
        self._set_parts(
            name,
            *settled_parts,
            final_part and replace(final_part, settled=True),
            unsettled_part,
        )
        return final_count + unsettled_count

    def truncate(self, name: str) -> None:
        """Remove all rows from a table."""
        self._set_parts(name)

    def drop(self, name: str) -> None:
        """Drop a table from the warehouse."""
        del self.stored[name]

    def added(self, name: str) -> DataFrame:
        """Read the rows appended to a table in this draft."""
        return self._read(name, self.appended.get(name, ()))

    def _add_part(self, name: str, part: Part | None, count: int) -> int:
        if count:
            self._set_parts(name, *self.stored[name].parts, part)
            self.appended.setdefault(name, []).append(part)
        return count

    def _set_parts(self, name: str, *parts: Part | None) -> None:
        self.stored[name] = StoredTable(
            self.stored[name].schema, tuple(filter(None, parts))
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        affected: Column | None = None,
        extra: Schema | None = None,
    ) -> tuple[Part | None, int]:
        """Write a part and return it (None if empty) with the count of `affected` rows."""
        metrics = {"size": F.count("*")}
        if affected is not None:
            metrics["count"] = count_if(affected)
        if name in PRIMARY_KEYS:
            metrics["lowest_id"] = F.min(PRIMARY_KEYS[name])
        path = self._warehouse.new_part(name)
        schema = {**(extra or {}), **self.stored[name].schema}
        self.written.append(path)
        metrics |= (range_metrics := _build_range_metrics(name, schema, lit(True)))
        stats = write_parquet(df, path, schema, PARTITION_KEYS.get(name, ()), **metrics)
        self._keep_ranges(path, range_metrics, stats)
        part = Part(path, stats.get("lowest_id")) if stats["size"] else None
        return part, stats.get("count", stats["size"])

    def _keep_ranges(
        self, path: str, keys: Iterable[str], stats: dict[str, Any]
    ) -> None:
        for key in keys:
            self.written_ranges[partition_name(path), key] = tuple(stats[key])


def _build_range_metrics(
    name: str, schema: Schema, condition: Column
) -> dict[str, Column]:
    """Build min/max aggregates for a table's range-tracked keys over rows matching `condition`."""
    keys = [
        key
        for table, key in RANGE_TRACKED_KEYS
        if table == name and schema.get(key) == "bigint"
    ]
    values = {key: when(condition, col(key).cast("bigint")) for key in keys}
    return {key: array(F.min(value), F.max(value)) for key, value in values.items()}


class Warehouse:
    """The tables under `root`, which may be on any file system that Spark can write to.

    Publishing deletes this process's parts once none of the last `keep_versions` versions
    references them, so readers must finish within that retention window.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int = 8) -> None:
        self.spark = apply_runtime_defaults(spark)
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._keep_versions = max(keep_versions, 1)
        self._own = _MANAGED_PARTS.setdefault(self.root, {})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest published version."""
        version = self._latest_version()
        if version == 0:
            return Snapshot(self.spark, 0, frozenset(), {})
        manifest = json.loads(self._files.read_text(self._version_path(version)))
        tables = {
            name: StoredTable(
                table["schema"], tuple(map(self._part_from_json, table["parts"]))
            )
            for name, table in manifest["tables"].items()
        }
        labels = frozenset(manifest["labels"])
        return Snapshot(self.spark, version, labels, tables, manifest.get("marks", {}))

    def table(self, name: str) -> DataFrame:
        """Read one table at the latest version."""
        return self.snapshot().table(name)

    def has_published(self, label: str) -> bool:
        """Return whether a run with this label has been published."""
        return label in self.snapshot().labels

    def register_views(self) -> None:
        """Register each table of the latest version as a temporary view of the same name."""
        snapshot = self.snapshot()
        for name in snapshot.stored:
            snapshot.table(name).createOrReplaceTempView(name)

    @contextmanager
    def publish(self, *labels: str, batch_id: int | None = None) -> Iterator[Draft]:
        """Yield a draft of the next version, and commit it if the block exits without an error.

        `labels` are committed with the tables, so `has_published` can distinguish a completed run
        from one that must be retried. On error, the block's writes are rolled back.
        """
        draft = Draft(self, labels, batch_id)
        try:
            yield draft
        except Exception:
            self._delete(draft.written)
            raise
        base = draft.base
        referenced_paths = draft.part_paths()
        if (draft.stored, draft.labels, draft.marks) != (
            base.stored,
            base.labels,
            base.marks,
        ):
            tables = {
                name: {
                    "schema": table.schema,
                    "parts": list(map(self._part_to_json, table.parts)),
                }
                for name, table in draft.stored.items()
            }
            manifest = {
                "labels": sorted(draft.labels),
                "marks": draft.marks,
                "tables": tables,
            }
            self._files.create_text(
                self._version_path(draft.version), json.dumps(manifest)
            )
            self._expire(referenced_paths, draft.version)
        self._delete(set(draft.written) - referenced_paths)

    def new_part(self, name: str) -> str:
        """Allocate a unique path for the next write to a table."""
        folder = self._files.new_folder(f"{self.root}/{name}", _PART_PREFIX)
        self._own[folder.path] = _ManagedPart(folder)
        return folder.path

    def parts_on_disk(self, name: str) -> list[str]:
        """List all part directories of a table, including unreferenced ones."""
        return self._files.reserved_folders(f"{self.root}/{name}", _PART_PREFIX)

    def sweep(self) -> list[str]:
        """Vacuum the parts written by this process that the latest version does not reference.

        Snapshots of earlier versions may become unreadable. Orphaned parts from other processes are
        not deleted: their paths are returned, and cleanup is left to the storage retention policy.
        """
        referenced_paths = self.snapshot().part_paths()
        self._delete(self._own.keys() - referenced_paths)
        all_paths = (
            path
            for name in self._files.names(self.root)
            for path in self.parts_on_disk(name)
        )
        return [path for path in all_paths if path not in referenced_paths]

    def _expire(self, referenced_paths: set[str], version: int) -> None:
        for path, part in list(self._own.items()):
            if path in referenced_paths:
                part.last_listed = version
            elif part.last_listed and part.last_listed <= version - self._keep_versions:
                self._delete([path])

    def _delete(self, paths: Iterable[str]) -> None:
        for path in self._own.keys() & paths:
            self._own.pop(path).folder.remove()

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as versions are contiguous from 1."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _part_to_json(self, part: Part) -> dict:
        """Serialize a part. Paths under the root are made relative so it can be moved or copied."""
        is_under_root = part.path.startswith(f"{self.root}/")
        path = f".{part.path.removeprefix(self.root)}" if is_under_root else part.path
        return asdict(part) | {"path": path}

    def _part_from_json(self, entry: dict) -> Part:
        path = entry["path"]
        return Part(
            **entry | {"path": self.root + path[1:] if path.startswith("./") else path}
        )
