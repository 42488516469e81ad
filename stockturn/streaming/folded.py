"""Merge-on-read tables for streams. Write cost scales with the update size, not the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stockturn.primitives.joins import semi_join, lookup_join
from stockturn.primitives.narrowing import prefilter_by_keys
from stockturn.schemas import Schema
from stockturn.sources.tables import empty_table
from stockturn.sources.warehouse import Draft, Snapshot

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of appended updates, which `fold` merges into the current rows for each `key`.

    Updates are sorted by key, so Parquet statistics enable data skipping when reading a few keys.
    Once there are more than `max_parts` uncompacted parts, they are compacted into one settled
    part, which is never rewritten.
    """

    name: str
    schema: Schema
    key: str
    fold: MergeFunction = lambda updates_df: updates_df
    max_parts: int = 16

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Merge all updates and return the current rows."""
        return self.fold(self._updates(snapshot))

    def read_for(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the materialized table `keys_df`."""
        candidates_df = prefilter_by_keys(self._updates(snapshot), keys_df, self.key)
        return self.fold(
            semi_join(candidates_df, keys_df, self.key).select(*self.schema)
        )

    def update(self, draft: Draft, updates_df: DataFrame) -> None:
        """Append one update, compacting if `max_parts` is exceeded."""
        draft.create(self.name, self.schema)
        draft.append(self.name, updates_df.sortWithinPartitions(self.key))
        if (
            sum(not part.settled for part in draft.stored[self.name].parts)
            > self.max_parts
        ):
            compacted_df = self.fold(draft.unsettled(self.name)).sortWithinPartitions(
                self.key
            )
            draft.settle(self.name, compacted_df, final=lit(True), affected=lit(True))

    def _updates(self, snapshot: Snapshot) -> DataFrame:
        if self.name not in snapshot:
            return empty_table(snapshot.spark, self.schema)
        return snapshot.table(self.name)


def merge_by_latest_revision(key: str) -> MergeFunction:
    """Return a merge function that keeps all rows with the highest `revision` for each key."""

    def merge(updates_df: DataFrame) -> DataFrame:
        latest_df = updates_df.groupBy(key).agg(F.max("revision").alias("revision"))
        return lookup_join(updates_df, latest_df, [key, "revision"]).select(
            *updates_df.columns
        )

    return merge


def merge_by_sum(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums every other column."""

    def merge(updates_df: DataFrame) -> DataFrame:
        value_columns = (column for column in updates_df.columns if column not in keys)
        return updates_df.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in value_columns)
        )

    return merge
