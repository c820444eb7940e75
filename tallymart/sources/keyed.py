"""Merge-on-read upserts and deletes on Parquet. Write cost scales with the change, not the table.

Changed rows are appended with a sequence number, and reads deduplicate to the latest row per key.
Accumulated appends are compacted to keep reads cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tallymart.operators.latest import latest_per_key
from tallymart.sources.tables import ProgressMarkers, Table

DELETED_COLUMN = "_deleted"
_WRITE_COLUMN = "_write"


@dataclass(frozen=True)
class KeyedTable:
    """A table with `keys` as its primary key.

    The last write wins, unless `sequence` names a column to order changes by. In that case
    tombstones are kept indefinitely, so a late-arriving older change cannot restore a deleted row.
    Compacted files are sorted by key, so list the key column that reads filter on first.
    """

    table: Table
    keys: Sequence[str]
    sequence: str | None = None
    max_folders: int = 16

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        storage_schema = (
            StructType(list(schema))
            .add(DELETED_COLUMN, BooleanType())
            .add(_WRITE_COLUMN, LongType())
        )
        self.table.create(storage_schema)

    def read(
        self,
        predicate: Column | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        `predicate` is a condition on key columns, and `key_filter` is a function that filters out
        further keys. Both are applied before the shuffle.
        """
        folders = self.table.version().folders
        df = self.table.read(folders)
        if predicate is not None:
            df = df.where(predicate)
        if key_filter is not None:
            df = key_filter(df).select(df.columns)
        if len(folders) > 1:
            df = self._latest(df)
        return df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, _WRITE_COLUMN)

    def upsert(self, df: DataFrame, *, marks: ProgressMarkers | None = None) -> None:
        """Upsert `df`, which must have unique keys. A true `DELETED_COLUMN` deletes the key."""
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        write_version = F.lit(self.table.version().number + 1).cast("long")
        self.table.append(df.withColumn(_WRITE_COLUMN, write_version), marks=marks)
        if len(self.table.version().folders) > self.max_folders:
            self._fold()

    def replace_where(self, predicate: Column, df: DataFrame) -> None:
        """Replace all rows whose keys match `predicate` with `df`."""
        tombstones = self.read(predicate).withColumn(DELETED_COLUMN, F.lit(True))
        changes = df.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(tombstones)
        flagged_df = changes.withColumn("_incoming", ~F.col(DELETED_COLUMN))
        self.upsert(
            latest_per_key(flagged_df, self.keys, ["_incoming"]).drop("_incoming")
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [self.sequence or _WRITE_COLUMN])

    def _fold(self) -> None:
        """Compact the newest data directories into one.

        Compaction is size-tiered: an older directory is included only if the newer ones total at
        least half its row count, so the bulk of the table is rewritten less often as it grows.
        """
        remaining = list(self.table.version().folders.items())
        selected: dict[str, int] = {}
        while remaining and (
            len(selected) <= self.max_folders // 2
            or 2 * sum(selected.values()) >= remaining[-1][1]
        ):
            selected.update([remaining.pop()])
        df = self._latest(self.table.read(selected))
        if not remaining and self.sequence is None:
            df = df.where(~F.col(DELETED_COLUMN))
        self.table.replace(df.orderBy(*self.keys), folders=selected)
