"""Type 2 slowly changing dimensions, built from dated snapshots."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import union_by_name
from tallymart.operators.keys import next_key, number_rows

# The end date of a version that has not been superseded.
OPEN_END_DATE = date(9999, 12, 31)

SNAPSHOT_COLUMN = "snapshot_date"
START_COLUMN = "effective_start_date"
END_COLUMN = "effective_end_date"
IS_CURRENT_COLUMN = "is_current"


@dataclass(frozen=True)
class Type2History:
    """Builds SCD Type 2 versions from snapshots of the rows identified by `key`.

    A snapshot row has `key`, `snapshot_date`, `effective_start_date` and any attributes; rows with
    the same key and snapshot date must be exact duplicates. A row starts a new version if its key
    has none, or if a `tracked` column differs from the current version, which then ends the day
    before. Changes to or from null are ignored unless `null_is_change` is set. A key that is absent
    from a snapshot is left unchanged.
    """

    key: str
    tracked: Sequence[str]
    null_is_change: bool = False

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Return one row per version, with `version_no`, `effective_end_date` and `is_current`.

        Each row is compared with the current version rather than the previous row; with nulls the
        two can give different results. Each key's rows are therefore collected and folded in order.
        This is safe at any table size, because a key has at most one row per day and duplicates
        are removed before the shuffle.
        """
        attributes = [
            name
            for name in snapshots.columns
            if name not in (self.key, SNAPSHOT_COLUMN)
        ]
        sorted_snapshots = F.sort_array(
            F.collect_set(F.struct(SNAPSHOT_COLUMN, *attributes))
        )
        versions_by_key = (
            snapshots.groupBy(self.key)
            .agg(sorted_snapshots.alias("rows"))
            .select(self.key, self._opening(F.col("rows")).alias("opening"))
        )
        next_start_dates = F.slice(
            F.col("opening")[START_COLUMN], 2, F.size("opening")
        ).alias("successor")
        exploded = versions_by_key.select(
            self.key,
            F.posexplode(F.arrays_zip("opening", next_start_dates)).alias(
                "index", "pair"
            ),
        )
        next_start_date = F.col("pair.successor")
        return exploded.select(
            self.key,
            "pair.opening.*",
            (F.col("index") + 1).alias("version_no"),
            F.coalesce(F.date_sub(next_start_date, 1), F.lit(OPEN_END_DATE)).alias(
                END_COLUMN
            ),
            next_start_date.isNull().cast("int").alias(IS_CURRENT_COLUMN),
        )

    def build(self, snapshots: DataFrame, surrogate_key: str) -> DataFrame:
        """Build a new dimension, assigning surrogate keys in order of snapshot date and key."""
        numbered = number_rows(
            self.versions(snapshots), [SNAPSHOT_COLUMN, self.key], surrogate_key
        )
        return numbered.drop(SNAPSHOT_COLUMN, "version_no")

    def merge(
        self, dimension: DataFrame, snapshots: DataFrame, surrogate_key: str
    ) -> DataFrame:
        """Merge new snapshots into `dimension`. Existing versions keep their surrogate keys."""
        is_current = F.col(IS_CURRENT_COLUMN) == 1
        # The current version has a null snapshot date, so it sorts first and seeds its key's fold.
        versions = self.versions(
            union_by_name(
                [
                    snapshots,
                    dimension.where(is_current).drop(END_COLUMN, IS_CURRENT_COLUMN),
                ]
            )
        )
        is_new = F.col(surrogate_key).isNull()
        inserted = number_rows(
            versions.where(is_new).drop(surrogate_key),
            [SNAPSHOT_COLUMN, self.key],
            surrogate_key,
            first=next_key(dimension, surrogate_key),
        )
        merged = union_by_name(
            [dimension.where(~is_current), versions.where(~is_new), inserted]
        )
        return merged.select(dimension.columns)

    def _differs(self, row: Column, current: Column) -> Column:
        def has_changed(name: str) -> Column:
            new, old = row[name], current[name]
            return ~new.eqNullSafe(old) if self.null_is_change else new != old

        return reduce(operator.or_, map(has_changed, self.tracked))

    def _opening(self, rows: Column) -> Column:
        """Filter one key's sorted snapshot rows to those that start a new version."""

        def make_state(current: Column, change_flags: Column) -> Column:
            return F.struct(current.alias("stored"), change_flags.alias("verdicts"))

        # Accumulate one y/n flag per row. Appending the rows would copy them at every step.
        def update_state(acc: Column, row: Column) -> Column:
            current = acc["stored"]
            change_flags = acc["verdicts"]
            when_changed = F.when(
                self._differs(row, current),
                make_state(row, F.concat(change_flags, F.lit("y"))),
            )
            return when_changed.otherwise(
                make_state(current, F.concat(change_flags, F.lit("n")))
            )

        final_state = F.aggregate(
            F.slice(rows, 2, F.size(rows)),
            make_state(rows[0], F.lit("y")),
            update_state,
        )
        change_flags = F.split(final_state["verdicts"], "")
        changed_rows = F.zip_with(
            rows, change_flags, lambda row, flag: F.when(flag == "y", row)
        )
        return F.array_compact(changed_rows)
