"""Running aggregates within ordered groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.joins import union_by_name
from tallymart.operators.sizing import has_skewed_group
from tallymart.session import materialize

# `F.sum`, `F.min` or `F.max`, and the value to apply it to.
RunningAggregate = tuple[Callable[[Column | str], Column], Column]

RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order` and add the ascending partition ID as `RANGE_COLUMN`.

    Spark picks the boundaries by sampling, so materialize the result if it is used more than once.
    """
    return df.repartitionByRange(*order).withColumn(
        RANGE_COLUMN, F.spark_partition_id()
    )


@dataclass(frozen=True)
class OrderedWindow:
    """Rows grouped on the `by` columns, with each group sorted by `order`.

    Constructed directly, this is a plain window, which suits groups of bounded size. Use
    `of_any_size` for groups that grow with the data.
    """

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of_any_size(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedWindow:
        """Create a window that is range-partitioned only if a group is skewed."""
        return (
            cls.split(df, by, order) if has_skewed_group(df, by) else cls(df, by, order)
        )

    @classmethod
    def split(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> OrderedWindow:
        """Create a window for groups that are too large for one task.

        The rows are evenly range-partitioned. Each partition is then scanned independently, seeded
        with one carry row that aggregates the preceding partitions.
        """
        return cls(materialize(partition_by_range(df, [*by, *order])), by, order)

    def result(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self.rows.drop(RANGE_COLUMN)

    def where(self, condition: Column) -> OrderedWindow:
        """Filter the rows by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def with_earlier(self, **aggregates: RunningAggregate) -> OrderedWindow:
        """Add aggregates over the rows before each row in its group; null where there are none."""
        return self._scan(aggregates, F.asc)

    def with_later(self, **aggregates: RunningAggregate) -> OrderedWindow:
        """Add aggregates over the rows after each row in its group; null where there are none."""
        return self._scan(aggregates, F.desc)

    def with_previous(
        self, name: str, *columns: str, among: Column | None = None
    ) -> OrderedWindow:
        """Add a struct of the sort keys and `columns` from the previous row matching `among`."""
        return self.with_earlier(**{name: (F.max, self._tagged(columns, among))})

    def with_next(
        self, name: str, *columns: str, among: Column | None = None
    ) -> OrderedWindow:
        """Add a struct of the sort keys and `columns` from the next row matching `among`."""
        return self.with_later(**{name: (F.min, self._tagged(columns, among))})

    def _tagged(self, columns: Sequence[str], among: Column | None) -> Column:
        row = F.struct(*self.order, *columns)
        return row if among is None else F.when(among, row)

    def _scan(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> OrderedWindow:
        def accumulate(
            df: DataFrame, by: Sequence[str], order: Sequence[Column]
        ) -> DataFrame:
            window = Window.partitionBy(*by).orderBy(*order)
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {
                    name: agg_func(name).over(window)
                    for name, agg_func in agg_funcs.items()
                }
            )

        agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
        df = self.rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        order = [direction(name) for name in self.order]
        if RANGE_COLUMN not in df.columns:
            return replace(self, rows=accumulate(df, self.by, order))

        subtotals = (
            self._at_range_edges(df)
            .groupBy(*self.by, RANGE_COLUMN)
            .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        )
        carry_rows = accumulate(subtotals, self.by, [direction(RANGE_COLUMN)])
        seeded = union_by_name([df, carry_rows.withColumn(_CARRY_COLUMN, F.lit(True))])
        scanned = accumulate(
            seeded, [*self.by, RANGE_COLUMN], [F.desc_nulls_last(_CARRY_COLUMN), *order]
        )
        return replace(
            self, rows=scanned.where(F.col(_CARRY_COLUMN).isNull()).drop(_CARRY_COLUMN)
        )

    def _at_range_edges(self, df: DataFrame) -> DataFrame:
        """Keep the rows of each partition's first and last group; no others can span partitions."""
        group = F.struct(*self.by)
        boundary_groups = self.rows.groupBy(RANGE_COLUMN).agg(
            F.array(F.min(group), F.max(group)).alias("edges")
        )
        # Safe to broadcast: there are two rows per shuffle partition, regardless of table size.
        boundary_groups = F.broadcast(
            boundary_groups.select(F.explode("edges").alias("_edge"))
        )
        return df.join(boundary_groups, group == F.col("_edge"), "left_semi")
