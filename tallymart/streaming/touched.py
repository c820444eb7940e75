"""Track the hours affected by a micro-batch so that only those are recomputed."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallymart.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    elapsed,
    floor_time,
    timestamp_literal,
)
from tallymart.sources.keyed import KeyedTable


def _collect_hours(time_col: str) -> Column:
    epoch_hour = elapsed(
        timestamp_literal(EPOCH),
        floor_time(F.col(time_col).cast("timestamp_ntz"), HOUR),
        HOUR,
    )
    return F.collect_set(epoch_hour.cast("long"))


@dataclass(frozen=True)
class AffectedHours:
    """Half-open intervals covering a set of hours. Falsy when empty.

    Hours are stored as epoch offsets because a `datetime` would overflow near years 1 and 9999.
    """

    periods: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, hours: Iterable[int], most_periods: int = 32) -> AffectedHours:
        """Merge `hours` into at most `most_periods` intervals, splitting at the largest gaps."""
        hours = sorted(hours)
        if not hours:
            return cls(())
        gaps = [
            (hour + 1, next_hour)
            for hour, next_hour in pairwise(hours)
            if next_hour > hour + 1
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most_periods - 1]
        bounds = [
            hours[0],
            *(bound for gap in sorted(largest_gaps) for bound in gap),
            hours[-1] + 1,
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> AffectedHours:
        """Build intervals covering the distinct hours in `time_col`."""
        return cls.covering(df.agg(_collect_hours(time_col)).first()[0])

    def __bool__(self) -> bool:
        return bool(self.periods)

    def contain(
        self,
        time_col: str,
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> Column:
        """Build a predicate on the padded intervals that supports Parquet data skipping."""

        def to_timestamp_sql(offset: timedelta) -> str:
            return f"TIMESTAMP_NTZ '{EPOCH}' + INTERVAL {offset // MICROSECOND} MICROSECONDS"

        predicates = [
            f"{time_col} >= {to_timestamp_sql(start * HOUR - before)} AND {time_col} < {to_timestamp_sql(end * HOUR + after)}"
            for start, end in self.periods
        ]
        return F.expr(" OR ".join(predicates))


def upsert_and_collect_hours(
    table: KeyedTable, df: DataFrame, time_col: str
) -> AffectedHours:
    """Upsert `df` and collect the affected hours from `time_col` in the same pass."""
    observation = Observation()
    table.upsert(df.observe(observation, _collect_hours(time_col).alias("hours")))
    return AffectedHours.covering(observation.get["hours"])
