"""Operations dashboard tiles that count recent events.

Tiles count raw ingested rows, so updates and duplicate deliveries are counted again. The lookback
window has no upper bound, so future-dated rows are included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    as_utc,
    floor_time,
    timestamp_literal,
    utc_now,
)
from tallymart.functions.usage import is_paid_plan
from tallymart.operators.joins import values_to_df, union_by_name
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import BIGINT, STRING, TIME, columns
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import LIVE
from tallymart.streaming.job import Feed, StreamingJob, RefreshingJob, foreach_batch


def recent(
    events: DataFrame, time: str, lookback: timedelta, as_of: datetime | None = None
) -> DataFrame:
    """Return events at or after `as_of - lookback`. `as_of` defaults to the current time."""
    return events.where(
        F.col(time) >= timestamp_literal((as_of or utc_now()) - lookback)
    )


@dataclass(frozen=True)
class Tile:
    """A dashboard counter for the recent rows of an event table that match a condition."""

    name: str
    table: str
    time: str
    lookback: timedelta
    condition: Callable[[], Column] = lambda: F.lit(True)

    def count(self, events: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Return the tile's count at `as_of` (default: now) as a single row."""
        matching_events = recent(events, self.time, self.lookback, as_of).where(
            self.condition()
        )
        return matching_events.agg(F.count("*").alias(self.name))


MESSAGES = Tile("total_messages", "message_changes", "created_at", 5 * MINUTE)
ERRORS = Tile(
    "total_error_messages",
    "message_changes",
    "created_at",
    5 * MINUTE,
    lambda: F.col("is_error"),
)
NEW_USERS = Tile("total_users", "app_users", "created_at", HOUR)
PAID_STARTS = Tile(
    "total_vip_users", "subscription_changes", "start_time", HOUR, is_paid_plan
)
TILES = (MESSAGES, ERRORS, NEW_USERS, PAID_STARTS)


def compute_registration_trend(
    users: DataFrame, as_of: datetime | None = None, step: timedelta | None = None
) -> DataFrame:
    """Count registrations in the last 24 hours per timestamp, or per `step` bucket if given."""
    time_bucket = floor_time("created_at", step) if step else F.col("created_at")
    counts = (
        recent(users, "created_at", DAY, as_of)
        .groupBy(time_bucket.alias("created_at"))
        .count()
    )
    return counts.select(F.col("count").alias("total_users"), "created_at")


def count_tiles(feed: Feed, as_of: datetime | None = None) -> DataFrame:
    """Compute all four counters at `as_of` (default: now), one row per tile."""
    as_of = as_of or utc_now()
    return union_by_name(
        tile.count(feed.read(tile.table), as_of).select(
            F.lit(tile.name).alias("tile"),
            timestamp_literal(as_of - tile.lookback).alias("window_start"),
            F.col(tile.name).alias("total"),
        )
        for tile in TILES
    )


def dashboard(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the dashboard's four counters at `as_of` (default: now)."""
    return count_tiles(Extracts(spark, source_dir), as_of)


def tile_recent_messages(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count messages with a five-minute lookback from `as_of` (default: now)."""
    return MESSAGES.count(Extracts(spark, source_dir).read(MESSAGES.table), as_of)


def tile_recent_errors(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count failed messages with a five-minute lookback from `as_of` (default: now)."""
    return ERRORS.count(Extracts(spark, source_dir).read(ERRORS.table), as_of)


def tile_new_users(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count registrations with a one-hour lookback from `as_of` (default: now)."""
    return NEW_USERS.count(Extracts(spark, source_dir).read(NEW_USERS.table), as_of)


def tile_paid_subscriptions(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count paid subscription starts with a one-hour lookback from `as_of` (default: now)."""
    return PAID_STARTS.count(Extracts(spark, source_dir).read(PAID_STARTS.table), as_of)


def tile_user_trend(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count registrations per timestamp with a one-day lookback from `as_of` (default: now)."""
    return compute_registration_trend(
        Extracts(spark, source_dir).read("app_users"), as_of
    )


def tile_user_trend_hourly(
    spark: SparkSession, source_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count registrations per hour with a one-day lookback from `as_of` (default: now)."""
    return compute_registration_trend(
        Extracts(spark, source_dir).read("app_users"), as_of, step=HOUR
    )


@dataclass
class LiveDashboard(StreamingJob):
    """Incrementally updates the four counters from three input streams.

    Rows are counted in one-second buckets, which are evicted once they leave their tile's window,
    so the job retains about an hour of counts. Without `as_of`, every refresh looks back from the
    current second.
    """

    name = "dashboard"

    as_of: datetime | None = None

    def writer(self) -> DataStreamWriter:
        streams = {
            table: self.feed.stream(table) for table in {tile.table for tile in TILES}
        }
        events = union_by_name(
            streams[tile.table]
            .where(tile.condition())
            .select(F.lit(tile.name).alias("tile"), F.col(tile.time).alias("time"))
            for tile in TILES
        )
        self._seconds().create(columns(tile=STRING, second=TIME, total=BIGINT))
        self._tiles().create(columns(tile=STRING, window_start=TIME, total=BIGINT))
        return foreach_batch(events, self._refresh)

    def result(self) -> DataFrame:
        return self._tiles().read()

    def current(self) -> DataFrame:
        """Recompute the counters on demand. The stored values go stale while no rows arrive."""
        return self._count(self._window_start())

    def _tiles(self) -> Table:
        return self.warehouse.table(LIVE, self.name)

    def _seconds(self) -> Table:
        return self.warehouse.table(LIVE, "dashboard_seconds")

    def _window_start(self) -> Column:
        as_of = self.as_of or utc_now().replace(microsecond=0)
        window_starts = F.array(
            *[timestamp_literal(as_of - tile.lookback) for tile in TILES]
        )
        return F.map_from_arrays(F.lit([tile.name for tile in TILES]), window_starts)[
            F.col("tile")
        ]

    def _seconds_from(self, window_start: Column) -> DataFrame:
        return (
            self._seconds()
            .read()
            .where(F.col("second") >= floor_time(window_start, SECOND))
        )

    def _count(self, window_start: Column) -> DataFrame:
        all_tiles = values_to_df(
            self.warehouse.spark, "tile", [tile.name for tile in TILES]
        )
        return (
            union_by_name([self._seconds_from(window_start), all_tiles])
            .groupBy("tile", window_start.alias("window_start"))
            .agg(F.zeroifnull(F.sum("total")).alias("total"))
        )

    def _refresh(self, events: DataFrame, batch_id: int) -> None:
        window_start = self._window_start()
        if self._seconds().mark("batch") != batch_id:
            new_counts = events.where(F.col("time") >= window_start).select(
                "tile",
                floor_time("time", SECOND).alias("second"),
                F.lit(1).alias("total"),
            )
            combined = union_by_name([new_counts, self._seconds_from(window_start)])
            merged = combined.groupBy("tile", "second").agg(
                F.sum("total").alias("total")
            )
            self._seconds().replace(merged, marks={"batch": batch_id})
        self._tiles().replace(self._count(window_start))


@dataclass
class LiveUserTrend(RefreshingJob):
    """Maintains registration counts per timestamp over a rolling 24-hour window.

    `clock` is read at every refresh. The window never moves backwards, even if the clock does.
    """

    name = "user_trend"

    clock: Callable[[], datetime] = utc_now

    def writer(self) -> DataStreamWriter:
        self._trend().create(columns(as_of=TIME, created_at=TIME, total_users=BIGINT))
        return self.settling(
            self.feed.stream("app_users").select("created_at"), self._absorb
        )

    def result(self) -> DataFrame:
        return self._trend().read()

    def settle(self) -> None:
        if self._trend().mark("as_of") != self._now().isoformat():
            self._store([])

    def _trend(self) -> Table:
        return self.warehouse.table(LIVE, self.name)

    def _now(self) -> datetime:
        last_as_of = self._trend().mark("as_of")
        return max(
            as_utc(self.clock()), datetime.fromisoformat(last_as_of or "0001-01-02")
        )

    def _absorb(self, users: DataFrame, batch_id: int) -> None:
        if self._trend().mark("batch") != batch_id:
            self._store([users.withColumn("total_users", F.lit(1))], batch=batch_id)

    def _store(self, new_counts: list[DataFrame], **marks: int) -> None:
        as_of = self._now()
        recent_counts = recent(
            union_by_name([self.result(), *new_counts]), "created_at", DAY, as_of
        )
        trend = recent_counts.groupBy(
            timestamp_literal(as_of).alias("as_of"), "created_at"
        ).agg(F.sum("total_users").alias("total_users"))
        self._trend().replace(trend, marks={"as_of": as_of.isoformat(), **marks})
