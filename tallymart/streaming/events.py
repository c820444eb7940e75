"""Typed event tables parsed from the change feed, for dashboard tiles and other streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.payloads import parse_object, typed_value
from tallymart.functions.times import day_of, utc_now
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import SCHEMAS
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import AppendJob
from tallymart.streaming.landing import EVENT_TABLES
from tallymart.streaming.tiles import TILES, count_tiles


class TypedEvents(AppendJob):
    """Parses each change feed event once, using the declared schema of its source table.

    Each event produces one row; values that do not strictly match the column type become null.
    Output is partitioned by source table and event date, so reads of recent events can prune
    older partitions.
    """

    name = "typed_events"
    partition_by = ("source_table", "event_date")

    def rows(self) -> DataFrame:
        feed_df = self.feed.stream("change_feed")
        payload_columns = {
            column.name: typed_value(F.col("fields"), column.name, column.dataType)
            for table in EVENT_TABLES
            for column in SCHEMAS[table]
            if column.name not in feed_df.columns
        }
        is_subscription = F.col("source_table") == EVENT_TABLES["subscription_changes"]
        event_time = F.when(is_subscription, F.col("start_time")).otherwise(
            F.col("created_at")
        )
        return (
            feed_df.where(F.col("source_table").isin(*EVENT_TABLES.values()))
            .withColumn("fields", parse_object("payload"))
            .withColumns(payload_columns)
            .withColumn("event_date", day_of(event_time))
            .drop("fields", "payload")
        )


@dataclass(frozen=True)
class LandedEvents:
    """A feed backed by the output of `landing`, optionally limited to events on or after `since`.

    Non-event tables are read from the landing job's upstream feed.
    """

    landing: TypedEvents
    since: date | None = None

    def stream(self, table: str) -> DataFrame:
        """Return `table` as a streaming DataFrame."""
        if table not in EVENT_TABLES:
            return self.landing.feed.stream(table)
        return self._events(self.landing.follow(), table)

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of `table`."""
        if table not in EVENT_TABLES:
            return self.landing.feed.read(table)
        return self._events(self.landing.result(), table)

    def _events(self, df: DataFrame, table: str) -> DataFrame:
        if self.since:
            df = df.where(F.col("event_date") >= self.since)
        return df.where(F.col("source_table") == EVENT_TABLES[table])[
            SCHEMAS[table].names
        ]


def feed_dashboard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse new change feed events and return dashboard counts as of the feed's latest commit."""
    job = TypedEvents(Extracts(spark, source_dir), Warehouse(spark, warehouse_dir))
    job.catch_up()
    last_commit = (
        job.feed.read("change_feed")
        .agg(F.max("committed_at").cast("string"))
        .first()[0]
    )
    as_of = datetime.fromisoformat(last_commit) if last_commit else utc_now()
    since = as_of - max(tile.lookback for tile in TILES)
    return count_tiles(LandedEvents(job, since.date()), as_of)
