"""CDC ingestion jobs: raw landing, deduplication, routing, schema drift and current state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.payloads import field_types, parse_object
from tallymart.functions.times import MINUTE, SECOND, elapsed
from tallymart.plans.changes import as_upserts
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, SUBSCRIPTION_IMAGE, columns
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import AppendJob, StreamingJob, AggregateJob, foreach_batch

# Maps stream names to the sources that have a dedicated event table. Changes from all other
# sources go to the `UNROUTED` table.
EVENT_TABLES = {
    "message_changes": "messages",
    "app_users": "users",
    "subscription_changes": "user_subscriptions",
}
UNROUTED = "unrouted"


class FeedLanding(AppendJob):
    """Appends each raw change feed row, unmodified, to its source's event table.

    The event tables are partitions of a single sink, so the feed is read once and each micro-batch
    commits atomically across all of them.
    """

    name = "events"
    partition_by = ("event_table",)

    def rows(self) -> DataFrame:
        source = F.col("source_table")
        destination = F.when(source.isin(*EVENT_TABLES.values()), source).otherwise(
            UNROUTED
        )
        return self.feed.stream("change_feed").select(
            destination.alias("event_table"), "*"
        )

    def event_table(self, name: str) -> DataFrame:
        """Return one event table, scanning only its partition."""
        return self.result().where(F.col("event_table") == name).drop("event_table")


class DeduplicatedChanges(AppendJob):
    """Writes each message change exactly once, no matter how late its duplicates arrive."""

    name = "unique_changes"

    def rows(self) -> DataFrame:
        return self.first_deliveries(self.feed.stream("message_changes"))


@dataclass
class InsertRouter(AppendJob):
    """Routes message inserts to a main table, quarantining invalid event times in a side table.

    A message is classified as late or future-dated by comparing its event time to its commit time.
    """

    name = "message_inserts"
    partition_by = ("destination",)

    late_after: timedelta = 10 * MINUTE
    future_after: timedelta = MINUTE

    def rows(self) -> DataFrame:
        inserts_df = self.feed.stream("message_changes").where(F.col("op") == "insert")
        lag = elapsed("created_at", "committed_at", SECOND)
        reject_reason = (
            F.when(lag.isNull(), "no_time")
            .when(lag > self.late_after / SECOND, "late")
            .when(lag < -self.future_after / SECOND, "future")
        )
        destination = F.when(reject_reason.isNull(), "main").otherwise("side")
        routing_columns = {
            "lag_seconds": lag,
            "problem": reject_reason,
            "destination": destination,
        }
        return self.first_deliveries(inserts_df).withColumns(routing_columns)

    def main_table(self) -> DataFrame:
        """Return the on-time inserts."""
        return (
            self.result()
            .where(F.col("destination") == "main")
            .drop("problem", "destination")
        )

    def side_table(self) -> DataFrame:
        """Return the inserts that are late, future-dated or missing a timestamp."""
        return self.result().where(F.col("destination") == "side").drop("destination")


class FeedFields(AggregateJob):
    """Tracks schema drift by recording the fields and JSON types in each source's payloads."""

    name = "feed_fields"
    keys = ("source_table", "field_name", "json_type")

    def totals(self) -> DataFrame:
        parsed_df = self.feed.stream("change_feed").withColumn(
            "fields", parse_object("payload")
        )
        # Values are dropped before the shuffle, as only names and types are counted.
        types_df = parsed_df.withColumn("fields", field_types(F.col("fields"))).drop(
            "payload", "op"
        )
        return (
            self.first_deliveries(types_df)
            .withColumn("field", F.explode_outer("fields"))
            .where(F.isnull("fields") | F.isnotnull("field"))
            .groupBy(
                "source_table",
                "field.field_name",
                F.coalesce("field.json_type", F.lit("malformed")).alias("json_type"),
            )
            .agg(
                F.count("*").alias("changes"),
                F.min("lsn").alias("first_lsn"),
                F.max("lsn").alias("last_lsn"),
            )
        )


class CurrentSubscriptions(StreamingJob):
    """Maintains the latest state of each subscription, even when changes arrive out of order."""

    name = "current_subscriptions"

    def writer(self) -> DataStreamWriter:
        table = self._table()
        table.create(columns(**SUBSCRIPTION_IMAGE, last_lsn=BIGINT))
        changes_df = self.feed.stream("subscription_changes")
        return foreach_batch(
            changes_df, lambda batch_df, _: table.upsert(as_upserts(batch_df))
        )

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        return self.keyed_table(self.name, "id", sequence="last_lsn")


def stream_late_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route available message inserts and return those quarantined for invalid event times."""
    job = InsertRouter(Extracts(spark, source_dir), Warehouse(spark, warehouse_dir))
    job.catch_up()
    output_columns = (
        "lsn",
        "id",
        "created_at",
        "committed_at",
        "lag_seconds",
        "problem",
    )
    return job.side_table().select(*output_columns)


def stream_schema_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available change feed events and return every field and type observed so far."""
    return FeedFields(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
