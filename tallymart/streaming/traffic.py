"""Streaming traffic metrics: throughput, spikes, sign-ups and active conversations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.amounts import percent
from tallymart.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    interval_literal,
    time_steps,
)
from tallymart.functions.usage import is_paid_plan
from tallymart.operators.calendars import cumulative_window
from tallymart.operators.joins import union_by_name
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, TIME, columns
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import AggregateJob
from tallymart.streaming.sliding import SlidingCounts
from tallymart.streaming.touched import upsert_and_collect_hours

TICK = 5 * MINUTE


class Throughput(AggregateJob):
    """Maintains message, error and prompt token counts per five-minute window."""

    name = "throughput"
    keys = ("window_start",)

    def totals(self) -> DataFrame:
        message_count = F.count("*")
        error_count = F.count_if("is_error")
        return (
            self.message_inserts("is_error", "prompt_tokens")
            .groupBy(floor_time("created_at", TICK).alias("window_start"))
            .agg(
                message_count.alias("messages"),
                error_count.alias("errors"),
                percent(error_count, message_count).alias("error_rate_pct"),
                F.zeroifnull(F.sum("prompt_tokens")).alias("prompt_tokens"),
            )
        )


@dataclass
class UsageSpikes(AggregateJob):
    """Detects five-minute windows whose volume exceeds `factor` times the preceding hour's mean.

    A late-arriving row can create one spike and retract the next, so whenever a count changes, its
    window and those in the following hour are re-evaluated.
    """

    name = "usage_spikes"
    keys = ("window_start",)

    factor: int = 3
    least_messages: int = 20

    def totals(self) -> DataFrame:
        window_start = floor_time("created_at", TICK).alias("window_start")
        return (
            self.message_inserts()
            .groupBy(window_start)
            .agg(F.count("*").alias("messages"))
        )

    def table(self) -> KeyedTable:
        return self.keyed_table("usage_counts", *self.keys)

    def writer(self) -> DataStreamWriter:
        schema = columns(
            window_start=TIME, messages=BIGINT, previous_hour_messages=BIGINT
        )
        self._spikes().create(schema)
        return super().writer()

    def store(self, updates: DataFrame, batch_id: int) -> None:
        if affected_hours := upsert_and_collect_hours(
            self.table(), updates, "window_start"
        ):
            counts = self.table().read(
                affected_hours.contain("window_start", before=HOUR, after=HOUR)
            )
            recompute_filter = affected_hours.contain("window_start", after=HOUR)
            self._spikes().replace_where(
                recompute_filter, self._find_spikes(counts).where(recompute_filter)
            )

    def result(self) -> DataFrame:
        return self._spikes().read()

    def _spikes(self) -> KeyedTable:
        return self.keyed_table(self.name, *self.keys)

    def _find_spikes(self, counts: DataFrame) -> DataFrame:
        windows_per_hour = HOUR // TICK
        exploded_windows = F.posexplode(
            time_steps("window_start", TICK, windows_per_hour + 1)
        )
        message_count = F.col("messages")
        is_current_window = F.col("distance") == 0
        with_baseline = (
            counts.select(
                "messages", exploded_windows.alias("distance", "window_start")
            )
            .groupBy("window_start")
            .agg(
                F.sum(F.when(is_current_window, message_count)).alias("messages"),
                F.sum(F.when(is_current_window, 0).otherwise(message_count)).alias(
                    "previous_hour_messages"
                ),
            )
        )
        exceeds_threshold = message_count * windows_per_hour > self.factor * F.col(
            "previous_hour_messages"
        )
        return with_baseline.where(
            (message_count >= self.least_messages) & exceeds_threshold
        )


class SignupTrend(AggregateJob):
    """Maintains hourly counts of registrations and paid subscription starts from two streams."""

    name = "signup_trend"
    keys = ("hour_start",)

    def totals(self) -> DataFrame:
        users = self.feed.stream("app_users").select("created_at")
        changes = self.feed.stream("subscription_changes")
        paid_inserts = changes.where((F.col("op") == "insert") & is_paid_plan())
        paid_starts = self.first_deliveries(paid_inserts.select("lsn", "start_time"))
        return (
            union_by_name([users, paid_starts.select("start_time")])
            .dropna(how="all")
            .groupBy(
                floor_time(F.coalesce("created_at", "start_time"), HOUR).alias(
                    "hour_start"
                )
            )
            .agg(
                F.count("created_at").alias("new_users"),
                F.count("start_time").alias("paid_starts"),
            )
        )

    def result(self) -> DataFrame:
        # Compute the running total on read to avoid rewriting it for every late registration.
        cumulative_users = F.sum("new_users").over(cumulative_window("hour_start"))
        return super().result().withColumn("total_users", cumulative_users)


@dataclass
class ActiveConversations(SlidingCounts):
    """Counts conversations with a message in a 30-minute window that slides every five minutes."""

    name = "active_conversations"

    window: timedelta = 6 * TICK
    slide: timedelta = TICK

    def messages(self) -> DataFrame:
        return self.message_inserts("conversation_id").dropna(subset="conversation_id")

    def result(self) -> DataFrame:
        counts = self.windows().read()
        return counts.select(
            (F.col("window_start") + interval_literal(self.window)).alias("tick_time"),
            F.col("conversations").alias("active_conversations"),
            "messages",
        )


def stream_message_throughput(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available message changes and return volume and error rate per five minutes."""
    return Throughput(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_usage_spikes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available message changes and return the windows with a volume spike."""
    return UsageSpikes(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_signup_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available users and subscriptions and return hourly sign-ups with a running total."""
    return SignupTrend(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()


def stream_active_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available message changes and return active conversations per sliding window."""
    feed = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return ActiveConversations(feed, warehouse).catch_up()
