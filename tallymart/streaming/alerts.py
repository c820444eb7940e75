"""Error spike alerts. Counts only increase, so an alert can be updated but is never retracted."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import MINUTE, floor_time, interval_literal
from tallymart.functions.usage import ALERT_THRESHOLD, ALERT_WINDOW
from tallymart.session import cached
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import RefreshingJob, AggregateJob
from tallymart.streaming.notices import Outbox, Receiver
from tallymart.streaming.sliding import SlidingCounts


def _window_end(length: timedelta) -> Column:
    return (F.col("window_start") + interval_literal(length)).alias("window_end")


@dataclass
class ErrorAlerts(RefreshingJob, AggregateJob):
    """Maintains one alert per tumbling `window` in which more than `threshold` messages failed.

    If `notify` is set, each new alert is delivered to it once per team and retried until accepted.
    """

    name = "error_alerts"
    keys = ("window_start",)

    window: timedelta = ALERT_WINDOW
    threshold: int = ALERT_THRESHOLD
    notify: Receiver | None = None

    def writer(self) -> DataStreamWriter:
        totals = self.totals()
        self.table().create(totals.schema)
        return self.settling(
            totals, self._store_and_post if self.notify else self.store
        )

    def outbox(self) -> Outbox:
        """Return the notification outbox for error alerts."""
        return Outbox(self.warehouse, "errors")

    def settle(self) -> None:
        if self.notify:
            self.outbox().deliver(self.notify)

    def _store_and_post(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.store(batch_df, batch_id)
            self.outbox().post(
                batch_df,
                period=F.col("window_start"),
                user=F.lit(None).cast("string"),
                threshold=F.lit(self.threshold),
                observed=F.col("error_count"),
            )

    def totals(self) -> DataFrame:
        return (
            self.message_inserts(errors_only=True)
            .groupBy(floor_time("created_at", self.window).alias("window_start"))
            .agg(F.count("*").alias("error_count"))
            .where(F.col("error_count") > self.threshold)
            .select("window_start", _window_end(self.window), "error_count")
        )


@dataclass
class SlidingErrorAlerts(SlidingCounts):
    """Alerts on sliding windows, one per `slide`, to catch spikes that span tumbling windows."""

    name = "sliding_error_alerts"

    window: timedelta = ALERT_WINDOW
    slide: timedelta = MINUTE
    threshold: int = ALERT_THRESHOLD

    def messages(self) -> DataFrame:
        return self.message_inserts("conversation_id", errors_only=True)

    def result(self) -> DataFrame:
        alerts = self.windows().read()
        return alerts.select(
            "window_start",
            _window_end(self.window),
            F.col("messages").alias("error_count"),
            F.col("conversations").alias("conversations_hit"),
        )


def stream_error_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: timedelta = ALERT_WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Process pending message changes and return the tumbling windows above the error threshold."""
    feed = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return ErrorAlerts(feed, warehouse, window, threshold).catch_up()


def stream_sliding_error_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: timedelta = ALERT_WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Process pending message changes and return the sliding windows above the error threshold."""
    feed = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return SlidingErrorAlerts(feed, warehouse, window, threshold=threshold).catch_up()
