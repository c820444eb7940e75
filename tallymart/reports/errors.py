"""Model call error reports: rates, distribution and incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.amounts import percent
from tallymart.functions.times import (
    MINUTE,
    day_of,
    elapsed,
    floor_time,
    interval_literal,
    time_steps,
)
from tallymart.functions.usage import ALERT_THRESHOLD, ALERT_WINDOW, is_consistent
from tallymart.operators.calendars import trailing_days_window
from tallymart.operators.intervals import number_islands
from tallymart.operators.ordered import OrderedWindow
from tallymart.plans.layers import Source, open_layers
from tallymart.session import materialize


def daily_error_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily and trailing 7-day error rates of consistent messages."""
    daily = (
        open_layers(spark, source)
        .staged("chat_messages", "created_at", "is_error", "completion_tokens")
        .where(is_consistent() & F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("usage_date"))
        .agg(F.count("*").alias("messages"), F.count_if("is_error").alias("errors"))
    )
    window_7d = trailing_days_window("usage_date", 7)
    return daily.withColumns(
        {
            "error_rate_pct": percent(F.col("errors"), F.col("messages")),
            "error_rate_7d_pct": percent(
                F.sum("errors").over(window_7d), F.sum("messages").over(window_7d)
            ),
        }
    )


def count_errors_by_day(facts: DataFrame, *by: str) -> DataFrame:
    """Count errors by day and the `by` columns, with shares of the daily and overall totals."""
    group_columns = ("date_key", *by)
    failures = facts.where("is_error")
    # Errors with a null date form their own group, so the join key must be non-null.
    counts = materialize(
        failures.groupBy(*group_columns)
        .agg(F.count("*").alias("errors"))
        .withColumn("day", F.coalesce("date_key", F.lit("")))
    )
    totals = counts.groupBy("day").agg(F.sum("errors").alias("of_day"))
    totals = totals.withColumn("of_all", F.sum("of_day").over(Window.partitionBy()))
    return counts.join(totals, "day").select(
        *group_columns,
        "errors",
        percent(F.col("errors"), F.col("of_day")).alias("share_of_day_pct"),
        percent(F.col("errors"), F.col("of_all")).alias("share_of_all_pct"),
    )


def error_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count errors by day, model and feedback category, with daily and overall shares."""
    by = ("model_id", "last_category")
    return count_errors_by_day(
        open_layers(spark, source).facts("date_key", "is_error", *by), *by
    )


def find_incidents(
    minute_counts: DataFrame, window: timedelta, threshold: int
) -> DataFrame:
    """Merge sliding windows (one-minute slide) with over `threshold` failures into incidents."""
    alerts = (
        minute_counts.where(F.col("failures") > 0)
        .withColumn("start", F.explode(time_steps("minute", -MINUTE, window // MINUTE)))
        .groupBy("start")
        .agg(F.sum("failures").alias("errors"))
        .where(F.col("errors") > threshold)
    )
    end = F.col("start") + interval_literal(window)
    # There is at most one alert per calendar minute, so sorting in a single partition is safe.
    return (
        number_islands(
            OrderedWindow(alerts, by=[], order=["start"]), "start", end, "incident"
        )
        .groupBy("incident")
        .agg(
            F.min("start").alias("incident_start"),
            F.max(end).alias("incident_end"),
            F.max("errors").alias("peak_errors"),
        )
        .drop("incident")
    )


def error_incidents(
    spark: SparkSession,
    source: Source,
    window: timedelta = ALERT_WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Merge overlapping error alerts into incidents, each with the model that failed most.

    Messages are read once and aggregated per minute and model. Only those aggregates are joined
    to the incidents.
    """
    usage = materialize(
        open_layers(spark, source)
        .staged("chat_messages", "model_id", "is_error", "created_at")
        .dropna(subset="created_at")
        .groupBy(floor_time("created_at", MINUTE).alias("minute"), "model_id")
        .agg(F.count("*").alias("calls"), F.count_if("is_error").alias("failures"))
    )
    incidents = find_incidents(usage, window, threshold)
    incident_columns = incidents.columns

    duration = elapsed("incident_start", "incident_end", MINUTE).cast("int")
    per_model = (
        incidents.withColumn(
            "minute", F.explode(time_steps("incident_start", MINUTE, duration))
        )
        .join(usage, "minute")
        .groupBy(*incident_columns, "model_id")
        .agg(F.sum("calls").alias("calls"), F.sum("failures").alias("failures"))
    )
    is_affected_model = F.col("model_id").isNotNull() & (F.col("failures") > 0)
    rank_key = F.when(is_affected_model, F.struct(-F.col("failures"), "model_id"))
    return per_model.groupBy(*incident_columns).agg(
        F.sum("calls").alias("messages"),
        F.sum("failures").alias("errors"),
        F.min(rank_key)["model_id"].alias("top_model_id"),
    )
