"""Run history and failure alerts for the nightly loads, built from their append-only log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import (
    MINUTE,
    SECOND,
    elapsed,
    timestamp_literal,
    utc_now,
)
from tallymart.operators.ordered import OrderedWindow
from tallymart.plans.audit import FAILED, RUNNING, SUCCESS
from tallymart.plans.layers import Source, open_layers, output_warehouse
from tallymart.sources.warehouse import AUDIT

UNFINISHED = "UNFINISHED"
STUCK_AFTER = timedelta(hours=2)


def summarize_load_runs(log: DataFrame) -> OrderedWindow:
    """Aggregate the log to one row per run, ordered by start time within each load."""

    def has_status(status: str) -> Column:
        return F.bool_or(F.col("status") == status)

    def max_for_status(name: str, status: str) -> Column:
        return F.max(F.when(F.col("status") == status, F.col(name)))

    def get_outcome_value(name: str) -> Column:
        on_failure = F.when(has_status(FAILED), max_for_status(name, FAILED))
        return on_failure.otherwise(max_for_status(name, SUCCESS)).alias(name)

    outcome = (
        F.when(has_status(FAILED), FAILED)
        .when(has_status(SUCCESS), SUCCESS)
        .otherwise(UNFINISHED)
    )
    runs = log.groupBy("proc_name", "start_time").agg(
        outcome.alias("outcome"),
        has_status(RUNNING).alias("has_start_row"),
        get_outcome_value("end_time"),
        get_outcome_value("rows_affected"),
        F.coalesce(
            F.max("large_count"), max_for_status("rows_affected", SUCCESS)
        ).alias("exact_count"),
        max_for_status("error_message", FAILED).alias("error_message"),
    )
    return OrderedWindow.of_any_size(runs, by=["proc_name"], order=["start_time"])


def audit_run_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's outcome, duration and row count change since the load's last success."""
    succeeded = F.col("outcome") == SUCCESS
    runs = summarize_load_runs(open_layers(spark, source).load_log())
    runs = runs.with_previous("last_success", "exact_count", among=succeeded).result()
    row_count_change = F.col("exact_count") - F.col("last_success.exact_count")
    return runs.select(
        "proc_name",
        "start_time",
        "outcome",
        "has_start_row",
        "end_time",
        elapsed("start_time", "end_time", SECOND).alias("duration_seconds"),
        "rows_affected",
        F.when(succeeded, row_count_change).alias("rows_change"),
    )


def find_failed_or_stuck_runs(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return runs that failed or are stuck, each with the load's next successful run."""
    outcome = F.col("outcome")
    is_stuck = (outcome == UNFINISHED) & (
        F.col("start_time") < timestamp_literal(as_of - STUCK_AFTER)
    )
    runs = (
        summarize_load_runs(log)
        .with_next("recovery", among=outcome == SUCCESS)
        .result()
    )
    return runs.where((outcome == FAILED) | is_stuck).select(
        "proc_name",
        "start_time",
        F.when(is_stuck, "STUCK").otherwise(FAILED).alias("alert"),
        "error_message",
        F.col("recovery.start_time").alias("recovered_at"),
        elapsed("start_time", "recovery.start_time", MINUTE).alias(
            "minutes_to_recovery"
        ),
    )


def audit_failure_alerts(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write and return one alert per load run that failed or is stuck at `as_of` (default: now)."""
    alerts_table = output_warehouse(spark, source, warehouse_dir).table(
        AUDIT, "load_alerts"
    )
    alerts_table.replace(
        find_failed_or_stuck_runs(
            open_layers(spark, source).load_log(), as_of or utc_now()
        )
    )
    return alerts_table.read()
