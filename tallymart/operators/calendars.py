"""Operators for time series with one row per day, month or hour.

The size of such a series is bounded by the calendar, however much data it aggregates, so it is safe
to order in a single window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.functions.times import ceil_to_date


def cumulative_window(period_column: str, *by: Column | str) -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(period_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def trailing_days_window(day_column: str, num_days: int) -> WindowSpec:
    """Return a window over the trailing `num_days` calendar days, including the current day."""
    return Window.orderBy(F.unix_date(day_column)).rangeBetween(1 - num_days, 0)


def fill_missing_days(series: DataFrame, day_column: str) -> DataFrame:
    """Add a row of nulls for each day missing between the first and last of a daily series."""
    fill_until = F.coalesce(
        F.date_sub(F.lead(day_column).over(Window.orderBy(day_column)), 1), day_column
    )
    expanded = series.withColumn("_until", fill_until)
    expanded = expanded.withColumn("_day", F.explode(F.sequence(day_column, "_until")))
    is_original = F.col("_day") == F.col(day_column)
    values = [
        F.when(is_original, F.col(name)).alias(name)
        for name in series.columns
        if name != day_column
    ]
    return expanded.select(F.col("_day").alias(day_column), *values)


def count_active_terms(
    terms: DataFrame, *, holder: str, by: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Count the terms active at 00:00 of each day, and their distinct holders.

    A term is active from `start_time` (inclusive) to `end_time` (exclusive, open-ended if null).
    The result has `by`, `day`, `terms` and `holders`, for days with at least one active term.

    Terms are not exploded into days. Each emits a delta of +1 on its first day and -1 after its
    last. Deltas are pre-aggregated per holder and day, so no holder has more rows than days.
    """
    day_after_last = F.date_add(F.lit(last_day), 1)
    start_day = F.greatest(ceil_to_date("start_time"), F.lit(first_day))
    end_day = F.least(ceil_to_date("end_time"), day_after_last)
    deltas = F.explode(F.create_map(start_day, F.lit(1), end_day, F.lit(-1))).alias(
        "day", "step"
    )
    holder_deltas = (
        terms.dropna(subset=[holder, "start_time"])
        .where(start_day < end_day)
        .select(holder, *by, deltas)
        .groupBy(holder, *by, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("held", F.sum("step").over(cumulative_window("day", holder, *by)))
    )
    is_active = F.col("held") > 0
    was_active = F.col("held") > F.col("step")
    daily_deltas = holder_deltas.groupBy(*by, "day").agg(
        F.sum("step").alias("terms"),
        F.sum(is_active.cast("int") - was_active.cast("int")).alias("holders"),
    )
    running_totals = daily_deltas.select(
        *by,
        "day",
        F.lead("day").over(Window.partitionBy(*by).orderBy("day")).alias("next_step"),
        *[
            F.sum(name).over(cumulative_window("day", *by)).alias(name)
            for name in ("terms", "holders")
        ],
    )
    exploded_days = F.explode(F.sequence("day", F.date_sub("next_step", 1))).alias(
        "day"
    )
    return running_totals.where(F.col("terms") > 0).select(
        *by, exploded_days, "terms", "holders"
    )
