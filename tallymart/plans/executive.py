"""Monthly executive report, rebuilt after each successful load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.amounts import message_cost, percent, total_cost
from tallymart.functions.times import month_of
from tallymart.operators.calendars import cumulative_window
from tallymart.plans.loads import load_keyed_dimensions, load_table
from tallymart.plans.staging import CLEANED_TABLES, stage_from_extracts
from tallymart.sources.warehouse import MART, REPORTS, Warehouse


def compute_monthly_churn(users: DataFrame) -> DataFrame:
    """Count users whose latest subscription, as given in `users`, expired in each month."""
    expired = users.where(
        F.col("user_id").isNotNull() & (F.col("active_status") == "Expired")
    )
    by_month = expired.groupBy(month_of("end_time").alias("month_start"))
    return by_month.agg(F.count("*").alias("churned_users"))


def build_executive_summary(facts: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Aggregate usage, active users, error rate, cost and churn for each month with fact rows."""
    # A user's active days fit in one bitmask, so a single pass yields all three distinct counts.
    day_bit = F.expr("shiftleft(1L, dayofmonth(message_created_at))")
    user_metrics = (
        facts.dropna(subset="message_created_at")
        .groupBy(month_of("message_created_at").alias("month_start"), "user_sk")
        .agg(
            F.count("*").alias("facts"),
            F.count_if("is_error").alias("errors"),
            total_cost(message_cost()).alias("cost"),
            F.bit_or(day_bit).alias("days"),
        )
    )
    active_user_days = F.sum(
        F.when(F.col("user_sk").isNotNull(), F.bit_count("days")).otherwise(0)
    )
    monthly_metrics = user_metrics.groupBy("month_start").agg(
        F.sum("facts").alias("messages"),
        F.count("user_sk").alias("active_users"),
        (active_user_days / F.bit_count(F.bit_or("days"))).alias(
            "avg_daily_active_users"
        ),
        percent(F.sum("errors"), F.sum("facts")).alias("error_rate_pct"),
        total_cost("cost").alias("token_cost"),
    )
    return (
        monthly_metrics.withColumn(
            "cumulative_cost",
            F.sum("token_cost").over(cumulative_window("month_start")),
        )
        .join(compute_monthly_churn(dim_users), "month_start", "left")
        .fillna({"churned_users": 0})
    )


def publish_executive_report(warehouse: Warehouse) -> int:
    """Rebuild `reports.executive_monthly` from the mart tables."""
    facts, users = (
        warehouse.table(MART, name).read() for name in ("fact_messages", "dim_users")
    )
    return warehouse.table(REPORTS, "executive_monthly").replace(
        build_executive_summary(facts, users)
    )


def refresh_executive_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the fact table and, on success, rebuild and return the monthly executive report."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, CLEANED_TABLES)
    load_keyed_dimensions(warehouse)
    load_table(warehouse, "fact_messages")
    publish_executive_report(warehouse)
    return warehouse.table(REPORTS, "executive_monthly").read()
