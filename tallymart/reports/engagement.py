"""User engagement reports: active users, retention and adoption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.amounts import percent
from tallymart.functions.times import HOUR, date_key, day_of, elapsed, month_of
from tallymart.functions.usage import is_consistent, is_paid_plan
from tallymart.operators.calendars import fill_missing_days, cumulative_window
from tallymart.operators.joins import lookup
from tallymart.plans.facts import get_messages_with_user
from tallymart.plans.layers import Source, open_layers

ROLLING_DAYS = (1, 7, 30)


def aggregate_conversation_activity(
    messages: DataFrame, conversations: DataFrame, **group_by: Column
) -> DataFrame:
    """Aggregate timestamped messages to one row per conversation and `group_by` key.

    `user_id` is null if no message in the group is attributable to a user. If any is, so is the
    latest, so only that one is joined. Duplicates and skewed conversations add no join cost.
    """
    user_id = F.when(F.col("created_at") <= F.col("last_sent_at"), F.col("user_id"))
    return (
        messages.dropna(subset="created_at")
        .groupBy(
            "conversation_id",
            *[column.alias(name) for name, column in group_by.items()],
        )
        .agg(F.max("created_at").alias("last_sent_at"))
        .join(
            conversations.withColumnRenamed("id", "conversation_id"),
            "conversation_id",
            "left",
        )
        .select(user_id.alias("user_id"), *group_by)
    )


def daily_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribers with a consistent message per day, split into new and returning users."""
    layers = open_layers(spark, source)
    subscribers = layers.staged("user_subscriptions", "user_id").distinct()
    conversations = lookup(
        layers.staged("chat_conversations"), subscribers, "user_id", "inner"
    )
    messages = layers.cleaned("chat_messages").where(is_consistent())
    user_days = aggregate_conversation_activity(
        messages, conversations, day=day_of("created_at")
    ).distinct()
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
    user_id = F.col("user_id")
    return (
        user_days.withColumn("is_new", is_new)
        .groupBy(date_key("day").alias("date_key"))
        .agg(
            F.count(user_id).alias("active_users"),
            F.count(F.when(F.col("is_new"), user_id)).alias("new_users"),
            F.count(F.when(~F.col("is_new"), user_id)).alias("returning_users"),
        )
    )


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts for every day.

    Each active day counts its user until the window expires or their next active day. Each count
    is therefore a running sum of entry and exit deltas, which avoids exploding each day 30 times.
    """
    layers = open_layers(spark, source)
    messages = layers.cleaned("chat_messages")
    conversations = layers.staged("chat_conversations")
    user_days = (
        aggregate_conversation_activity(
            messages, conversations, day=day_of("created_at")
        )
        .dropna()
        .distinct()
    )
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap_counts = (
        user_days.withColumn(
            "gap", F.least(F.datediff(next_day, "day"), F.lit(max(ROLLING_DAYS)))
        )
        .groupBy("day", "gap")
        .count()
    )

    def build_delta(days: int, offset: Column, delta: Column) -> Column:
        date = F.date_add("day", offset)
        return F.struct(
            date.alias("usage_date"), F.lit(days).alias("days"), delta.alias("users")
        )

    entries = [build_delta(days, F.lit(0), F.col("count")) for days in ROLLING_DAYS]
    exits = [
        build_delta(days, F.least("gap", F.lit(days)), -F.col("count"))
        for days in ROLLING_DAYS
    ]
    columns = {days: f"users_{days}d" for days in ROLLING_DAYS}
    daily_deltas = (
        gap_counts.select("day", F.inline(F.array(*entries, *exits)))
        .groupBy("usage_date")
        .agg(
            F.max("day").alias("day"),
            *[
                F.sum(F.when(F.col("days") == n, F.col("users"))).alias(columns[n])
                for n in columns
            ],
        )
    )
    counts = fill_missing_days(daily_deltas, "usage_date").select(
        "usage_date",
        *[
            F.sum(name).over(cumulative_window("usage_date")).alias(name)
            for name in columns.values()
        ],
        F.max("day").over(Window.partitionBy()).alias("last_day"),
    )
    return (
        counts.where(F.col("usage_date") <= F.col("last_day"))
        .drop("last_day")
        .withColumn("stickiness_pct", percent(F.col("users_1d"), F.col("users_30d")))
    )


def user_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention by cohort, the month of a user's first consistent message."""
    layers = open_layers(spark, source)
    messages = layers.cleaned("chat_messages").where(is_consistent())
    user_months = aggregate_conversation_activity(
        messages, layers.staged("chat_conversations"), month=month_of("created_at")
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.dropna()
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn(
            "retention_pct", percent(F.col("active_users"), F.col("cohort_users"))
        )
    )


def adoption_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return funnel counts by sign-up month: first message, return on a later day, paid plan."""
    layers = open_layers(spark, source)
    users = layers.raw("app_users").select(
        F.col("id").alias("user_id"), F.col("created_at").alias("signed_up_at")
    )
    users = users.dropna()
    conversations = lookup(
        layers.staged("chat_conversations"), users, "user_id", "inner"
    )
    messages = layers.cleaned("chat_messages").select("conversation_id", "created_at")
    activity = (
        get_messages_with_user(messages, conversations, "signed_up_at")
        .where(F.col("created_at") >= F.col("signed_up_at"))
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )
    purchases = (
        layers.staged("user_subscriptions")
        .where(is_paid_plan())
        .groupBy("user_id")
        .agg(F.max("start_time").alias("last_paid_at"))
    )
    returned = day_of("last_at") > day_of("first_at")
    return (
        users.join(activity, "user_id", "left")
        .join(purchases, "user_id", "left")
        .groupBy(month_of("signed_up_at").alias("signup_month"))
        .agg(
            F.count("*").alias("signed_up"),
            F.count("first_at").alias("activated"),
            F.count_if(returned).alias("returned"),
            F.count_if(returned & (F.col("last_paid_at") >= F.col("first_at"))).alias(
                "converted"
            ),
            F.avg(elapsed("signed_up_at", "first_at", HOUR)).alias(
                "avg_hours_to_first_message"
            ),
        )
    )
