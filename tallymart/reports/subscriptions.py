"""Subscription reports: active subscribers, churn, plan transitions and quota usage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.amounts import percent
from tallymart.functions.times import (
    DAY,
    elapsed,
    timestamp_literal,
    month_of,
    month_starts,
)
from tallymart.functions.usage import (
    is_consistent,
    is_paid_plan,
    plan_tier,
    total_tokens,
)
from tallymart.operators.calendars import count_active_terms
from tallymart.operators.intervals import ActiveTermLookup, number_islands
from tallymart.operators.joins import values_to_df
from tallymart.operators.ordered import OrderedWindow
from tallymart.periods import CLOSING_DAY, PERIOD_CLOSE, PERIOD_START
from tallymart.plans.dimensions import current_plans, latest_subscriptions
from tallymart.plans.executive import compute_monthly_churn
from tallymart.plans.facts import TOKEN_COLUMNS, with_conversation_columns
from tallymart.plans.layers import Source, open_layers


def subscription_churn(
    spark: SparkSession,
    source: Source,
    first_day: date = PERIOD_START,
    last_day: date = CLOSING_DAY,
) -> DataFrame:
    """Compute monthly churn as a percentage of the subscribers at the start of the month.

    A user counts as churned when their latest subscription has expired.
    """
    subscriptions = open_layers(spark, source).staged("user_subscriptions")
    start_dates = month_starts(first_day, last_day)
    months = values_to_df(spark, "month_start", start_dates)
    subscriber_counts = count_active_terms(
        subscriptions,
        holder="user_id",
        by=[],
        first_day=start_dates[0],
        last_day=last_day,
    ).select(
        F.col("day").alias("month_start"), F.col("holders").alias("subscribed_at_start")
    )
    return (
        months.join(subscriber_counts, "month_start", "left")
        .join(
            compute_monthly_churn(latest_subscriptions(subscriptions)),
            "month_start",
            "left",
        )
        .fillna(0)
        .withColumn(
            "churn_rate_pct",
            percent(F.col("churned_users"), F.col("subscribed_at_start")),
        )
    )


def daily_active_subscribers(
    spark: SparkSession,
    source: Source,
    first_day: date = PERIOD_START,
    last_day: date = CLOSING_DAY,
) -> DataFrame:
    """Count active subscriptions and distinct subscribers per plan at the start of each day."""
    subscriptions = open_layers(spark, source).staged("user_subscriptions")
    counts = count_active_terms(
        subscriptions,
        holder="user_id",
        by=["plan_id"],
        first_day=first_day,
        last_day=last_day,
    )
    return counts.select(
        F.col("day").alias("report_date"),
        "plan_id",
        F.col("terms").alias("subscriptions"),
        F.col("holders").alias("subscribers"),
    )


def plan_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly upgrades, downgrades and renewals between users' consecutive subscriptions."""
    subscriptions = open_layers(spark, source).staged(
        "user_subscriptions", "id", "user_id", "plan_id", "start_time"
    )
    subscriptions = subscriptions.dropna(subset=["user_id", "start_time"])
    transitions = (
        OrderedWindow.of_any_size(
            subscriptions, by=["user_id"], order=["start_time", "id"]
        )
        .with_previous("before", "plan_id")
        .result()
        .dropna(subset="before")
    )
    from_tier = plan_tier("before.plan_id")
    to_tier = plan_tier("plan_id")
    direction = (
        F.when((from_tier == 0) | (to_tier == 0), "other")
        .when(to_tier > from_tier, "upgrade")
        .when(to_tier < from_tier, "downgrade")
        .otherwise("renewal")
    )
    return transitions.groupBy(
        month_of("start_time").alias("month_start"),
        F.col("before.plan_id").alias("from_plan"),
        F.col("plan_id").alias("to_plan"),
        direction.alias("direction"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        F.avg(elapsed("before.start_time", "start_time", DAY)).alias("avg_days_before"),
    )


def paid_coverage_spells(
    spark: SparkSession, source: Source, as_of: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Merge each user's adjacent or overlapping paid subscriptions into continuous periods."""
    start = F.col("start_time")
    end = F.col("end_time")
    paid_df = (
        open_layers(spark, source)
        .staged("user_subscriptions")
        .where(F.col("user_id").isNotNull() & is_paid_plan() & (start < end))
        .select("id", "user_id", start, end)
    )
    user_window = OrderedWindow.of_any_size(
        paid_df, by=["user_id"], order=["start_time", "id"]
    )
    return (
        number_islands(user_window, "start_time", end, "spell_no")
        .groupBy("user_id", F.col("spell_no").cast("int").alias("spell_no"))
        .agg(
            F.min(start).alias("spell_start"),
            F.max(end).alias("spell_end"),
            F.count("*").alias("subscriptions"),
            (
                (F.min(start) <= timestamp_literal(as_of))
                & (timestamp_literal(as_of) < F.max(end))
            ).alias("is_ongoing"),
        )
    )


def token_quota_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each subscriber's monthly token usage with the limit of their current plan."""
    layers = open_layers(spark, source)
    usage = (
        layers.attributed("is_error", *TOKEN_COLUMNS)
        .where(is_consistent())
        .groupBy("user_id", month_of("created_at").alias("month_start"))
        .agg(F.sum(total_tokens()).alias("tokens_used"))
    )
    plans = current_plans(
        layers.staged("user_subscriptions"), layers.staged("subscription_plans")
    )
    tokens_used = F.col("tokens_used")
    token_limit = F.col("monthly_token_limit")
    return usage.join(plans, "user_id").select(
        "user_id",
        "month_start",
        "plan_id",
        tokens_used,
        token_limit,
        percent(tokens_used, token_limit).alias("usage_pct"),
        F.coalesce(tokens_used > token_limit, F.lit(False)).alias("over_limit"),
    )


def usage_by_plan_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly usage by the user's plan as of each message, not their current plan."""
    layers = open_layers(spark, source)
    lookup = ActiveTermLookup(
        layers.staged("user_subscriptions"), key="user_id", value="plan_id"
    )
    messages = layers.staged(
        "chat_messages", "conversation_id", "created_at", *TOKEN_COLUMNS
    )
    # Attach the subscription terms to the conversations to avoid shuffling the messages by user.
    usage = with_conversation_columns(
        messages.dropna(subset="created_at"),
        lookup.attach(layers.staged("chat_conversations")),
        "user_id",
        lookup.COLUMN,
        like=layers.cleaned("chat_messages"),
    )
    return (
        lookup.resolve(usage.drop("conversation_id"), at="created_at")
        .groupBy(month_of("created_at").alias("month_start"), "plan_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("active_users"),
            F.sum(total_tokens()).alias("tokens"),
        )
    )
