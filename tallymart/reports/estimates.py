"""Approximate metrics from sketches, whose size per group is bounded regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tallymart.functions.times import day_of, month_of
from tallymart.operators.calendars import (
    fill_missing_days,
    cumulative_window,
    trailing_days_window,
)
from tallymart.plans.facts import TOKEN_COLUMNS
from tallymart.plans.layers import Source, open_layers, output_warehouse
from tallymart.reports.engagement import aggregate_conversation_activity
from tallymart.sources.warehouse import REPORTS

# Distinct user sketches have 2^14 entries, for a standard error of about 0.8%.
USER_SKETCH_BITS = 14

# A percentile's rank error is at most the number of values divided by this.
PERCENTILE_ACCURACY = 5_000

# Conversations tracked per month. Count error is at most 3.5 * total rows / this value.
TRACKED_CONVERSATIONS = 8_192

# A scan may have a million tasks, so their sketches are first merged in this many groups.
MERGE_GROUPS = 512


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct users per month and model.

    A theta sketch keeps the smallest hashes, so the estimate is independent of row order and is
    exact until the sketch is full.
    """
    layers = open_layers(spark, source)
    activity = aggregate_conversation_activity(
        layers.cleaned("chat_messages"),
        layers.staged("chat_conversations"),
        month_start=month_of("created_at"),
        model_id=F.col("model_id"),
    )
    approx_users = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS)
    )
    by_month_and_model = activity.dropna(subset="user_id").groupBy(
        "month_start", "model_id"
    )
    return by_month_and_model.agg(approx_users.alias("approx_users"))


def daily_user_sketches(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch (at most 16 kB) for each day with active users."""
    activity = aggregate_conversation_activity(
        messages, conversations, usage_date=day_of("created_at")
    ).dropna()
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS)
    return activity.groupBy("usage_date").agg(sketch.alias("users"))


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 30-day and cumulative distinct users for every day."""

    def estimate(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(window))

    return fill_missing_days(sketches, "usage_date").select(
        "usage_date",
        estimate(trailing_days_window("usage_date", 30)).alias("approx_users_30d"),
        estimate(cumulative_window("usage_date")).alias("approx_users_to_date"),
    )


def approx_rolling_active_users(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches, then estimate rolling counts from the stored sketches alone."""
    layers = open_layers(spark, source)
    messages = layers.cleaned("chat_messages")
    conversations = layers.staged("chat_conversations")
    sketch_table = output_warehouse(spark, source, warehouse_dir).table(
        REPORTS, "daily_user_sketches"
    )
    sketch_table.replace(daily_user_sketches(messages, conversations))
    return estimate_rolling_users(sketch_table.read())


def approx_token_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p95 and p99 token counts of each model's prompts and completions."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "tokens", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        open_layers(spark, source)
        .staged("chat_messages", "model_id", *TOKEN_COLUMNS)
        .toDF("model_id", "prompt", "completion")
        .unpivot("model_id", ["prompt", "completion"], "token_kind", "tokens")
        .where(F.col("tokens") > 0)
        .groupBy("model_id", "token_kind")
        .agg(
            F.count("*").alias("value_count"),
            F.max("tokens").alias("max_tokens"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_heavy_conversations(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find conversations with at least `share` of a month's raw message rows, in a single pass.

    The threshold is 10% below `share`, so that sketch error cannot exclude a true heavy hitter.
    """
    threshold = 0.9 * share
    sketch = F.expr(
        f"approx_top_k_accumulate(conversation_id, {TRACKED_CONVERSATIONS})"
    )
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_CONVERSATIONS})"
    top_k = F.expr(f"approx_top_k_estimate({combine_sql}, {math.ceil(1 / threshold)})")
    return (
        open_layers(spark, source)
        .raw("chat_messages")
        .dropna(subset=["conversation_id", "created_at"])
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(month_of("created_at").alias("month_start"), "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("messages"))
        .groupBy("month_start")
        .agg(top_k.alias("leaders"), F.sum("messages").alias("month_messages"))
        .select(
            "month_start",
            F.inline("leaders").alias("conversation_id", "approx_messages"),
            "month_messages",
        )
        .where(F.col("approx_messages") >= threshold * F.col("month_messages"))
    )
