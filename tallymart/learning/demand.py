"""Daily token demand forecasting per model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.times import day_of, midnight
from tallymart.functions.usage import consumed_tokens
from tallymart.periods import FORECAST_START
from tallymart.plans.facts import TOKEN_COLUMNS
from tallymart.plans.layers import Source, open_layers
from tallymart.session import materialize

DAYS_PER_WEEK = 7
BASELINE_DAYS = 4 * DAYS_PER_WEEK

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7

# A day is an outlier if its mean tokens per message exceed this multiple of the model's median.
OUTLIER_FACTOR = 5

# Weighted sums use decimals so that results do not depend on summation order.
_DECIMAL_TYPE = "decimal(38, 18)"


def daily_demand(messages_df: DataFrame, start: date) -> DataFrame:
    """Aggregate raw `tokens` and outlier-capped `usual` tokens by model and days before `start`.

    One oversized prompt can outweigh weeks of traffic, so on outlier days `usual` is the message
    count times the model's largest non-outlier daily mean message size. At least half of each
    model's days are left uncapped.
    """
    daily_df = (
        messages_df.where(F.col("created_at") < midnight(F.lit(start)))
        .dropna(subset="model_id")
        .groupBy(
            "model_id", F.datediff(F.lit(start), day_of("created_at")).alias("age")
        )
        .agg(
            F.sum(consumed_tokens()).alias("tokens"),
            F.count_if(consumed_tokens() > 0).alias("n"),
        )
    )
    avg_size = F.try_divide("tokens", "n")
    window = Window.partitionBy("model_id")
    daily_df = daily_df.withColumn(
        "is_runaway", avg_size > OUTLIER_FACTOR * F.median(avg_size).over(window)
    )
    size_cap = F.max(F.when(~F.col("is_runaway"), avg_size)).over(window)
    capped_tokens = F.when(F.col("is_runaway"), F.col("n") * size_cap).otherwise(
        F.col("tokens")
    )
    return daily_df.select("model_id", "age", "tokens", capped_tokens.alias("usual"))


def token_demand_forecast(
    spark: SparkSession,
    source: Source,
    start: date = FORECAST_START,
    days: int = 2 * DAYS_PER_WEEK,
) -> DataFrame:
    """Forecast daily tokens for each recently used model, with a four-week mean as a baseline.

    The forecast is the model's weekly level times a day-of-week share. The level is an
    exponentially weighted mean of all weeks since the model's first use. Shares are pooled across
    models because low-volume models have too few messages to estimate weekly seasonality, and are
    uniform until every weekday has had demand. Data dated on or after `start` is excluded.
    """
    layers = open_layers(spark, source)
    messages_df = layers.staged(
        "chat_messages", "model_id", "created_at", *TOKEN_COLUMNS
    )
    age = F.col("age")
    weighted = (
        F.col("usual") * F.pow(WEEKLY_DECAY, F.floor((age - 1) / DAYS_PER_WEEK))
    ).cast(_DECIMAL_TYPE)
    history_df = materialize(
        daily_demand(messages_df, start).withColumn("weighted", weighted)
    )

    totals = dict(
        history_df.groupBy(F.pmod(-age, F.lit(DAYS_PER_WEEK)))
        .agg(F.sum("weighted"))
        .collect()
    )
    seasonality = [float(totals.get(weekday, 0)) for weekday in range(DAYS_PER_WEEK)]
    shares = F.lit(
        [
            tokens / sum(seasonality) if all(seasonality) else 1 / DAYS_PER_WEEK
            for tokens in seasonality
        ]
    )

    weight_sum = (1 - F.pow(WEEKLY_DECAY, F.ceil(F.max(age) / DAYS_PER_WEEK))) / (
        1 - WEEKLY_DECAY
    )
    model_stats_df = history_df.groupBy("model_id").agg(
        F.sum(F.when(age <= BASELINE_DAYS, F.col("tokens"))).alias("recent"),
        (F.sum("weighted") / weight_sum).alias("usual_week"),
    )
    horizon_df = model_stats_df.dropna(subset="recent").withColumn(
        "ahead", F.explode(F.lit(list(range(days))))
    )
    return horizon_df.select(
        "model_id",
        F.date_add(F.lit(start), "ahead").alias("forecast_date"),
        (F.col("recent") / BASELINE_DAYS).alias("baseline_tokens"),
        (F.col("usual_week") * shares[F.col("ahead") % DAYS_PER_WEEK]).alias(
            "forecast_tokens"
        ),
    )
