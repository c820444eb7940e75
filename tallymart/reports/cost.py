"""Token cost reports by model, provider, user and period. All amounts are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.amounts import message_cost, percent, token_cost, total_cost
from tallymart.functions.times import day_of, month_of
from tallymart.functions.usage import rating_value
from tallymart.operators.calendars import fill_missing_days, cumulative_window
from tallymart.operators.history import IS_CURRENT_COLUMN, START_COLUMN
from tallymart.operators.joins import values_to_df, union_by_name
from tallymart.operators.sizing import broadcast_if_small
from tallymart.plans.dimensions import PRICES
from tallymart.plans.facts import COST_COLUMNS, TOKEN_COLUMNS
from tallymart.plans.layers import Source, open_layers
from tallymart.session import materialize


def total_token_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up token cost by model, provider and total, counting facts with no matching price."""
    layers = open_layers(spark, source)
    providers = broadcast_if_small(layers.dim_models.select("model_sk", "provider"))
    per_model = (
        layers.facts("model_sk", "model_id", *COST_COLUMNS)
        .join(providers, "model_sk", "left")
        .groupBy("provider", "model_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("model_sk").isNull()).alias("unmatched_messages"),
            total_cost("prompt_token_prices").alias("prompt_cost"),
            total_cost("completion_token_prices").alias("completion_cost"),
            total_cost(message_cost()).alias("token_cost"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero row to guarantee one.
    zero_row = values_to_df(spark, "messages", [0])
    level = F.lit(["model", "provider", "total"])[
        F.grouping("provider") + F.grouping("model_id")
    ]
    measures = per_model.columns[2:]
    return (
        union_by_name([per_model, zero_row])
        .rollup("provider", "model_id")
        .agg(
            level.alias("cost_level"),
            *[F.zeroifnull(F.sum(m)).alias(m) for m in measures],
        )
        .where((F.col("messages") > 0) | (F.col("cost_level") == "total"))
        .select("cost_level", "provider", "model_id", *measures)
    )


def cumulative_token_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily, month-to-date and cumulative token cost, including days with no usage."""
    daily = (
        open_layers(spark, source)
        .facts("message_created_at", *COST_COLUMNS)
        .dropna(subset="message_created_at")
        .groupBy(day_of("message_created_at").alias("usage_date"))
        .agg(total_cost(message_cost()).alias("token_cost"))
    )
    cost = F.zeroifnull("token_cost")
    return fill_missing_days(daily, "usage_date").select(
        "usage_date",
        cost.alias("token_cost"),
        F.sum(cost)
        .over(cumulative_window("usage_date", month_of("usage_date")))
        .alias("month_to_date_cost"),
        F.sum(cost).over(cumulative_window("usage_date")).alias("cumulative_cost"),
    )


def top_spending_users(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Return each month's top users by cost and their share of the monthly total.

    The total includes the cost of unknown users.
    """
    layers = open_layers(spark, source)
    spending = materialize(
        layers.facts("user_sk", "message_created_at", *COST_COLUMNS)
        .dropna(subset="message_created_at")
        .groupBy(month_of("message_created_at").alias("month_start"), "user_sk")
        .agg(
            F.count("*").alias("messages"),
            total_cost(message_cost()).alias("token_cost"),
        )
    )
    month_costs = spending.groupBy("month_start").agg(
        F.sum("token_cost").alias("month_cost")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole month.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("token_cost"), "user_sk"
    )
    top_users = (
        spending.dropna(subset="user_sk")
        .withColumn("cost_rank", F.row_number().over(rank_window))
        .where(F.col("cost_rank") <= top)
    )
    return (
        top_users.join(month_costs, "month_start")
        .join(layers.dim_users, "user_sk")
        .select(
            "month_start",
            "cost_rank",
            "user_id",
            "plan_type",
            "messages",
            "token_cost",
            percent(F.col("token_cost"), F.col("month_cost")).alias("share_pct"),
        )
    )


def price_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare fully priced usage at historical and current prices, per model and month."""
    layers = open_layers(spark, source)
    current_prices = (
        layers.dim_models.where(F.col(IS_CURRENT_COLUMN) == 1)
        .select("model_id", *PRICES)
        .dropna()
    )
    repriced_cost = token_cost("prompt_tokens", "prompt_price_per_1k") + token_cost(
        "completion_tokens", "completion_price_per_1k"
    )
    return (
        layers.facts("model_id", "message_created_at", *TOKEN_COLUMNS, *COST_COLUMNS)
        .dropna(subset=COST_COLUMNS)
        .join(broadcast_if_small(current_prices), "model_id")
        .groupBy("model_id", month_of("message_created_at").alias("month_start"))
        .agg(
            F.count("*").alias("messages"),
            total_cost(message_cost()).alias("historical_cost"),
            total_cost(repriced_cost).alias("cost_at_current_prices"),
            total_cost(repriced_cost - message_cost()).alias("cost_change"),
        )
    )


def model_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost per answer, cost of failed calls and average rating, per model and month.

    Failed calls are billed for their prompts, so their cost is included in the cost per answer.
    """
    facts = open_layers(spark, source).facts(
        "model_id", "message_created_at", "is_error", "last_rating", *COST_COLUMNS
    )
    is_error = F.col("is_error")
    cost = total_cost(message_cost())
    return (
        facts.dropna(subset="model_id")
        .groupBy("model_id", month_of("message_created_at").alias("month_start"))
        .agg(
            F.count_if(~is_error).alias("answers"),
            percent(F.count_if(is_error), F.count("*")).alias("error_rate_pct"),
            cost.alias("token_cost"),
            total_cost(F.when(is_error, message_cost())).alias("wasted_cost"),
            F.try_divide(cost.cast("double"), F.count_if(~is_error)).alias(
                "cost_per_answer"
            ),
            F.avg(rating_value("last_rating")).alias("avg_rating"),
        )
    )


def model_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each model's price version counts, current version start, fact count and cost."""
    layers = open_layers(spark, source)
    is_current = F.col(IS_CURRENT_COLUMN) == 1
    versions = layers.dim_models.groupBy("model_id").agg(
        F.count("*").alias("versions"),
        F.count_if(is_current).alias("current_versions"),
        F.max(F.when(is_current, F.col(START_COLUMN))).alias("current_start"),
    )
    usage = (
        layers.facts("model_id", *COST_COLUMNS)
        .groupBy("model_id")
        .agg(
            F.count("*").alias("facts"), total_cost(message_cost()).alias("token_cost")
        )
    )
    totals = {name: F.zeroifnull(name) for name in ("facts", "token_cost")}
    return versions.join(usage, "model_id", "left").withColumns(totals)
