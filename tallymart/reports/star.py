"""Star schema reports that join the fact table to the date, model and user dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.amounts import message_cost, total_cost
from tallymart.functions.usage import total_tokens
from tallymart.operators.sizing import broadcast_if_small
from tallymart.plans.facts import COST_COLUMNS, FACT_COLUMNS, TOKEN_COLUMNS
from tallymart.plans.layers import Layers, Source, open_layers

PERIOD_COLUMNS = ("year", "quarter_name", "is_weekend")

# Maps each count column in `star_report` to the boolean column it counts.
FLAG_COUNTS = {
    "errors": "is_error",
    "attached_files": "is_attached_file",
    "generated_files": "is_ai_generated_file",
}


def _with_period_and_provider(facts: DataFrame, layers: Layers) -> DataFrame:
    dates = broadcast_if_small(layers.dim_date.select("date_key", *PERIOD_COLUMNS))
    providers = broadcast_if_small(layers.dim_models.select("model_sk", "provider"))
    return facts.join(dates, "date_key", "left").join(providers, "model_sk", "left")


def star_view(spark: SparkSession, source: Source) -> DataFrame:
    """Return the facts denormalized with period, provider, user and plan columns for BI tools."""
    layers = open_layers(spark, source)
    user_columns = ("user_id", "plan_type", "active_status")
    joined_df = _with_period_and_provider(
        layers.facts(*FACT_COLUMNS, of_user=user_columns), layers
    )
    return joined_df.select(*FACT_COLUMNS, *PERIOD_COLUMNS, "provider", *user_columns)


def star_report(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate usage, file counts and cost by quarter, weekend flag, plan and provider."""
    layers = open_layers(spark, source)
    facts = layers.facts(
        "date_key",
        "model_sk",
        "user_sk",
        *FLAG_COUNTS.values(),
        *TOKEN_COLUMNS,
        *COST_COLUMNS,
    )
    user_totals = (
        _with_period_and_provider(facts, layers)
        .groupBy(*PERIOD_COLUMNS, "provider", "user_sk")
        .agg(
            F.count("*").alias("messages"),
            *[F.count_if(flag).alias(name) for name, flag in FLAG_COUNTS.items()],
            F.sum(total_tokens()).alias("tokens"),
            total_cost(message_cost()).alias("token_cost"),
        )
    )
    # The user dimension grows with the data, so pre-aggregate the facts per user before joining it.
    return (
        user_totals.join(
            layers.dim_users.select("user_sk", "plan_type"), "user_sk", "left"
        )
        .groupBy(*PERIOD_COLUMNS, "plan_type", "provider")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("user_sk").alias("active_users"),
            *[
                F.sum(name).alias(name)
                for name in (*FLAG_COUNTS, "tokens", "token_cost")
            ],
        )
    )
