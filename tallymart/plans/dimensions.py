"""Transformations that build the date, user and model dimensions from staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import date_key, day_of
from tallymart.operators.history import (
    IS_CURRENT_COLUMN,
    END_COLUMN,
    SNAPSHOT_COLUMN,
    START_COLUMN,
    Type2History,
)
from tallymart.operators.keys import number_rows
from tallymart.operators.latest import latest_per_key
from tallymart.operators.sizing import broadcast_if_small

# Staging tables for the user dimension, in the argument order of the functions that build it.
USER_TABLES = ("user_subscriptions", "app_reviews", "subscription_plans")

PRICES = ("prompt_price_per_1k", "completion_price_per_1k")
MODEL_ATTRIBUTES = ("provider", *PRICES, "max_context_window")

# Only a price change creates a version. Other attributes are picked up at the next price change.
PRICE_HISTORY = Type2History(key="model_id", tracked=PRICES)


def build_dim_date(messages: DataFrame) -> DataFrame:
    """Return one row per day for the calendar years the messages span. Monday is weekday 1."""
    years = messages.agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    years = years.select(
        F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year")
    )
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    days = years.withColumn("full_date", F.explode(F.sequence(year_start, year_end)))
    weekday = F.weekday("full_date") + 1
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        "year",
        F.quarter("full_date").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("full_date")).alias("quarter_name"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        weekday.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (weekday > 5).alias("is_weekend"),
    )


def latest_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each user's most recently started subscription, regardless of status."""
    return latest_per_key(subscriptions, ["user_id"], ["start_time", "id"])


def latest_app_reviews(app_reviews: DataFrame) -> DataFrame:
    """Return each user's latest app review."""
    return latest_per_key(
        app_reviews.dropna(subset="user_id"), ["user_id"], ["created_at", "id"]
    )


def current_plans(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each user's latest subscription with plan type and limit (null for unknown plans)."""
    plans = plans.select(
        F.col("id").alias("plan_id"), "plan_type", "monthly_token_limit"
    )
    return latest_subscriptions(subscriptions).join(
        broadcast_if_small(plans), "plan_id", "left"
    )


def user_profiles(
    subscriptions: DataFrame, app_reviews: DataFrame, plans: DataFrame
) -> DataFrame:
    """Return one row per subscriber with their current plan and latest app rating."""
    return (
        current_plans(subscriptions, plans)
        .join(
            latest_app_reviews(app_reviews).select("user_id", "rating"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "plan_id",
            F.col("rating").alias("user_last_rating"),
            "plan_type",
            "monthly_token_limit",
            "start_time",
            "end_time",
            "active_status",
        )
    )


def build_dim_users(
    subscriptions: DataFrame, app_reviews: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build the user dimension. Every build reassigns surrogate keys from 1 in `user_id` order."""
    profiles = user_profiles(subscriptions, app_reviews, plans)
    return number_rows(profiles, ["user_id"], "user_sk").select(
        "user_sk", *profiles.columns
    )


def filter_versionable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshot rows with a non-null `updated_at`, which is required to start a version."""
    return snapshots.dropna(subset="updated_at").select(
        F.col("id").alias("model_id"),
        SNAPSHOT_COLUMN,
        *MODEL_ATTRIBUTES,
        day_of("updated_at").alias(START_COLUMN),
    )


def get_first_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the earliest catalogue snapshot."""
    return snapshots.where(
        F.col(SNAPSHOT_COLUMN) == snapshots.agg(F.min(SNAPSHOT_COLUMN)).scalar()
    )


def build_dim_models(snapshots: DataFrame) -> DataFrame:
    """Build the model dimension as an SCD Type 2 price history from catalogue snapshots."""
    return _conform_dim_models(
        PRICE_HISTORY.build(filter_versionable_snapshots(snapshots), "model_sk")
    )


def merge_dim_models(dim_models: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge additional snapshots into the model dimension."""
    return _conform_dim_models(
        PRICE_HISTORY.merge(
            dim_models, filter_versionable_snapshots(snapshots), "model_sk"
        )
    )


def _conform_dim_models(versions: DataFrame) -> DataFrame:
    """Reorder the columns and fail the job if a required column contains a null."""
    model_id, start, end, is_current = (
        F.coalesce(name, F.raise_error(f"dim_models.{name} must not be null")).alias(
            name
        )
        for name in ("model_id", START_COLUMN, END_COLUMN, IS_CURRENT_COLUMN)
    )
    return versions.select(
        "model_sk", model_id, *MODEL_ATTRIBUTES, start, end, is_current
    )
