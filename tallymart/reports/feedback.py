"""User feedback reports from message reviews and app ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.amounts import percent
from tallymart.functions.usage import is_consistent, rating_value
from tallymart.plans.dimensions import USER_TABLES, user_profiles
from tallymart.plans.facts import with_latest_review
from tallymart.plans.layers import Source, open_layers
from tallymart.session import materialize


def feedback_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count consistent messages by the rating and category of their latest review."""
    layers = open_layers(spark, source)
    messages = layers.staged(
        "chat_messages", "id", "created_at", "is_error", "completion_tokens"
    )
    counts = materialize(
        with_latest_review(
            messages.where(is_consistent()), layers.cleaned("message_reviews")
        )
        .groupBy("last_rating", "last_category")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("is_reviewed").alias("reviewed_messages"),
            F.count_if("is_error").alias("errors"),
        )
    )
    total_messages = counts.agg(F.sum("messages")).scalar()
    return counts.withColumn("share_pct", percent(F.col("messages"), total_messages))


def app_rating_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize users' latest app ratings by current plan type. Only '1' to '5' are valid."""
    profiles = user_profiles(*map(open_layers(spark, source).staged, USER_TABLES))
    rating = rating_value("user_last_rating")
    return (
        profiles.dropna(subset="user_id")
        .groupBy("plan_type")
        .agg(
            F.count("*").alias("users"),
            F.count(rating).alias("rated_users"),
            F.count_if(rating <= 2).alias("low_ratings"),
            F.avg(rating).alias("avg_rating"),
        )
    )
