"""Intermediate steps of the mart loads, exposed individually for debugging output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.usage import is_consistent
from tallymart.plans.dimensions import latest_app_reviews, latest_subscriptions
from tallymart.plans.facts import with_latest_review
from tallymart.plans.layers import Source, open_layers


def consistent_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged messages that become facts: errors without tokens and successes with tokens."""
    return open_layers(spark, source).staged("chat_messages").where(is_consistent())


def message_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return each message with its conversation's user, or null if it predates the conversation."""
    return (
        open_layers(spark, source)
        .attributed("id")
        .select("id", "created_at", "user_id")
    )


def latest_message_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest review per reviewed message, ignoring reviews that predate the message."""
    layers = open_layers(spark, source)
    messages = layers.staged("chat_messages", "id", "created_at")
    reviewed = with_latest_review(messages, layers.cleaned("message_reviews")).where(
        "is_reviewed"
    )
    return reviewed.select(
        F.col("id").alias("message_id"), "last_rating", "last_category"
    )


def latest_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's most recently started subscription, as used in the user dimension."""
    return latest_subscriptions(open_layers(spark, source).staged("user_subscriptions"))


def latest_app_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's latest app review, as used in the user dimension."""
    return latest_app_reviews(open_layers(spark, source).staged("app_reviews"))
