"""Transformations that build the message fact table. Each can also be used independently."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.amounts import token_cost
from tallymart.functions.times import date_key, month_of
from tallymart.functions.usage import is_consistent
from tallymart.operators.joins import (
    clustered_lookup,
    join_versions,
    lookup,
    union_by_name,
)
from tallymart.operators.latest import latest_per_key
from tallymart.operators.sifting import split_by_bloom_filter
from tallymart.operators.sizing import narrowed
from tallymart.sources.schemas import MART_TABLES

FACT_COLUMNS = tuple(MART_TABLES["fact_messages"].names)
COST_COLUMNS = ("prompt_token_prices", "completion_token_prices")
TOKEN_COLUMNS = ("prompt_tokens", "completion_tokens")


def with_prices(
    messages: DataFrame, dim_models: DataFrame, whole_day: bool = False
) -> DataFrame:
    """Add the matching price version and the prompt and completion token costs.

    Unmatched messages get nulls. A message that matches multiple versions gets one row per match.
    """
    joined = join_versions(
        messages, dim_models, key="model_id", at="created_at", whole_day=whole_day
    )
    return joined.withColumns(
        {
            "prompt_token_prices": token_cost("prompt_tokens", "prompt_price_per_1k"),
            "completion_token_prices": token_cost(
                "completion_tokens", "completion_price_per_1k"
            ),
        }
    )


def prefilter_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Prefilter conversations to those referenced by `messages`.

    Filtering only applies when there are few join keys, so unreferenced conversations may remain.
    """
    conversation_ids = messages.select(F.col("conversation_id").alias("id"))
    return narrowed(
        conversations.select("id", "user_id", "created_at"), conversation_ids
    )


def with_conversation_columns(
    messages: DataFrame,
    conversations: DataFrame,
    *columns: str,
    like: DataFrame | None = None,
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add `columns` (`user_id` by default) from each message's conversation.

    A message that predates its conversation cannot be reliably attributed to it and gets nulls.
    If `messages` is expensive to compute, pass its source table as `like`.
    """
    columns = columns or ("user_id",)
    conversation_lookup = conversations.select(
        F.col("id").alias("conversation_id"),
        F.col("created_at").alias("_opened_at"),
        *columns,
    )
    is_attributable = F.col("_opened_at") <= F.col("created_at")
    return (
        join(messages, conversation_lookup, "conversation_id", like=like)
        .withColumns({name: F.when(is_attributable, F.col(name)) for name in columns})
        .drop("_opened_at")
    )


def get_messages_with_user(
    messages: DataFrame, conversations: DataFrame, *columns: str
) -> DataFrame:
    """Add `user_id` and other conversation `columns`, dropping messages without a user."""
    return with_conversation_columns(
        messages, conversations, "user_id", *columns
    ).dropna(subset="user_id")


def with_user(
    messages: DataFrame,
    conversations: DataFrame,
    dim_users: DataFrame,
    like: DataFrame,
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Add the `dim_users` columns to each message, or nulls if no user matches.

    Users are joined to conversations first to avoid an extra shuffle of the messages.
    """
    user_conversations = lookup(conversations, dim_users, "user_id", "inner")
    return with_conversation_columns(
        messages, user_conversations, *dim_users.columns, like=like, join=join
    )


def with_latest_review(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `is_reviewed`, `last_rating` and `last_category`.

    Reviews that predate their message are ignored. If the latest review predates it, they all do,
    so reviews can be deduplicated to the latest per message before the join.
    """
    latest_reviews = latest_per_key(
        reviews, ["message_id"], ["created_at", "id"]
    ).select(
        F.col("message_id").alias("id"),
        F.col("created_at").alias("_reviewed_at"),
        F.col("rating").alias("last_rating"),
        F.col("category").alias("last_category"),
    )
    has_valid_review = F.coalesce(
        F.col("_reviewed_at") >= F.col("created_at"), F.lit(False)
    )
    review_columns = {
        name: F.when(has_valid_review, F.col(name))
        for name in ("last_rating", "last_category")
    }
    joined = messages.join(latest_reviews, "id", "left")
    return joined.withColumns({"is_reviewed": has_valid_review, **review_columns}).drop(
        "_reviewed_at"
    )


def to_fact_rows(messages: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Add prices and the fact table's time columns to consistent messages.

    `model_id` reflects the matched price version, so it is null when no version matches.
    """
    return with_prices(messages, dim_models).withColumns(
        {
            "model_id": F.when(F.col("model_sk").isNotNull(), F.col("model_id")),
            "date_key": date_key("created_at"),
            "message_created_at": F.col("created_at"),
        }
    )


def build_facts(
    messages: DataFrame,
    conversations: DataFrame,
    reviews: DataFrame,
    dim_users: DataFrame,
    dim_models: DataFrame,
    message_count: int | None = None,
) -> DataFrame:
    """Build the fact rows, clustered by month. Messages without reviews are shuffled only once.

    Pricing is applied last so the wide cost columns are never shuffled. Pass `message_count`, if
    known, to avoid an extra scan.
    """
    valid_messages = messages.where(is_consistent())
    candidates, unreviewed = split_by_bloom_filter(
        valid_messages, "id", reviews.select("message_id"), at_most=message_count
    )
    with_reviews = union_by_name(
        [with_latest_review(candidates, reviews).drop("is_reviewed"), unreviewed]
    )
    user_keys = dim_users.select("user_id", "user_sk")
    month_clustered_lookup = partial(clustered_lookup, by=month_of("created_at"))
    attributed = with_user(
        with_reviews,
        conversations,
        user_keys,
        like=messages,
        join=month_clustered_lookup,
    )
    return to_fact_rows(attributed, dim_models).select(*FACT_COLUMNS)
