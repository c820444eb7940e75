"""Per-conversation summary metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.usage import total_tokens
from tallymart.operators.ordered import RANGE_COLUMN, partition_by_range
from tallymart.operators.sizing import has_skewed_group
from tallymart.plans.layers import Source, open_layers
from tallymart.sources.schemas import MESSAGE_IMAGE


def _to_segments(messages: DataFrame) -> DataFrame:
    """Convert each message to a single-message segment."""
    error_count = F.col("is_error").cast("long")
    return messages.withColumns(
        {
            "messages": F.lit(1),
            "tokens": total_tokens(),
            "first_at": F.col("created_at"),
            **dict.fromkeys(
                ("errors", "opening_run", "closing_run", "longest_run"), error_count
            ),
        }
    ).withColumnsRenamed(
        {"created_at": "last_at", "id": "last_id", "model_id": "last_model_id"}
    )


def _merge_segments(segments: DataFrame, by: list[str]) -> DataFrame:
    """Merge the consecutive message segments in each group into one segment.

    Each segment stores its longest, leading and trailing runs of consecutive errors, which is
    enough to compute the runs that cross segment boundaries.
    """
    preceding_window = Window.partitionBy(*by).orderBy("last_at", "last_id")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    has_success = F.col("errors") < F.col("messages")
    errors_before = F.col("errors_before")
    # These are cumulative error counts within the group, so a run length is the difference of two.
    errors_at_first_success = errors_before + F.col("opening_run")
    errors_at_last_success = F.when(
        has_success, errors_before + F.col("errors") - F.col("closing_run")
    )
    crossing_run = errors_at_first_success - F.zeroifnull(
        F.max(errors_at_last_success).over(preceding_window)
    )

    def get_latest(name: str) -> Column:
        return F.max(F.struct("last_at", "last_id", "last_model_id"))[name].alias(name)

    errors = F.sum("errors")
    return (
        segments.withColumn(
            "errors_before", F.zeroifnull(errors.over(preceding_window))
        )
        .withColumn("crossing_run", crossing_run)
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in ("messages", "errors", "tokens")],
            F.min("first_at").alias("first_at"),
            *[get_latest(name) for name in ("last_at", "last_id", "last_model_id")],
            F.coalesce(
                F.min(F.when(has_success, errors_at_first_success)), errors
            ).alias("opening_run"),
            (errors - F.zeroifnull(F.max(errors_at_last_success))).alias("closing_run"),
            F.max(F.greatest("longest_run", "crossing_run")).alias("longest_run"),
        )
    )


def conversation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each conversation's message count, tokens, longest error run and final status.

    If the data is skewed (one conversation exceeds a task's share of all messages), messages are
    range-partitioned and pre-aggregated so that no single task sorts that whole conversation.
    """
    layers = open_layers(spark, source)
    messages = layers.staged("chat_messages", *MESSAGE_IMAGE)
    messages = messages.dropna(subset=["conversation_id", "created_at"])
    if has_skewed_group(layers.cleaned("chat_messages"), ["conversation_id"]):
        partitioned = partition_by_range(
            messages, ["conversation_id", "created_at", "id"]
        )
        segments = _merge_segments(
            _to_segments(partitioned), ["conversation_id", RANGE_COLUMN]
        )
    else:
        segments = _to_segments(messages)
    conversations = layers.staged("chat_conversations", "id", "user_id")
    return (
        _merge_segments(segments, ["conversation_id"])
        .join(
            conversations.withColumnRenamed("id", "conversation_id"),
            "conversation_id",
            "left",
        )
        .select(
            "conversation_id",
            "user_id",
            "messages",
            "errors",
            "tokens",
            F.col("first_at").alias("first_message_at"),
            F.col("last_at").alias("last_message_at"),
            "last_model_id",
            F.col("longest_run").alias("longest_error_run"),
            (F.col("closing_run") > 0).alias("ended_in_error"),
        )
    )
