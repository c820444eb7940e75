"""Message checks: rejected messages, unpriced messages and batch/CDC reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import timestamp_literal, midnight
from tallymart.functions.usage import is_consistent, total_tokens
from tallymart.operators.history import START_COLUMN
from tallymart.operators.joins import join_versions, union_by_name
from tallymart.operators.sizing import broadcast_if_small
from tallymart.periods import CAPTURE_START
from tallymart.plans.layers import Source, open_layers
from tallymart.sources.schemas import MESSAGE_IMAGE


def rejected_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the messages that the fact load rejects as inconsistent, with a reason for each."""
    completion_tokens = F.col("completion_tokens")
    reason = (
        F.when(completion_tokens.isNull(), "null_tokens")
        .when(completion_tokens < 0, "negative_tokens")
        .when(F.col("is_error"), "error_with_tokens")
        .otherwise("empty_answer")
    )
    return (
        open_layers(spark, source)
        .cleaned("chat_messages")
        .where(~is_consistent().eqNullSafe(True))
        .select(
            "id",
            "model_id",
            "is_error",
            completion_tokens,
            "created_at",
            reason.alias("reason"),
        )
        .distinct()
    )


def unpriced_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consistent messages that match no price version, with a reason for each."""
    layers = open_layers(spark, source)
    messages = layers.cleaned("chat_messages").where(is_consistent())
    unmatched = join_versions(
        messages, layers.dim_models, key="model_id", at="created_at", how="left_anti"
    )
    launch_dates = layers.dim_models.groupBy("model_id").agg(
        midnight(F.min(START_COLUMN)).alias("launch")
    )
    reason = (
        F.when(F.isnull("created_at"), "no_time")
        .when(F.isnull("launch"), "unknown_model")
        .when(F.col("created_at") < F.col("launch"), "before_first_version")
        .otherwise("last_day_gap")
    )
    return (
        unmatched.join(broadcast_if_small(launch_dates), "model_id", "left")
        .withColumns({"reason": reason, "tokens": total_tokens()})
        .select("id", "model_id", "created_at", "reason", "tokens")
        .distinct()
    )


def reconcile_batch_with_cdc(
    batch_df: DataFrame, cdc_df: DataFrame, since: datetime
) -> DataFrame:
    """Return mismatches between the batch extract and the latest CDC event for each id.

    A message with no CDC events is reported only if it was created at or after `since`. Both inputs
    go through a single aggregation by id, which also removes duplicates.
    """
    compare_columns = [name for name in MESSAGE_IMAGE if name != "id"]
    combined = union_by_name(
        [
            batch_df.select("id", F.struct(*compare_columns).alias("batch")),
            cdc_df.select(
                "id", F.struct("lsn", "op", *compare_columns).alias("stream")
            ),
        ]
    )
    paired = combined.groupBy("id").agg(
        F.max("batch").alias("batch"), F.max("stream").alias("stream")
    )
    batch, stream = F.col("batch"), F.col("stream")
    differing_columns = F.concat_ws(
        ",",
        *[
            F.when(~batch[name].eqNullSafe(stream[name]), name)
            for name in compare_columns
        ],
    )
    finding = (
        F.when(
            stream.isNull(),
            F.when(batch["created_at"] >= timestamp_literal(since), "only_batch"),
        )
        .when(stream["op"] == "delete", F.when(batch.isNotNull(), "deleted_in_stream"))
        .when(batch.isNull(), "only_stream")
        .when(differing_columns != "", "different")
    )
    findings = paired.withColumn("finding", finding).dropna(subset="finding")
    return findings.select(
        "id",
        "finding",
        F.when(F.col("finding") == "different", differing_columns).alias(
            "differing_columns"
        ),
        stream["lsn"].alias("last_lsn"),
    )


def reconcile_stream_batch(
    spark: SparkSession, source_dir: str, since: datetime = CAPTURE_START
) -> DataFrame:
    """Return the messages that differ between the CDC stream and the batch extract."""
    layers = open_layers(spark, source_dir)
    return reconcile_batch_with_cdc(
        layers.cleaned("chat_messages"), layers.raw("message_changes"), since
    )
