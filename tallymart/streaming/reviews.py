"""Streaming join of reviews to the messages they rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import DAY, SECOND, elapsed
from tallymart.operators.joins import lookup, union_by_name
from tallymart.operators.sizing import narrowed
from tallymart.session import materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import DELETED_COLUMN, KeyedTable
from tallymart.sources.schemas import DOUBLE, STRING, TIME, columns
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import StreamingJob, foreach_batch
from tallymart.streaming.touched import AffectedHours

_REVIEW_FIELDS = {
    "created_at": TIME,
    "review_id": STRING,
    "message_id": STRING,
    "rating": STRING,
    "category": STRING,
}
_MATCHES_SCHEMA = columns(**_REVIEW_FIELDS, model_id=STRING, delay_seconds=DOUBLE)


def with_reviewed_message(reviews_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Add the reviewed message's `model_id` and the `delay_seconds` since it; null if unmatched."""
    answers_df = messages_df.withColumnRenamed("created_at", "answered_at")
    delay = elapsed("answered_at", "created_at", SECOND)
    return lookup(reviews_df, answers_df, "message_id").withColumn(
        "delay_seconds", delay
    )


class ReviewMatches(StreamingJob):
    """Stores each review created within a day of its message, regardless of arrival order.

    The streaming query is stateless. Messages, pending reviews and matches are stored in
    time-ordered tables, and each micro-batch reads only the days around its own rows. Reviews of
    a heavily reviewed message are spread across tasks to avoid skew.
    """

    name = "review_matches"

    def writer(self) -> DataStreamWriter:
        self._reviews("waiting_reviews").create(columns(**_REVIEW_FIELDS))
        self._reviews(self.name).create(_MATCHES_SCHEMA)
        messages_df = self.feed.stream("chat_messages").withColumnRenamed(
            "id", "message_id"
        )
        reviews_df = self.feed.stream("message_reviews").withColumnRenamed(
            "id", "review_id"
        )
        events_df = union_by_name(
            [
                reviews_df[list(_REVIEW_FIELDS)],
                messages_df[["created_at", "message_id", "model_id"]],
            ]
        )
        return foreach_batch(
            events_df.dropna(subset=["created_at", "message_id"]), self._match
        )

    def result(self) -> DataFrame:
        output_columns = (
            "review_id",
            "message_id",
            "model_id",
            "rating",
            "category",
            "delay_seconds",
        )
        return self._reviews(self.name).table.read().select(*output_columns)

    def _reviews(self, name: str) -> KeyedTable:
        return self.keyed_table(name, "created_at", "message_id", "review_id")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match reviews to messages for one micro-batch.

        Every step is idempotent, and a pending review is deleted only after its match is written.
        """
        events_df = materialize(batch_df.distinct())
        is_review = F.isnotnull("review_id")
        if not (affected_hours := AffectedHours.of(events_df, "created_at")):
            return
        messages_table = self.keyed_table("dated_messages", "created_at", "message_id")
        pending_table = self._reviews("waiting_reviews")
        matches_table = self._reviews(self.name)
        messages_table.upsert(
            events_df.where(~is_review).select(*messages_table.keys, "model_id")
        )

        time_filter = affected_hours.contain("created_at", before=DAY, after=DAY)
        prefilter = partial(narrowed, wanted=events_df.select("message_id"))
        reviews_df = union_by_name(
            [
                events_df.where(is_review)[list(_REVIEW_FIELDS)],
                pending_table.read(time_filter, prefilter),
            ]
        )
        joined_df = materialize(
            with_reviewed_message(
                reviews_df.distinct(), messages_table.read(time_filter, prefilter)
            )
        )

        in_window_df = joined_df.where(F.col("delay_seconds").between(0, DAY / SECOND))
        existing_df = prefilter(matches_table.table.read().where(time_filter))
        matches_table.upsert(
            in_window_df.join(existing_df, "review_id", "anti").select(
                _MATCHES_SCHEMA.names
            )
        )
        has_message = F.isnotnull("delay_seconds")
        resolved_df = pending_table.read(time_filter, prefilter).join(
            joined_df.where(has_message), "review_id", "semi"
        )
        unmatched_df = joined_df.where(~has_message)[list(_REVIEW_FIELDS)].withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        pending_table.upsert(
            union_by_name(
                [unmatched_df, resolved_df.withColumn(DELETED_COLUMN, F.lit(True))]
            )
        )


def stream_review_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available input and return the reviews created within a day of their message."""
    return ReviewMatches(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
