"""Incremental sessionization of user messages, which may arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import MINUTE, floor_time, interval_literal
from tallymart.functions.usage import total_tokens
from tallymart.operators.intervals import number_islands
from tallymart.operators.joins import union_by_name
from tallymart.operators.ordered import OrderedWindow
from tallymart.operators.sizing import broadcast_if_small
from tallymart.plans.facts import prefilter_conversations, get_messages_with_user
from tallymart.session import cached, materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import DELETED_COLUMN, KeyedTable
from tallymart.sources.schemas import BIGINT, STRING, TIME, columns
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import StreamingJob, foreach_batch

SESSIONS_SCHEMA = columns(
    user_id=STRING, session_start=TIME, session_end=TIME, messages=BIGINT, tokens=BIGINT
)


@dataclass
class UserSessions(StreamingJob):
    """Groups each user's messages into sessions that end after more than `gap` of inactivity.

    Spark's built-in session windows need a watermark, which would drop late messages and withhold
    open sessions. Instead, each micro-batch is merged with its users' existing sessions, so a late
    message can extend a session or merge two.
    """

    name = "user_sessions"

    gap: timedelta = 30 * MINUTE

    def writer(self) -> DataStreamWriter:
        self._table().create(SESSIONS_SCHEMA)
        valid_df = self.feed.stream("chat_messages").dropna(
            subset=["conversation_id", "created_at"]
        )
        usage_df = valid_df.select(
            "id", "conversation_id", "created_at", total_tokens().alias("tokens")
        )
        return foreach_batch(self.first_deliveries(usage_df, "id"), self._absorb)

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> KeyedTable:
        # Keying by `session_end` lets reads skip sessions that closed before a batch's time range.
        return self.keyed_table(self.name, "session_end", "user_id")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_table = self._table()
        with cached(
            batch_df.select("conversation_id", "created_at", "tokens")
        ) as messages_df:
            min_event_time = messages_df.agg(
                F.min("created_at").cast("string")
            ).first()[0]
            if min_event_time is None or sessions_table.table.mark("batch") == batch_id:
                return
            conversations_df = prefilter_conversations(
                messages_df, self.feed.read("chat_conversations")
            )
            partials_df = materialize(
                self._pieces(get_messages_with_user(messages_df, conversations_df))
            )

        # Skip sessions that ended more than `gap` before their user's earliest new message.
        lower_bound = (F.min("session_start") - interval_literal(self.gap)).alias(
            "reach"
        )
        user_bounds_df = broadcast_if_small(
            partials_df.groupBy("user_id").agg(lower_bound)
        )
        existing_df = sessions_table.read(
            F.col("session_end")
            >= F.lit(min_event_time).cast(TIME) - interval_literal(self.gap),
            lambda df: df.join(user_bounds_df, "user_id").where("session_end >= reach"),
        )
        existing_df = existing_df.withColumn("stored_end", F.col("session_end"))
        sessions_table.upsert(
            self._merge(union_by_name([partials_df, existing_df])),
            marks={"batch": batch_id},
        )

    def _pieces(self, messages_df: DataFrame) -> DataFrame:
        """Pre-aggregate messages into partial sessions, one per user and `gap`-sized time slot.

        A user's messages in the same slot always share a session. This caps each user's row count
        at the number of slots, regardless of message volume.
        """
        by_slot = messages_df.groupBy(
            "user_id", floor_time("created_at", self.gap).alias("slot")
        )
        return by_slot.agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            F.count("*").alias("messages"),
            F.sum("tokens").alias("tokens"),
        ).drop("slot")

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        """Return upserts for sessions with new messages, and deletes for those they replace."""
        window = OrderedWindow(
            partials_df, by=["user_id"], order=["session_start", "stored_end"]
        )
        expires_at = F.col("session_end") + interval_literal(self.gap)
        merged_df = (
            number_islands(window, "session_start", expires_at, "session")
            .groupBy("user_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("new_end"),
                F.sum("messages").alias("messages"),
                F.sum("tokens").alias("tokens"),
                F.collect_list("stored_end").alias("old_ends"),
                F.bool_or(F.isnull("stored_end")).alias("has_grown"),
            )
        )
        session_ends = F.explode(F.array_union(F.array("new_end"), "old_ends"))
        changes_df = merged_df.where("has_grown").withColumn(
            "session_end", session_ends
        )
        is_replaced = F.col("session_end") != F.col("new_end")
        return changes_df.select(
            *SESSIONS_SCHEMA.names, is_replaced.alias(DELETED_COLUMN)
        )


def stream_user_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available messages and return all user sessions, including open ones."""
    return UserSessions(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
