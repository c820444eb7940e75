"""Alerts for users who exceed their plan's monthly token limit."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import midnight, month_of
from tallymart.functions.usage import consumed_tokens
from tallymart.operators.joins import lookup, union_by_name
from tallymart.operators.ordered import OrderedWindow
from tallymart.operators.sizing import broadcast_if_small, narrowed
from tallymart.plans.dimensions import current_plans
from tallymart.plans.facts import prefilter_conversations, get_messages_with_user
from tallymart.session import materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, DATE, INT, STRING, TIME, columns
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.job import RefreshingJob
from tallymart.streaming.notices import Outbox, Receiver
from tallymart.streaming.touched import upsert_and_collect_hours

QUOTA_ALERTS_SCHEMA = columns(
    user_id=STRING,
    month_start=DATE,
    message_id=STRING,
    crossed_at=TIME,
    tokens_used=BIGINT,
    monthly_token_limit=INT,
)

_QUOTA_KEYS = ("month_start", "user_id")
_TOTALS_SCHEMA = columns(month_start=DATE, user_id=STRING, tokens=BIGINT)


def find_limit_crossings(usage_df: DataFrame) -> DataFrame:
    """Return the first message per user and month at which cumulative `tokens` exceed the limit."""
    window = OrderedWindow.of_any_size(
        usage_df, by=_QUOTA_KEYS, order=["created_at", "message_id"]
    )
    prior_tokens = F.col("before")
    limit = F.col("monthly_token_limit")
    return (
        window.with_earlier(before=(F.sum, F.col("tokens")))
        .result()
        .withColumn("tokens_used", F.zeroifnull(prior_tokens) + F.col("tokens"))
        .where(
            (F.col("tokens_used") > limit)
            & (prior_tokens.isNull() | (prior_tokens <= limit))
        )
        .withColumnRenamed("created_at", "crossed_at")
        .select(QUOTA_ALERTS_SCHEMA.names)
    )


@dataclass
class QuotaAlerts(RefreshingJob):
    """Maintains one alert per user and month, for the first message that exceeded the plan limit.

    For users with a limit, messages are written to a ledger and tokens are summed per user and
    month. The ledger is read and sorted only for totals over the limit. A late message can only
    move an alert earlier, so messages dated after an existing alert are skipped.

    If `notify` is set, it receives each new alert once per team, with retries until acknowledged.
    """

    name = "quota_alerts"

    notify: Receiver | None = None

    def writer(self) -> DataStreamWriter:
        self._alerts().create(QUOTA_ALERTS_SCHEMA)
        self._totals().create(_TOTALS_SCHEMA)
        usage_df = self.feed.stream("chat_messages").select(
            F.col("id").alias("message_id"),
            "conversation_id",
            "created_at",
            consumed_tokens().alias("tokens"),
        )
        return self.settling(usage_df, self._meter)

    def result(self) -> DataFrame:
        return self._alerts().read()

    def outbox(self) -> Outbox:
        """Return the outbox for quota alert notices."""
        return Outbox(self.warehouse, "quota")

    def settle(self) -> None:
        if self.notify:
            self.outbox().deliver(self.notify)

    def _alerts(self) -> KeyedTable:
        return self.keyed_table(self.name, *_QUOTA_KEYS)

    def _totals(self) -> KeyedTable:
        return self.keyed_table("quota_totals", *_QUOTA_KEYS)

    def _entries(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's distinct messages that could trigger an alert or move one earlier."""
        conversations_df = prefilter_conversations(
            batch_df, self.feed.read("chat_conversations")
        )
        prefilter_by_user = partial(narrowed, wanted=conversations_df.select("user_id"))
        subscriptions_df = prefilter_by_user(self.feed.read("user_subscriptions"))
        plans_df = current_plans(subscriptions_df, self.feed.read("subscription_plans"))
        crossings_by_month = F.map_from_entries(
            F.collect_list(F.struct("month_start", "crossed_at"))
        )
        alerts_by_user = self._alerts().read(None, prefilter_by_user).groupBy("user_id")
        users_df = plans_df.select("user_id", "monthly_token_limit").dropna()
        users_df = users_df.join(
            alerts_by_user.agg(crossings_by_month.alias("raised")), "user_id", "left"
        )
        conversation_limits_df = lookup(conversations_df, users_df, "user_id", "inner")
        crossed_at = F.col("raised")[F.col("month_start")]
        return (
            get_messages_with_user(
                batch_df, conversation_limits_df, "monthly_token_limit", "raised"
            )
            .withColumn("month_start", month_of("created_at"))
            .where(crossed_at.isNull() | (F.col("created_at") <= crossed_at))
            .drop("conversation_id", "raised")
            .distinct()
        )

    def _over_limit(self, entries_df: DataFrame, month_filter: Column) -> DataFrame:
        """Add the entries to the totals and return the user-month keys that may exceed their limit.

        Cross-batch duplicates and replayed batches are counted again, which can only add candidates.
        """
        new_df = entries_df.select(*_TOTALS_SCHEMA.names, "monthly_token_limit")
        existing_df = self._totals().read(
            month_filter, partial(narrowed, wanted=new_df.select(*_QUOTA_KEYS))
        )
        totals_df = materialize(
            union_by_name([new_df, existing_df])
            .groupBy(*_QUOTA_KEYS)
            .agg(
                F.sum("tokens").alias("tokens"),
                F.min("monthly_token_limit").alias("allowed"),
            )
            .dropna(subset="allowed")
        )
        self._totals().upsert(totals_df.select(_TOTALS_SCHEMA.names))
        return totals_df.where("tokens > allowed").select(*_QUOTA_KEYS)

    def _meter(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self.keyed_table("quota_ledger", *_QUOTA_KEYS, "message_id")
        entries_df = materialize(self._entries(batch_df))
        if not (
            affected_hours := upsert_and_collect_hours(
                ledger, entries_df, "month_start"
            )
        ):
            return
        month_filter = affected_hours.contain("month_start")
        candidates_df = broadcast_if_small(self._over_limit(entries_df, month_filter))
        if candidates_df.isEmpty():
            return
        usage_df = ledger.read(
            month_filter, lambda df: df.join(candidates_df, list(_QUOTA_KEYS), "semi")
        )
        crossings_df = materialize(find_limit_crossings(usage_df))
        if self.notify:
            self.outbox().post(
                crossings_df,
                period=midnight("month_start"),
                user=F.col("user_id"),
                threshold=F.col("monthly_token_limit"),
                observed=F.col("tokens_used"),
            )
        self._alerts().upsert(crossings_df)


def stream_quota_alerts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available messages and return an alert for each user-month over its token limit."""
    return QuotaAlerts(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
