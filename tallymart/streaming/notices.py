"""An outbox for at-least-once delivery of alert notifications to teams."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.sizing import narrowed
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, STRING, TIME, columns
from tallymart.sources.warehouse import LIVE, Warehouse

logger = logging.getLogger(__name__)

TEAMS = ("engineering", "management")

_NOTICE_FIELDS = {
    "notice_id": STRING,
    "alert_kind": STRING,
    "period_start": TIME,
    "user_id": STRING,
    "team": STRING,
    "threshold": BIGINT,
    "observed": BIGINT,
}
NOTICES_SCHEMA = columns(**_NOTICE_FIELDS)

# Receives `NOTICES_SCHEMA` rows and raises to reject them. A redelivered notice keeps the same ID.
Receiver = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Outbox:
    """Stores notices for one alert kind, keeping each pending until a receiver acknowledges it.

    Each notice gets a sequence number from the write that enqueued it, and the table metadata
    records the high-water mark of acknowledged sequence numbers.
    """

    warehouse: Warehouse
    kind: str

    def post(
        self,
        alerts_df: DataFrame,
        period: Column,
        user: Column,
        threshold: Column,
        observed: Column,
    ) -> None:
        """Enqueue one notice per alert and team, skipping any already in the outbox."""
        outbox_table = self._table()
        team = F.explode(F.lit(list(TEAMS)))
        notices_df = alerts_df.select(
            F.lit(self.kind), period, user, team, threshold, observed
        )
        dedup_key = F.to_json(F.struct("alert_kind", "period_start", "user_id", "team"))
        notices_df = notices_df.toDF(*NOTICES_SCHEMA.names[1:]).withColumn(
            "notice_id", F.sha2(dedup_key, 256)
        )
        existing_df = narrowed(
            outbox_table.table.read().select("notice_id"),
            notices_df.select("notice_id"),
        )
        sequence_number = F.lit(outbox_table.table.version().number).cast("long")
        new_df = notices_df.join(existing_df, "notice_id", "anti").to(NOTICES_SCHEMA)
        outbox_table.upsert(new_df.withColumn("post", sequence_number))

    def pending(self) -> DataFrame:
        """Return the unacknowledged notices."""
        table = self._table().table
        return table.read().where(F.col("post") > (table.mark("accepted") or 0))[
            NOTICES_SCHEMA.names
        ]

    def deliver(self, receiver: Receiver) -> None:
        """Send pending notices to `receiver`. On failure, log the error and leave them pending."""
        table = self._table().table
        pending_df = self.pending()
        if pending_df.isEmpty():
            return
        try:
            receiver(pending_df)
        except Exception:
            logger.exception(
                "the receiver refused %s notices; they stay pending", self.kind
            )
        else:
            table.append(table.read(()), marks={"accepted": table.version().number - 1})

    def _table(self) -> KeyedTable:
        outbox_table = KeyedTable(
            self.warehouse.table(LIVE, f"{self.kind}_notices"), ["notice_id"]
        )
        outbox_table.create(columns(**_NOTICE_FIELDS, post=BIGINT))
        return outbox_table
