"""Exact message counts and distinct conversation counts over sliding windows."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.times import floor_time, time_steps
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.schemas import BIGINT, TIME, columns
from tallymart.streaming.job import StreamingJob, foreach_batch
from tallymart.streaming.touched import upsert_and_collect_hours

WINDOW_COUNTS_SCHEMA = columns(window_start=TIME, messages=BIGINT, conversations=BIGINT)


@dataclass
class SlidingCounts(StreamingJob):
    """Maintains counts for sliding windows with more than `threshold` messages.

    Windows have length `window` and start every `slide`. Streaming aggregations do not support
    exact distinct counts, so each micro-batch stores its message counts per conversation and
    `slide`-sized time slot, then recomputes the windows that contain those slots.
    """

    window: timedelta
    slide: timedelta
    threshold: int = 0

    def __post_init__(self) -> None:
        if self.window % self.slide:
            raise ValueError(
                f"a window of {self.window} is not a multiple of {self.slide}"
            )

    @abstractmethod
    def messages(self) -> DataFrame:
        """Return the deduplicated message stream, with `created_at` and `conversation_id`."""

    def windows(self) -> KeyedTable:
        """Return the target table for the window counts."""
        return self.keyed_table(self.name, "window_start")

    def writer(self) -> DataStreamWriter:
        self.windows().create(WINDOW_COUNTS_SCHEMA)
        slot = floor_time("created_at", self.slide).alias("slot")
        return foreach_batch(
            self.messages().select(slot, "conversation_id"), self._recount
        )

    def _recount(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch ID is part of the key, so a replayed micro-batch overwrites its own counts.
        slots_table = self.keyed_table(
            f"{self.name}_slots", "slot", "conversation_id", "batch"
        )
        tagged_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
        affected_hours = upsert_and_collect_hours(
            slots_table, tagged_df.groupBy(*slots_table.keys).count(), "slot"
        )
        if not affected_hours:
            return
        window_starts = time_steps("slot", -self.slide, self.window // self.slide)
        self.windows().upsert(
            slots_table.read(
                affected_hours.contain("slot", before=self.window, after=self.window)
            )
            .withColumn("window_start", F.explode(window_starts))
            .where(affected_hours.contain("window_start", before=self.window))
            .groupBy("window_start")
            .agg(
                F.sum("count").alias("messages"),
                F.count_distinct("conversation_id").alias("conversations"),
            )
            .where(F.col("messages") > self.threshold)
        )
