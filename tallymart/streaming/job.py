"""Base classes for streaming jobs: sources, checkpoints, state and sinks.

Jobs count every row regardless of lateness, so they do not wait for a watermark to close a window.
Window totals are upserted whenever they change, keeping tables correct after every micro-batch.
"""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallymart.operators.copies import deduplicate_locally
from tallymart.session import is_single_machine, session_settings
from tallymart.sources.files import Folder
from tallymart.sources.keyed import KeyedTable
from tallymart.sources.warehouse import LIVE, Warehouse

logger = logging.getLogger(__name__)

# How often a running job checks whether its tables are stale for reasons other than new input rows.
REFRESH_SECONDS = 30.0

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Keep state off-heap in RocksDB, and upload only its changelog after each micro-batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns a shell for every rename.
_MOUNTED_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

BatchHandler = Callable[[DataFrame, int], None]


class Feed(Protocol):
    """A source of input tables with their declared schemas, such as `Extracts`."""

    def stream(self, table: str) -> DataFrame:
        """Return `table` as a streaming DataFrame."""

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of `table`."""


@dataclass
class StreamingJob(ABC):
    """A streaming job that maintains tables in the warehouse's `live` schema.

    Checkpoints are stored alongside the tables, so a restarted job resumes where it stopped.
    """

    name: ClassVar[str]

    feed: Feed
    warehouse: Warehouse

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval such as '10 seconds', or else `availableNow`."""
        writer = self.writer().option("checkpointLocation", self._progress_path())
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with session_settings(self.warehouse.spark, self._unset_settings()):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start().awaitTermination()
        return self.result()

    def has_run(self) -> bool:
        """Return whether the job has a checkpoint in this warehouse."""
        return bool(Folder(self.warehouse.spark, self._progress_path()).names())

    @staticmethod
    def first_deliveries(df: DataFrame, key: str = "lsn") -> DataFrame:
        """Deduplicate by `key` with no watermark. Rows with the same key must be identical."""
        return deduplicate_locally(df, key).dropDuplicates([key])

    def message_inserts(self, *columns: str, errors_only: bool = False) -> DataFrame:
        """Stream `lsn`, `created_at` and `columns` of deduplicated, timestamped message inserts."""
        inserts_df = self.feed.stream("message_changes").where(F.col("op") == "insert")
        if errors_only:
            inserts_df = inserts_df.where("is_error")
        timestamped_df = inserts_df.dropna(subset="created_at")
        return self.first_deliveries(
            timestamped_df.select("lsn", "created_at", *columns)
        )

    def keyed_table(
        self, name: str, *keys: str, sequence: str | None = None
    ) -> KeyedTable:
        """Return a table in the `live` schema that supports upserts."""
        return KeyedTable(self.warehouse.table(LIVE, name), keys, sequence)

    def _progress_path(self) -> str:
        return f"{self.warehouse.root}/_progress/{self.name}"

    def _unset_settings(self) -> dict[str, object]:
        spark = self.warehouse.spark
        settings: dict[str, object] = dict(STATE_SETTINGS)
        if Folder(spark, self._progress_path()).is_mounted():
            settings.update(_MOUNTED_SETTINGS)
        if is_single_machine(spark):
            # State partitions are never coalesced, and the default 200 is too many for one machine.
            settings["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        return {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }


@dataclass
class RefreshingJob(StreamingJob):
    """A job that needs refreshing even without new input, e.g. as time passes or prices change."""

    _writing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @abstractmethod
    def settle(self) -> None:
        """Run any pending work. Called after each micro-batch and periodically between them."""

    def refresh(self) -> None:
        """Call `settle` under the write lock, waiting for any in-progress micro-batch."""
        with self._writing:
            self.settle()

    def settling(self, stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Like `foreach_batch`, but call `settle` at the end of each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with self._writing:
                handler(batch_df, batch_id)
                self.settle()

        return foreach_batch(stream_df, process_batch)

    def start(self, every: str | None = None) -> StreamingQuery:
        if self.has_run():
            self.refresh()
        query = super().start(every)
        if every:
            threading.Thread(target=self._keep_fresh, args=[query], daemon=True).start()
        return query

    def _keep_fresh(self, query: StreamingQuery) -> None:
        time.sleep(REFRESH_SECONDS)
        while query.isActive:
            try:
                self.refresh()
            except Exception:
                logger.exception(
                    "%s could not be refreshed, and will be tried again", self.name
                )
            time.sleep(REFRESH_SECONDS)


class AppendJob(StreamingJob):
    """An append-only job. Spark's file sink provides exactly-once writes."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self) -> DataStreamWriter:
        sink = self.rows().writeStream.format("parquet").option("path", self._path())
        return sink.partitionBy(*self.partition_by) if self.partition_by else sink

    def result(self) -> DataFrame:
        schema = self.rows().schema
        return (
            self.warehouse.spark.read.schema(schema)
            .parquet(self._path())
            .select(schema.names)
        )

    def follow(self) -> DataFrame:
        """Return the job's output as a stream for downstream jobs."""
        schema = self.rows().schema
        # Spark puts partition columns last once files exist, so the initial schema must match.
        read_schema = StructType(
            sorted(schema, key=lambda col: col.name in self.partition_by)
        )
        stream_df = self.warehouse.spark.readStream.schema(read_schema).parquet(
            self._path()
        )
        return stream_df.select(schema.names)

    def _path(self) -> str:
        return f"{self.warehouse.root}/{LIVE}/{self.name}"


class AggregateJob(StreamingJob):
    """A job that upserts a streaming aggregate into a table keyed by `keys`."""

    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def totals(self) -> DataFrame:
        """Return the streaming aggregate."""

    def table(self) -> KeyedTable:
        """Return the target table for the aggregate."""
        return self.keyed_table(self.name, *self.keys)

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the totals updated by a micro-batch. This operation is idempotent."""
        self.table().upsert(updates_df)

    def writer(self) -> DataStreamWriter:
        totals_df = self.totals()
        self.table().create(totals_df.schema)
        return foreach_batch(totals_df, self.store)

    def result(self) -> DataFrame:
        return self.table().read()


def foreach_batch(stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Pass each micro-batch's new and updated rows to `handler`, with at-least-once semantics."""

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark turns adaptive execution off for stateful streams, but the handlers' joins need it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_with_aqe)
