"""A common interface for reports and checks to read each layer, persisted or not.

With a `Warehouse`, the layers are read from the tables written by the nightly run. With a directory
of extracts, they are derived on demand, computing only what the query needs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.usage import is_consistent
from tallymart.operators.joins import lookup
from tallymart.plans.dimensions import (
    USER_TABLES,
    build_dim_date,
    build_dim_models,
    build_dim_users,
)
from tallymart.plans.facts import (
    TOKEN_COLUMNS,
    to_fact_rows,
    with_latest_review,
    with_conversation_columns,
    with_user,
)
from tallymart.plans.staging import drop_free_text, deduplicate
from tallymart.session import materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import DEDUP_KEYS
from tallymart.sources.warehouse import AUDIT, MART, RAW, STAGING, Warehouse


class Layers(ABC):
    """Read access to the raw tables, staging tables and star schema."""

    dim_date: DataFrame
    dim_models: DataFrame
    dim_users: DataFrame

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return an unmodified source table."""

    @abstractmethod
    def cleaned(self, table: str) -> DataFrame:
        """Return a staging table that may contain duplicates, for queries that tolerate them."""

    @abstractmethod
    def staged(self, table: str, *columns: str) -> DataFrame:
        """Return a deduplicated staging table, optionally projected to `columns`."""

    @abstractmethod
    def facts(self, *columns: str, of_user: Sequence[str] = ()) -> DataFrame:
        """Return the given message fact columns and the user dimension's `of_user` columns."""

    def load_log(self) -> DataFrame:
        """Return the load log, with `large_count` set where a run's row count overflowed."""
        return self.raw("load_logs").withColumn("large_count", F.lit(None).cast("long"))

    def attributed(self, *columns: str) -> DataFrame:
        """Return one row per message with its nullable `user_id`, `created_at` and `columns`."""
        messages = self.staged(
            "chat_messages", "conversation_id", "created_at", *columns
        )
        conversations = self.staged("chat_conversations")
        joined = with_conversation_columns(
            messages, conversations, like=self.cleaned("chat_messages")
        )
        return joined.select("user_id", "created_at", *columns)


class StoredLayers(Layers):
    """Layers read from warehouse tables.

    Every user dimension load reassigns surrogate keys. Unless `newest` is set, dimensions are pinned
    to the versions used by the fact load, so reads stay consistent even partway through a run.
    """

    def __init__(self, warehouse: Warehouse, newest: bool = False):
        self._warehouse = warehouse
        self._facts = warehouse.table(MART, "fact_messages").version()
        self._dimension_versions = (
            {} if newest else self._facts.marks.get("dimension_versions", {})
        )

    def raw(self, table: str) -> DataFrame:
        return self._warehouse.table(
            AUDIT if table == "load_logs" else RAW, table
        ).read()

    def cleaned(self, table: str) -> DataFrame:
        return self._warehouse.table(STAGING, table).read()

    def load_log(self) -> DataFrame:
        large_counts = self._warehouse.table(AUDIT, "large_counts")
        if not large_counts.exists():
            return super().load_log()
        return self.raw("load_logs").join(
            large_counts.read(), ["proc_name", "start_time"], "left"
        )

    def staged(self, table: str, *columns: str) -> DataFrame:
        return self.cleaned(table).select(*(columns or ["*"]))

    def facts(self, *columns: str, of_user: Sequence[str] = ()) -> DataFrame:
        facts = self._warehouse.table(MART, "fact_messages").read(self._facts.folders)
        if of_user:
            facts = lookup(facts, self.dim_users, "user_sk")
        return facts.select(*columns, *of_user)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._dimension("dim_date")

    @cached_property
    def dim_models(self) -> DataFrame:
        return self._dimension("dim_models")

    @cached_property
    def dim_users(self) -> DataFrame:
        return self._dimension("dim_users")

    def _dimension(self, name: str) -> DataFrame:
        table = self._warehouse.table(MART, name)
        return table.read(table.version(self._dimension_versions.get(name)).folders)


class DerivedLayers(Layers):
    """Layers derived from extracts, matching the output of an initial nightly run."""

    def __init__(self, extracts: Extracts):
        self._extracts = extracts

    def raw(self, table: str) -> DataFrame:
        return self._extracts.read(table)

    def cleaned(self, table: str) -> DataFrame:
        return drop_free_text(table, self.raw(table))

    def staged(self, table: str, *columns: str) -> DataFrame:
        df = self.cleaned(table)
        if not columns:
            return deduplicate(table, df)
        extra_keys = [name for name in DEDUP_KEYS.get(table, ()) if name not in columns]
        return deduplicate(table, df.select(*extra_keys, *columns)).drop(*extra_keys)

    def facts(self, *columns: str, of_user: Sequence[str] = ()) -> DataFrame:
        cleaned_messages = self.cleaned("chat_messages")
        required_columns = {"id", "model_id", "created_at", *TOKEN_COLUMNS, *columns}
        needs_user = "user_sk" in required_columns or of_user
        if needs_user:
            required_columns.add("conversation_id")
        selected_columns = [
            name for name in cleaned_messages.columns if name in required_columns
        ]
        messages = (
            cleaned_messages.where(is_consistent()).select(selected_columns).distinct()
        )
        if required_columns & {"last_rating", "last_category"}:
            messages = with_latest_review(messages, self.cleaned("message_reviews"))
        if needs_user:
            conversations = self.staged("chat_conversations")
            messages = with_user(
                messages, conversations, self.dim_users, like=cleaned_messages
            )
        return to_fact_rows(messages, self.dim_models).select(*columns, *of_user)

    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.raw("chat_messages"))

    @cached_property
    def dim_models(self) -> DataFrame:
        return build_dim_models(self.cleaned("model_snapshots"))

    @cached_property
    def dim_users(self) -> DataFrame:
        return build_dim_users(*map(self.staged, USER_TABLES))


class SharedLayers(DerivedLayers):
    """Derived layers shared across queries, so the wide messages extract is scanned only once."""

    def __init__(self, extracts: Extracts):
        super().__init__(extracts)
        self._messages = materialize(
            drop_free_text("chat_messages", extracts.read("chat_messages"))
        )

    def raw(self, table: str) -> DataFrame:
        """Return a source table, unmodified except that messages have their free text removed."""
        return self._messages if table == "chat_messages" else super().raw(table)

    def cleaned(self, table: str) -> DataFrame:
        return self._messages if table == "chat_messages" else super().cleaned(table)


Source = str | Warehouse | Layers


def open_layers(spark: SparkSession, source: Source, newest: bool = False) -> Layers:
    """Return layers for a warehouse or extracts directory, passing existing `Layers` through."""
    if isinstance(source, Layers):
        return source
    if isinstance(source, Warehouse):
        return StoredLayers(source, newest)
    return DerivedLayers(Extracts(spark, source))


def output_warehouse(
    spark: SparkSession, source: Source, warehouse_dir: str | None
) -> Warehouse:
    """Resolve a report's output warehouse: `warehouse_dir`, then `source`, then a new one."""
    if isinstance(source, Warehouse) and not warehouse_dir:
        return source
    return Warehouse(spark, warehouse_dir)
