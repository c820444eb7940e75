"""Load the four mart tables from staging.

Each `refresh_*` function expects the staging tables to be populated. The corresponding `load_*` job
first stages its inputs from extracts, so it can run standalone.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.history import SNAPSHOT_COLUMN
from tallymart.operators.sizing import narrowed
from tallymart.plans.audit import run_audited
from tallymart.plans.dimensions import (
    USER_TABLES,
    build_dim_models,
    build_dim_users,
    merge_dim_models,
)
from tallymart.plans.facts import build_facts, prefilter_conversations
from tallymart.plans.months import (
    in_or_after_partitions,
    in_partitions,
    month_partition,
    make_start_month_filter,
    read_months,
)
from tallymart.plans.staging import CALENDAR_TABLE, CLEANED_TABLES, stage_from_extracts
from tallymart.session import run_concurrently
from tallymart.sources.catalog import publish
from tallymart.sources.schemas import MART_TABLES, require_columns
from tallymart.sources.warehouse import MART, STAGING, Warehouse

# Dimensions that the fact table references by surrogate key.
KEYED_DIMENSIONS = ("dim_users", "dim_models")

# Staging tables that the fact table is built from.
FACT_SOURCES = ("chat_messages", "chat_conversations", "message_reviews")


def dimension_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current versions of the user and model dimensions, which the facts reference."""
    return {
        name: warehouse.table(MART, name).version().number for name in KEYED_DIMENSIONS
    }


def source_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current versions of the staging tables that feed the fact table."""
    return {
        name: warehouse.table(STAGING, name).version().number for name in FACT_SOURCES
    }


def facts_are_current(warehouse: Warehouse) -> bool:
    """Return whether the facts were loaded from the current staging and dimension versions."""
    metadata = warehouse.table(MART, "fact_messages").version().marks
    loaded_versions = metadata.get("source_versions"), metadata.get(
        "dimension_versions"
    )
    return loaded_versions == (
        source_versions(warehouse),
        dimension_versions(warehouse),
    )


def write_mart_table(
    warehouse: Warehouse, name: str, df: DataFrame, **options: Any
) -> int:
    """Write a mart table with `Table.replace`, raising on missing or mistyped columns."""
    require_columns(name, df.schema, MART_TABLES[name])
    return warehouse.table(MART, name).replace(
        df.select(MART_TABLES[name].names), **options
    )


def refresh_dim_date(warehouse: Warehouse) -> int:
    """Overwrite the date dimension with the staged calendar."""
    return write_mart_table(
        warehouse, "dim_date", warehouse.table(STAGING, CALENDAR_TABLE).read()
    )


def refresh_dim_users(warehouse: Warehouse) -> int:
    """Overwrite the user dimension. Surrogate keys change, so the facts must then be reloaded."""
    staged_dfs = [warehouse.table(STAGING, name).read() for name in USER_TABLES]
    return write_mart_table(warehouse, "dim_users", build_dim_users(*staged_dfs))


def refresh_dim_models(warehouse: Warehouse, snapshots: DataFrame | None = None) -> int:
    """Merge new staged snapshots into the dimension and return the number of versions inserted.

    The latest snapshot date is committed with the data as a high-water mark, so missed runs are
    caught up and reruns are idempotent.
    """
    if snapshots is None:
        snapshots = warehouse.table(STAGING, "model_snapshots").read()
    table = warehouse.table(MART, "dim_models")
    if loaded_through := table.mark("loaded_through"):
        snapshots = snapshots.where(
            F.col(SNAPSHOT_COLUMN) >= F.lit(loaded_through).cast("date")
        )
    latest_date = snapshots.agg(F.max(SNAPSHOT_COLUMN).cast("string")).first()[0]
    metadata = {"loaded_through": latest_date or loaded_through}
    if not table.exists():
        return write_mart_table(
            warehouse, "dim_models", build_dim_models(snapshots), marks=metadata
        )
    existing = table.read()
    merged = merge_dim_models(existing, snapshots)
    return (
        write_mart_table(warehouse, "dim_models", merged, marks=metadata)
        - existing.count()
    )


def build_facts_from_staging(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> DataFrame:
    """Build facts from staging and the stored dimensions, optionally limited to `months`.

    Raises `TableNotFound` unless both dimensions have been loaded.
    """
    messages_table, conversations_table, reviews_table = (
        warehouse.table(STAGING, name) for name in FACT_SOURCES
    )
    conversations = conversations_table.read()
    users, models = (warehouse.table(MART, name).read() for name in KEYED_DIMENSIONS)
    if months is None:
        messages = messages_table.read()
        reviews = reviews_table.read()
        message_count = messages_table.rows_written()
    else:
        messages = read_months(messages_table, lambda month: month in months)
        message_count = None
        messages = messages.where(in_partitions("created_at", months))
        conversations = prefilter_conversations(messages, conversations)
        users = narrowed(users, conversations.select("user_id"))
        # Reviews that predate their message are ignored, so earlier partitions can be pruned.
        reviews = read_months(reviews_table, make_start_month_filter(months))
        reviews = reviews.where(in_or_after_partitions("created_at", months))
        reviews = narrowed(reviews, messages.selectExpr("id AS message_id"))
    return build_facts(messages, conversations, reviews, users, models, message_count)


def refresh_fact_messages(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> int:
    """Overwrite the whole fact table, or only the given month partitions.

    The table metadata records the input table versions and which load last wrote each month.
    """
    table = warehouse.table(MART, "fact_messages")
    load_number = (table.mark("loads") or 0) + 1
    metadata = {
        "dimension_versions": dimension_versions(warehouse),
        "source_versions": source_versions(warehouse),
        "loads": load_number,
    }
    if months is None:
        metadata |= {"last_full_load": load_number, "rewritten_in": {}}
    else:
        metadata["rewritten_in"] = table.mark("rewritten_in") | dict.fromkeys(
            months, load_number
        )
    return write_mart_table(
        warehouse,
        "fact_messages",
        build_facts_from_staging(warehouse, months),
        folders=None if months is None else table.partition_folders(months),
        partition_by=month_partition("message_created_at"),
        marks=metadata,
    )


def publish_mart(warehouse: Warehouse, database: str) -> None:
    """Register the mart tables as `<database>.<table>`, with facts partitioned by `month_key`."""
    for name in sorted(MART_TABLES.keys() & warehouse.table_names(MART)):
        month_column = "month_key" if name == "fact_messages" else None
        publish(warehouse.table(MART, name), database, name, month_column)


# Refresh function for each mart table, in nightly run order.
MART_LOADS = {
    "dim_models": refresh_dim_models,
    "dim_users": refresh_dim_users,
    "dim_date": refresh_dim_date,
    "fact_messages": refresh_fact_messages,
}


def load_table(
    warehouse: Warehouse, table: str, refresh: Callable[[Warehouse], int] | None = None
) -> int:
    """Refresh one mart table, audited as `load_<table>`. A failed refresh leaves it unchanged.

    If the warehouse has a database, the mart is published after the fact load so that the published
    fact and dimension keys are consistent.
    """
    inserted_count = run_audited(
        warehouse, f"load_{table}", refresh or MART_LOADS[table]
    )
    if table == "fact_messages" and warehouse.database:
        publish_mart(warehouse, warehouse.database)
    return inserted_count


def load_keyed_dimensions(warehouse: Warehouse) -> None:
    """Load the user and model dimensions concurrently."""
    run_concurrently(
        warehouse.spark, lambda table: load_table(warehouse, table), KEYED_DIMENSIONS
    )


def load_dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the date dimension, covering every day of the years that have messages."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, [CALENDAR_TABLE])
    load_table(warehouse, "dim_date")
    return warehouse.table(MART, "dim_date").read()


def load_dim_models(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the model dimension, which tracks price history as SCD Type 2."""
    warehouse = stage_from_extracts(
        spark, source_dir, warehouse_dir, ["model_snapshots"]
    )
    load_table(warehouse, "dim_models")
    return warehouse.table(MART, "dim_models").read()


def load_dim_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the user dimension, with each user's latest subscription, plan and rating."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, USER_TABLES)
    load_table(warehouse, "dim_users")
    return warehouse.table(MART, "dim_users").read()


def load_fact_messages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and return the facts: consistent messages with user, price, cost and latest review."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, CLEANED_TABLES)
    load_keyed_dimensions(warehouse)
    load_table(warehouse, "fact_messages")
    return warehouse.table(MART, "fact_messages").read()
