"""The staging layer: typed, deduplicated rows with free text dropped or replaced by flags."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.usage import has_log_content
from tallymart.operators.profile import count_values
from tallymart.operators.sifting import distinct_rows
from tallymart.plans.dimensions import build_dim_date
from tallymart.session import run_concurrently
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import DEDUP_KEYS, SCHEMAS, require_columns
from tallymart.sources.warehouse import STAGING, Warehouse

# The free-text column to drop from each table other than chat_messages.
FREE_TEXT_COLUMNS = {
    "user_subscriptions": "admin_note",
    "chat_conversations": "title",
    "app_reviews": "review_text",
    "message_reviews": "review_text",
    "subscription_plans": "description",
    "model_snapshots": "remark",
}

# app_users is excluded because the mart derives its users from subscriptions.
CLEANED_TABLES = ("chat_messages", *FREE_TEXT_COLUMNS)

# The only generated staging table: one row per day of the years that have messages.
CALENDAR_TABLE = "dim_date"

STAGED_TABLES = (*CLEANED_TABLES, CALENDAR_TABLE)


def drop_free_text(table: str, raw_df: DataFrame) -> DataFrame:
    """Drop a raw table's free-text columns, reducing message logs to flags. Keeps duplicates."""
    if table != "chat_messages":
        return raw_df.drop(FREE_TEXT_COLUMNS[table])
    return raw_df.select(
        "id",
        "conversation_id",
        "model_id",
        "prompt_tokens",
        "completion_tokens",
        has_log_content("error_log").alias("is_error"),
        has_log_content("attachment_log").alias("is_attached_file"),
        has_log_content("output_file_log").alias("is_ai_generated_file"),
        "created_at",
    )


def deduplicate(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate a table listed in `DEDUP_KEYS`. `df` may be a projection but must keep the key."""
    return df.distinct() if table in DEDUP_KEYS else df


def build_staging_table(
    table: str, read_raw: Callable[[str], DataFrame], raw_count: int | None = None
) -> DataFrame:
    """Build a staging table from its raw source, raising on missing or mistyped columns."""
    source_table = "chat_messages" if table == CALENDAR_TABLE else table
    raw_df = read_raw(source_table)
    require_columns(source_table, raw_df.schema, SCHEMAS[source_table])
    if table == CALENDAR_TABLE:
        return build_dim_date(raw_df)
    df = drop_free_text(table, raw_df)
    if table in DEDUP_KEYS:
        df = distinct_rows(df, "id", at_most=raw_count)
    # Sorting by timestamp improves compression and lets time-range scans skip most data pages.
    return df.sortWithinPartitions("created_at") if table == "chat_messages" else df


def stage_tables(
    read_raw: Callable[[str], DataFrame],
    warehouse: Warehouse,
    tables: Iterable[str] = STAGED_TABLES,
    raw_counts: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Overwrite staging tables concurrently and return their row counts.

    Pass known row counts in `raw_counts` to avoid recounting raw tables when choosing a plan.
    """

    def stage_table(table: str) -> int:
        df = build_staging_table(table, read_raw, (raw_counts or {}).get(table))
        return warehouse.table(STAGING, table).replace(df)

    return run_concurrently(warehouse.spark, stage_table, tables)


def stage_from_extracts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    tables: Iterable[str] = STAGED_TABLES,
) -> Warehouse:
    """Open a warehouse and stage tables directly from extracts, for standalone jobs."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_tables(Extracts(spark, source_dir).read_checked, warehouse, tables)
    return warehouse


def stage_messages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the messages, converting their three log columns to flags, and return the table."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, ["chat_messages"])
    return warehouse.table(STAGING, "chat_messages").read()


def stage_source_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the six tables other than messages and return row and value counts per column."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir, FREE_TEXT_COLUMNS)
    return count_values(
        {table: warehouse.table(STAGING, table).read() for table in FREE_TEXT_COLUMNS}
    )
