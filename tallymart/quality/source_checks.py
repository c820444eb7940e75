"""Data quality checks on the source tables: nulls, referential integrity and invalid values."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.times import DAY, HOUR, elapsed, timestamp_literal, utc_now
from tallymart.functions.usage import RATINGS, total_tokens
from tallymart.operators.history import OPEN_END_DATE
from tallymart.operators.joins import join_versions, lookup, union_by_name
from tallymart.operators.sizing import broadcast_if_small
from tallymart.plans.audit import FAILED, RUNNING, SUCCESS
from tallymart.plans.layers import Source, open_layers
from tallymart.plans.staging import CLEANED_TABLES, deduplicate
from tallymart.sources.schemas import DEDUP_KEYS

# Columns that must be non-null for a row to load correctly.
REQUIRED_COLUMNS = {
    "model_snapshots": ("updated_at",),
    "user_subscriptions": ("user_id", "plan_id", "start_time"),
    "chat_conversations": ("user_id", "created_at"),
    "chat_messages": (
        "conversation_id",
        "model_id",
        "prompt_tokens",
        "completion_tokens",
        "created_at",
    ),
    "message_reviews": ("message_id", "created_at"),
    "app_reviews": ("user_id", "created_at"),
}

# Maps each parent table to its children as (table, foreign key, child timestamp column).
CHILD_TABLES = {
    "chat_conversations": [("chat_messages", "conversation_id", "created_at")],
    "chat_messages": [("message_reviews", "message_id", "created_at")],
    "app_users": [
        ("chat_conversations", "user_id", "created_at"),
        ("user_subscriptions", "user_id", "start_time"),
        ("app_reviews", "user_id", "created_at"),
    ],
}

# Event time column of each table that receives new rows daily.
GROWTH_TIME_COLUMNS = {
    "app_users": "created_at",
    "user_subscriptions": "start_time",
    "chat_conversations": "created_at",
    "chat_messages": "created_at",
    "message_reviews": "created_at",
    "app_reviews": "created_at",
    "model_snapshots": "snapshot_date",
}

# The standard term of each plan type, in months.
STANDARD_TERM_MONTHS = {"Free": 18, "Basic": 3, "Ultra": 12}

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    ("subscription_plans", "plan_type"): tuple(STANDARD_TERM_MONTHS),
    ("user_subscriptions", "active_status"): ("Active", "Expired"),
    ("load_logs", "status"): (RUNNING, SUCCESS, FAILED),
    ("app_reviews", "rating"): RATINGS,
    ("message_reviews", "rating"): RATINGS,
}

# Maximum length of each text column in the mart, in UTF-8 bytes.
TEXT_LIMITS = {
    "model_snapshots": {"id": 50, "provider": 100},
    "subscription_plans": {"plan_type": 8000},
    "user_subscriptions": {"user_id": 8000, "plan_id": 8000, "active_status": 8000},
    "app_reviews": {"rating": 8000},
    "message_reviews": {"rating": 8000, "category": 8000},
    "chat_messages": {"id": 8000, "conversation_id": 8000},
}


def check_freshness(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return the age of each table's latest row, to detect stale extracts.

    Rows dated after `as_of` (default: the current time) are counted separately, since a single
    future timestamp would make a stale table look fresh.
    """
    as_of = as_of or utc_now()
    layers = open_layers(spark, source)
    now = timestamp_literal(as_of)

    def get_freshness_stats(table: str, column: str) -> DataFrame:
        event_time = F.col(column).cast("timestamp_ntz")
        return layers.raw(table).agg(
            F.lit(table).alias("table_name"),
            F.count_if(event_time > now).alias("future_rows"),
            F.max(F.when(event_time <= now, event_time)).alias("newest_at"),
        )

    is_stale = F.isnull("newest_at") | (
        F.col("newest_at") < timestamp_literal(as_of - stale_after)
    )
    return union_by_name(
        get_freshness_stats(*item) for item in GROWTH_TIME_COLUMNS.items()
    ).withColumns(
        {"hours_behind": elapsed("newest_at", now, HOUR), "is_stale": is_stale}
    )


def check_required_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids with a null in a required column, one row per id and column."""
    layers = open_layers(spark, source)

    def find_nulls(table: str, required: tuple[str, ...]) -> DataFrame:
        null_columns = F.array(*[F.when(F.isnull(name), name) for name in required])
        return (
            layers.cleaned(table)
            .where(" OR ".join(f"{name} IS NULL" for name in required))
            .select(
                F.lit(table).alias("table_name"),
                F.explode(F.array_compact(null_columns)).alias("column_name"),
                *DEDUP_KEYS.get(table, ["id"]),
            )
        )

    return (
        union_by_name(
            find_nulls(table, required) for table, required in REQUIRED_COLUMNS.items()
        )
        .distinct()
        .groupBy("table_name", "column_name", "id")
        .agg(F.count("*").alias("row_count"))
    )


def check_source_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows that have a null or unmatched foreign key, or that predate their parent."""
    layers = open_layers(spark, source)
    problem = (
        F.when(F.isnull("parent_id"), "null_reference")
        .when(F.isnull("is_known"), "unknown_parent")
        .when(F.col("child_time") < F.col("created_at"), "before_parent")
    )

    def find_violations(parent: str) -> DataFrame:
        children = union_by_name(
            layers.cleaned(table).select(
                F.lit(table).alias("table_name"),
                "id",
                F.col(foreign_key).alias("parent_id"),
                F.col(time_column).alias("child_time"),
            )
            for table, foreign_key, time_column in CHILD_TABLES[parent]
        )
        parents = deduplicate(
            parent, layers.raw(parent).select("id", "created_at")
        ).select(
            F.col("id").alias("parent_id"), "created_at", F.lit(True).alias("is_known")
        )
        checked = lookup(children, parents, "parent_id").withColumn("problem", problem)
        return checked.dropna(subset="problem").select(
            "table_name", "id", "parent_id", "problem"
        )

    return union_by_name(map(find_violations, CHILD_TABLES)).distinct()


def check_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid values of categorical columns, including nulls, with their row counts."""
    layers = open_layers(spark, source)

    def select_values(table: str, column: str) -> DataFrame:
        is_staged = table in CLEANED_TABLES
        df = layers.staged(table, column) if is_staged else layers.raw(table).distinct()
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
        )

    value = F.col("bad_value")
    invalid_value_dfs = [
        select_values(*table_column).where(value.isNull() | ~value.isin(*allowed))
        for table_column, allowed in ALLOWED_VALUES.items()
    ]
    plan_ids = broadcast_if_small(layers.staged("subscription_plans", "id"))
    unknown_plans = select_values("user_subscriptions", "plan_id").join(
        plan_ids, value == F.col("id"), "left_anti"
    )
    return (
        union_by_name([*invalid_value_dfs, unknown_plans])
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum length and oversized row count of each text column loaded into the mart.

    Parquet has no length limit, but an SQL database that the mart is copied into does.
    """
    layers = open_layers(spark, source)

    def get_length_stats(table: str, limits: dict[str, int]) -> DataFrame:
        dedup_key = F.struct(*DEDUP_KEYS.get(table, ["id"]))
        is_too_long = {
            name: F.octet_length(name) > limit for name, limit in limits.items()
        }
        # Valid rows share one group, so only oversized rows are shuffled for deduplication.
        violation_key = F.when(F.array_max(F.array(*is_too_long.values())), dedup_key)
        max_lengths = [F.max(F.octet_length(name)).alias(name) for name in limits]
        column_stats = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(limit).alias("allowed_bytes"),
                F.max(name).alias("longest_bytes"),
                F.count_if(F.col(name) > limit).alias("too_long"),
            )
            for name, limit in limits.items()
        ]
        lengths = layers.cleaned(table).groupBy(violation_key).agg(*max_lengths)
        return lengths.agg(F.array(*column_stats).alias("entries")).select(
            F.inline("entries")
        )

    return union_by_name(
        get_length_stats(table, limits) for table, limits in TEXT_LIMITS.items()
    )


def check_subscription_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriptions with a null start or end time, or a nonstandard term for their plan."""
    layers = open_layers(spark, source)
    terms = F.create_map(
        *[F.lit(part) for term in STANDARD_TERM_MONTHS.items() for part in term]
    )
    plans = layers.staged("subscription_plans").select(
        F.col("id").alias("plan_id"),
        "plan_type",
        terms[F.col("plan_type")].alias("months"),
    )
    end = F.col("end_time")
    expected = F.col("expected_end")
    problem = (
        F.when(end.isNull() | expected.isNull(), "missing_time")
        .when(end < expected, "too_short")
        .when(end > expected, "too_long")
    )
    return (
        layers.staged("user_subscriptions")
        .join(broadcast_if_small(plans.dropna()), "plan_id")
        .withColumn(
            "expected_end", F.col("start_time") + F.make_ym_interval(months="months")
        )
        .select(
            "id",
            "user_id",
            "plan_type",
            "start_time",
            end,
            expected,
            problem.alias("problem"),
        )
        .dropna(subset="problem")
    )


def check_context_window(spark: SparkSession, source: Source) -> DataFrame:
    """Return messages whose token count exceeds the model's context window as of message time."""
    layers = open_layers(spark, source)
    next_snapshot_date = F.lead("snapshot_date").over(
        Window.partitionBy("id").orderBy("snapshot_date")
    )
    limits = layers.staged(
        "model_snapshots", "id", "snapshot_date", "max_context_window"
    ).select(
        F.col("id").alias("model_id"),
        "snapshot_date",
        F.coalesce(F.date_sub(next_snapshot_date, 1), F.lit(OPEN_END_DATE)).alias(
            "last_day"
        ),
        "max_context_window",
    )
    messages_with_limits = join_versions(
        layers.cleaned("chat_messages").withColumn("total_tokens", total_tokens()),
        limits,
        key="model_id",
        at="created_at",
        start="snapshot_date",
        end="last_day",
        whole_day=True,
        how="inner",
    )
    return (
        messages_with_limits.where(F.col("total_tokens") > F.col("max_context_window"))
        .select("id", "model_id", "snapshot_date", "total_tokens", "max_context_window")
        .distinct()
    )
