"""Schema definitions for the source and mart tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallymart.functions.amounts import COST_TYPE, PRICE_TYPE

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(table: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless `actual` has every column in `expected` with the same type."""
    dtypes = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


_CDC_FIELDS = {"lsn": BIGINT, "op": STRING, "committed_at": TIME}

MESSAGE_IMAGE = {
    "id": STRING,
    "conversation_id": STRING,
    "model_id": STRING,
    "prompt_tokens": INT,
    "completion_tokens": INT,
    "is_error": BOOLEAN,
    "created_at": TIME,
}

SUBSCRIPTION_IMAGE = {
    "id": STRING,
    "user_id": STRING,
    "plan_id": STRING,
    "start_time": TIME,
    "end_time": TIME,
    "active_status": STRING,
}

DATABASE_TABLES = {
    "chat_messages": columns(
        id=STRING,
        conversation_id=STRING,
        model_id=STRING,
        prompt_text=STRING,
        prompt_tokens=INT,
        completion_tokens=INT,
        error_log=STRING,
        attachment_log=STRING,
        output_file_log=STRING,
        created_at=TIME,
    ),
    "chat_conversations": columns(
        id=STRING, user_id=STRING, title=STRING, created_at=TIME
    ),
    "message_reviews": columns(
        id=STRING,
        message_id=STRING,
        rating=STRING,
        category=STRING,
        review_text=STRING,
        created_at=TIME,
    ),
    "app_users": columns(
        id=STRING,
        display_name=STRING,
        email=STRING,
        profile_note=STRING,
        created_at=TIME,
    ),
    "user_subscriptions": columns(**SUBSCRIPTION_IMAGE, admin_note=STRING),
    "app_reviews": columns(
        id=STRING, user_id=STRING, rating=STRING, review_text=STRING, created_at=TIME
    ),
    "subscription_plans": columns(
        id=STRING, plan_type=STRING, monthly_token_limit=INT, description=STRING
    ),
    "model_snapshots": columns(
        id=STRING,
        snapshot_date=DATE,
        provider=STRING,
        prompt_price_per_1k=PRICE_TYPE,
        completion_price_per_1k=PRICE_TYPE,
        max_context_window=INT,
        updated_at=TIME,
        remark=STRING,
    ),
}

SCHEMAS = {
    **DATABASE_TABLES,
    "message_changes": columns(**_CDC_FIELDS, **MESSAGE_IMAGE),
    "subscription_changes": columns(**_CDC_FIELDS, **SUBSCRIPTION_IMAGE),
    "change_feed": columns(**_CDC_FIELDS, source_table=STRING, payload=STRING),
    "load_logs": columns(
        proc_name=STRING,
        status=STRING,
        start_time=TIME,
        end_time=TIME,
        rows_affected=INT,
        error_message=STRING,
    ),
    "row_arrivals": columns(id=STRING, table_name=STRING, stored_at=TIME),
    "model_repricings": StructType(
        [
            field
            for field in DATABASE_TABLES["model_snapshots"]
            if field.name != "snapshot_date"
        ]
    ),
    "feed_corrections": columns(
        correction_id=BIGINT, lsn=BIGINT, submitted_at=TIME, payload=STRING
    ),
}

# Deduplication keys for the extracts in which retried batches can produce duplicate rows.
# In the other database tables, `id` is already unique.
DEDUP_KEYS = {
    "chat_messages": ("id",),
    "message_reviews": ("id",),
    "model_snapshots": ("id", "snapshot_date"),
}

MART_TABLES = {
    "dim_models": columns(
        model_sk=BIGINT,
        model_id=STRING,
        provider=STRING,
        prompt_price_per_1k=PRICE_TYPE,
        completion_price_per_1k=PRICE_TYPE,
        max_context_window=INT,
        effective_start_date=DATE,
        effective_end_date=DATE,
        is_current=INT,
    ),
    "dim_users": columns(
        user_sk=BIGINT,
        user_id=STRING,
        plan_id=STRING,
        user_last_rating=STRING,
        plan_type=STRING,
        monthly_token_limit=INT,
        start_time=TIME,
        end_time=TIME,
        active_status=STRING,
    ),
    "dim_date": columns(
        date_key=STRING,
        full_date=DATE,
        year=INT,
        quarter=INT,
        quarter_name=STRING,
        month=INT,
        month_name=STRING,
        day_of_month=INT,
        day_of_week=INT,
        day_name=STRING,
        is_weekend=BOOLEAN,
    ),
    "fact_messages": columns(
        user_sk=BIGINT,
        date_key=STRING,
        model_sk=BIGINT,
        id=STRING,
        conversation_id=STRING,
        model_id=STRING,
        prompt_tokens=INT,
        completion_tokens=INT,
        is_error=BOOLEAN,
        is_attached_file=BOOLEAN,
        is_ai_generated_file=BOOLEAN,
        prompt_token_prices=COST_TYPE,
        completion_token_prices=COST_TYPE,
        last_rating=STRING,
        last_category=STRING,
        message_created_at=TIME,
    ),
}
