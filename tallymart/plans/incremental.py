"""Incremental loads for marts that are too large for a nightly full refresh."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.amounts import message_cost, total_cost
from tallymart.functions.times import EPOCH, timestamp_literal, midnight, month_key
from tallymart.functions.usage import is_consistent
from tallymart.operators.history import END_COLUMN, SNAPSHOT_COLUMN, START_COLUMN
from tallymart.operators.joins import join_versions, lookup, union_by_name
from tallymart.operators.keys import next_key, number_rows
from tallymart.operators.sifting import split_by_bloom_filter, bloom_semi_join
from tallymart.operators.sizing import broadcast_if_small
from tallymart.periods import CLOSING_MONTH, CLOSING_YEAR
from tallymart.plans.dimensions import (
    PRICES,
    USER_TABLES,
    build_dim_date,
    latest_subscriptions,
    user_profiles,
)
from tallymart.plans.facts import FACT_COLUMNS
from tallymart.plans.ingest import Upstream
from tallymart.plans.loads import (
    FACT_SOURCES,
    load_table,
    refresh_fact_messages,
    write_mart_table,
)
from tallymart.plans.months import (
    read_changes_since,
    find_changed_months,
    find_changed_rows,
    read_first_and_last_month,
    month_partition,
    make_start_month_filter,
    list_month_partitions,
    read_months,
    restage_changed_months,
    read_rewritten_since,
)
from tallymart.plans.nightly import MART_STEPS, NightlyRun
from tallymart.plans.staging import (
    CALENDAR_TABLE,
    CLEANED_TABLES,
    drop_free_text,
    build_staging_table,
)
from tallymart.session import run_concurrently, materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import (
    BIGINT,
    INT,
    SCHEMAS,
    STRING,
    columns,
    require_columns,
)
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import MART, STAGING, Warehouse

USER_KEYS = columns(user_id=STRING, user_sk=BIGINT, first_load=INT, plan_id=STRING)


def upsert_user_keys(table: Table, subscriptions: DataFrame) -> None:
    """Assign surrogate keys to new users and update existing users' plans. Keys never change."""
    table.create(USER_KEYS)
    existing = table.read()
    load_number = (table.mark("loads") or 0) + 1
    user_subscriptions = subscriptions.dropna(subset="user_id").select(
        "id", "user_id", "plan_id", "start_time"
    )
    incoming = latest_subscriptions(user_subscriptions).select(
        "user_id", F.struct("plan_id").alias("now")
    )

    plan_id = F.when(F.col("now").isNull(), F.col("plan_id")).otherwise(
        F.col("now.plan_id")
    )
    updated = (
        existing.join(incoming, "user_id", "left")
        .withColumn("plan_id", plan_id)
        .drop("now")
    )
    new_users = incoming.join(existing, "user_id", "left_anti").select(
        "user_id", F.lit(load_number).alias("first_load"), "now.plan_id"
    )
    inserted = number_rows(
        new_users, ["user_id"], "user_sk", first=next_key(existing, "user_sk")
    )
    table.replace(union_by_name([updated, inserted]), marks={"loads": load_number})


def stable_user_keys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    backfill_before: datetime = CLOSING_YEAR,
) -> DataFrame:
    """Write user surrogate keys that are stable across loads, so existing fact rows stay valid.

    The first load backfills subscriptions that started before `backfill_before`; the second
    upserts all subscriptions. The backfill is skipped if the table already exists.
    """
    subscriptions = Extracts(spark, source_dir).read("user_subscriptions")
    table = Warehouse(spark, warehouse_dir).table(MART, "user_keys")
    if not table.exists():
        upsert_user_keys(
            table,
            subscriptions.where(
                F.col("start_time") < timestamp_literal(backfill_before)
            ),
        )
    upsert_user_keys(table, subscriptions)
    return table.read()


def stage_changes(upstream: Upstream, warehouse: Warehouse) -> None:
    """Refresh staging. For fact source tables, only changed month partitions are rewritten."""

    def stage_table(name: str) -> object:
        table = warehouse.table(STAGING, name)
        if name in FACT_SOURCES:
            raw = upstream.read_checked(name)
            require_columns(name, raw.schema, SCHEMAS[name])
            return restage_changed_months(table, drop_free_text(name, raw))
        return table.replace(build_staging_table(name, upstream.read_checked))

    run_concurrently(warehouse.spark, stage_table, CLEANED_TABLES)
    # The calendar depends only on the earliest and latest messages, which are both staged by now.
    boundary_messages = read_first_and_last_month(
        warehouse.table(STAGING, "chat_messages")
    )
    warehouse.table(STAGING, CALENDAR_TABLE).replace(build_dim_date(boundary_messages))


def refresh_stable_users(warehouse: Warehouse) -> int:
    """Rebuild the user dimension, preserving existing surrogate keys."""
    staged = [warehouse.table(STAGING, name).read() for name in USER_TABLES]
    keys_table = warehouse.table(MART, "user_keys")
    upsert_user_keys(keys_table, staged[0])
    users = user_profiles(*staged).join(
        keys_table.read().select("user_id", "user_sk"), "user_id"
    )
    return write_mart_table(warehouse, "dim_users", users)


def _read_previous_and_current(
    table: Table, previous_version: int
) -> tuple[DataFrame, DataFrame]:
    return table.read(table.version(previous_version).folders), table.read()


def _diff_by_key(previous: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys whose rows differ, with old and new values in the `was` and `now` structs."""
    value_struct = F.struct(*previous.drop(*keys).columns)
    joined = previous.select(*keys, value_struct.alias("was")).join(
        current.select(*keys, value_struct.alias("now")), keys, "full"
    )
    return materialize(joined.where("NOT was <=> now"))


def _read_candidate_messages(
    warehouse: Warehouse,
    touched: Collection[str],
    month_filter: Callable[[str], bool] = lambda _: True,
) -> DataFrame:
    """Read consistent messages from months that pass `month_filter` and are not in `touched`.

    The result may also include messages from other months.
    """
    messages_table = warehouse.table(STAGING, "chat_messages")
    messages = read_months(
        messages_table, lambda month: month not in touched and month_filter(month)
    )
    return messages.where(is_consistent())


def _find_messages_with_changed_reviews(
    warehouse: Warehouse, seen: dict, touched: Collection[str]
) -> DataFrame:
    """Return messages with an inserted, updated or deleted review, regardless of review date."""
    reviews = read_changes_since(
        warehouse.table(STAGING, "message_reviews"), seen["message_reviews"]
    )
    message_ids = materialize(reviews.selectExpr("message_id AS id").distinct())
    return bloom_semi_join(
        _read_candidate_messages(warehouse, touched), message_ids, "id"
    )


def _find_messages_with_changed_user(
    warehouse: Warehouse, seen: dict, touched: Collection[str]
) -> DataFrame:
    """Return messages whose `user_sk` changed because their conversation or its user's key did."""
    conversations_table = warehouse.table(STAGING, "chat_conversations")
    user_snapshots = _read_previous_and_current(
        warehouse.table(MART, "dim_users"), seen["dim_users"]
    )
    key_snapshots = [
        snapshot.select("user_id", "user_sk") for snapshot in user_snapshots
    ]
    rekeyed_users = broadcast_if_small(
        materialize(find_changed_rows(*key_snapshots).select("user_id"))
    )
    conversation_changes = read_changes_since(
        conversations_table, seen["chat_conversations"]
    )
    candidate_ids = union_by_name(
        [
            conversation_changes,
            conversations_table.read().join(rekeyed_users, "user_id", "semi"),
        ]
    ).select("id")
    candidate_ids = broadcast_if_small(materialize(candidate_ids.distinct()))

    def resolve_user_keys(conversations: DataFrame, user_keys: DataFrame) -> DataFrame:
        candidates = conversations.join(candidate_ids, "id", "semi")
        return lookup(candidates, user_keys, "user_id", "inner").drop("user_id")

    owner_snapshots = map(
        resolve_user_keys,
        _read_previous_and_current(conversations_table, seen["chat_conversations"]),
        key_snapshots,
    )
    diff = _diff_by_key(*owner_snapshots, ["id"]).withColumnRenamed(
        "id", "conversation_id"
    )
    # A message that predates its conversation has no user in either snapshot.
    start_times = diff.select(
        F.least("was.created_at", "now.created_at").alias("created_at")
    )
    messages = _read_candidate_messages(
        warehouse, touched, make_start_month_filter(list_month_partitions(start_times))
    )
    candidate_messages, _ = split_by_bloom_filter(
        messages, "conversation_id", diff.select("conversation_id")
    )
    previous_sk, current_sk = (
        F.when(
            F.col(f"{state}.created_at") <= F.col("created_at"),
            F.col(f"{state}.user_sk"),
        )
        for state in ("was", "now")
    )
    return lookup(candidate_messages, diff, "conversation_id", "inner").where(
        ~previous_sk.eqNullSafe(current_sk)
    )


def _find_messages_with_changed_prices(
    warehouse: Warehouse, seen: dict, touched: Collection[str]
) -> DataFrame:
    """Return messages that gained or lost a matching price version, or whose prices changed."""
    model_snapshots = _read_previous_and_current(
        warehouse.table(MART, "dim_models"), seen["dim_models"]
    )
    keys = ["model_id", "model_sk"]
    diff = _diff_by_key(
        *(
            df.select(*keys, START_COLUMN, END_COLUMN, *PRICES)
            for df in model_snapshots
        ),
        keys,
    )
    affected_range = {
        START_COLUMN: F.least(f"was.{START_COLUMN}", f"now.{START_COLUMN}"),
        END_COLUMN: F.greatest(f"was.{END_COLUMN}", f"now.{END_COLUMN}"),
    }
    # If only a version's end date changed, messages before the earlier end date are unaffected.
    only_end_changed = F.col("was").dropFields(END_COLUMN) == F.col("now").dropFields(
        END_COLUMN
    )
    first_affected_date = F.when(
        only_end_changed, F.least(f"was.{END_COLUMN}", f"now.{END_COLUMN}")
    ).otherwise(affected_range[START_COLUMN])
    start_months = list_month_partitions(
        diff.select(first_affected_date.alias("created_at"))
    )
    messages = _read_candidate_messages(
        warehouse, touched, make_start_month_filter(start_months)
    )

    def get_effective_prices(version: Column) -> Column:
        is_effective = F.col("created_at").between(
            midnight(version[START_COLUMN]), midnight(version[END_COLUMN])
        )
        return F.when(is_effective, F.array(*(version[price] for price in PRICES)))

    candidates = join_versions(
        messages,
        diff.withColumns(affected_range),
        key="model_id",
        at="created_at",
        how="inner",
    )
    return candidates.where(
        ~get_effective_prices(F.col("was")).eqNullSafe(
            get_effective_prices(F.col("now"))
        )
    )


def find_stale_months(warehouse: Warehouse) -> list[str] | None:
    """Return fact months out of sync with staging or the dimensions, or None before the first load.

    Changes are detected against the table versions the facts were built from, so changes staged by
    a failed run are not missed. One affected message makes a whole month stale, so each check
    skips the months that earlier checks have already flagged.
    """
    metadata = warehouse.table(MART, "fact_messages").version().marks
    if "source_versions" not in metadata:
        return None
    loaded_versions = metadata["source_versions"] | metadata["dimension_versions"]
    messages_table = warehouse.table(STAGING, "chat_messages")
    snapshots = read_rewritten_since(messages_table, loaded_versions["chat_messages"])
    stale_months = set(
        find_changed_months(*(df.where(is_consistent()) for df in snapshots))
    )
    for find_affected_messages in (
        _find_messages_with_changed_prices,
        _find_messages_with_changed_reviews,
        _find_messages_with_changed_user,
    ):
        stale_months.update(
            list_month_partitions(
                find_affected_messages(warehouse, loaded_versions, stale_months)
            )
        )
    return sorted(stale_months)


def refresh_touched_months(warehouse: Warehouse) -> int:
    """Overwrite the fact partitions from `find_stale_months`, leaving all other files untouched."""
    return refresh_fact_messages(warehouse, find_stale_months(warehouse))


class IncrementalRun(NightlyRun):
    """Nightly run that keeps user surrogate keys stable so only stale months need rewriting.

    Produces the same fact rows as a full load, except for `user_sk` values. Skips the raw layer.
    """

    steps = {
        "stage_changes": stage_changes,
        **MART_STEPS,
        "load_dim_users": lambda _, warehouse: load_table(
            warehouse, "dim_users", refresh_stable_users
        ),
        "load_fact_messages": lambda _, warehouse: load_table(
            warehouse, "fact_messages", refresh_touched_months
        ),
    }


class TransformedUpstream:
    """Upstream wrapper that applies optional per-table transformations on read."""

    def __init__(
        self, upstream: Upstream, **transforms: Callable[[DataFrame], DataFrame]
    ):
        self._upstream = upstream
        self._amendments = transforms

    def read_checked(self, table: str) -> DataFrame:
        """Read `table` with exactly its declared columns and apply its transformation, if any."""
        df = self._upstream.read_checked(table)
        return self._amendments[table](df) if table in self._amendments else df


def with_price_updates(upstream: Upstream, price_updates: DataFrame) -> Upstream:
    """Wrap `upstream` to append catalogue updates since the last snapshot as a new snapshot."""

    def append_snapshot(snapshots: DataFrame) -> DataFrame:
        latest_date = snapshots.agg(F.max(SNAPSHOT_COLUMN).cast("string")).first()[
            0
        ] or str(EPOCH.date())
        return union_by_name(
            [
                snapshots,
                price_updates.withColumn(
                    SNAPSHOT_COLUMN, F.date_add(F.lit(latest_date), 1)
                ),
            ]
        )

    return TransformedUpstream(upstream, model_snapshots=append_snapshot)


def _last_load_number(fact_table: Table) -> Column:
    """Return the number of the load that last wrote each fact row's month partition."""
    load_by_month = F.from_json(
        F.lit(json.dumps(fact_table.mark("rewritten_in"))), "map<string, int>"
    )
    month = month_partition("message_created_at")
    return F.coalesce(load_by_month[month], F.lit(fact_table.mark("last_full_load")))


def incremental_nightly_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run one incremental nightly load from a directory of extracts, including price updates.

    Returns each fact row with its `user_id` and the number of the run that last wrote its month.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    IncrementalRun(
        with_price_updates(extracts, extracts.read("model_repricings")), warehouse
    ).run()
    fact_table = warehouse.table(MART, "fact_messages")
    users = warehouse.table(MART, "dim_users").read().select("user_sk", "user_id")
    return lookup(fact_table.read(), users, "user_sk").select(
        *users.columns,
        *FACT_COLUMNS[1:],
        _last_load_number(fact_table).alias("written_in_run"),
    )


def incremental_fact_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = CLOSING_MONTH,
) -> DataFrame:
    """Refresh the dimensions and the month-partitioned fact table, and return monthly totals.

    A missing fact table is first backfilled with the messages and reviews from before `since`.
    The `rewritten` column flags months that have been rewritten since the last full load.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact_table = warehouse.table(MART, "fact_messages")

    def filter_backfill_rows(df: DataFrame) -> DataFrame:
        return df.where(
            (F.col("created_at") < timestamp_literal(since)) | F.isnull("created_at")
        )

    if not fact_table.exists():
        backfill_source = TransformedUpstream(
            extracts,
            chat_messages=filter_backfill_rows,
            message_reviews=filter_backfill_rows,
        )
        IncrementalRun(backfill_source, warehouse).run()
    IncrementalRun(extracts, warehouse).run()
    return (
        fact_table.read()
        .groupBy(month_key("message_created_at").alias("month_key"))
        .agg(
            F.count("*").alias("facts"),
            F.count("last_rating").alias("rated_facts"),
            total_cost(message_cost()).alias("token_cost"),
            F.bool_or(
                _last_load_number(fact_table) > fact_table.mark("last_full_load")
            ).alias("rewritten"),
        )
    )
