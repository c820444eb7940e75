"""Batch change data capture (CDC) jobs: current state, full history and schema enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.payloads import has_value, parse_object, typed_value
from tallymart.operators.joins import union_by_name
from tallymart.operators.latest import latest_per_key
from tallymart.operators.ordered import OrderedWindow
from tallymart.operators.sizing import broadcast_if_small, narrowed
from tallymart.plans.layers import open_layers
from tallymart.session import run_concurrently, materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import DELETED_COLUMN
from tallymart.sources.schemas import MESSAGE_IMAGE, SUBSCRIPTION_IMAGE
from tallymart.sources.warehouse import MART, STAGING, Warehouse


def as_upserts(changes: DataFrame) -> DataFrame:
    """Return the latest change per id as upserts for a `KeyedTable` sequenced by `last_lsn`."""
    row_images = changes.withColumns(
        {"last_lsn": F.col("lsn"), DELETED_COLUMN: F.col("op") == "delete"}
    )
    return latest_per_key(
        row_images.drop("lsn", "op", "committed_at"), ["id"], ["last_lsn"]
    )


def merge_message_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored messages and return the current rows.

    The table is initialized from the batch extract. The change with the highest LSN wins for each
    id, so the merge is idempotent and independent of delivery order. The merged table is written
    to storage, so reading it is a plain scan.
    """
    layers = open_layers(spark, source_dir)
    table = Warehouse(spark, warehouse_dir).table(STAGING, "current_messages")
    if not table.exists():
        cdc_defaults = {
            "last_lsn": F.lit(None).cast("long"),
            DELETED_COLUMN: F.lit(False),
        }
        table.replace(
            layers.staged("chat_messages", *MESSAGE_IMAGE).withColumns(cdc_defaults)
        )
    # Include previously changed or deleted rows so late-arriving older changes cannot overwrite them.
    existing = table.read()
    was_changed = F.isnotnull("last_lsn")
    changes = union_by_name(
        [existing.where(was_changed), as_upserts(layers.raw("message_changes"))]
    )
    latest_changes = materialize(latest_per_key(changes, ["id"], ["last_lsn"]))
    unchanged = existing.where(~was_changed).join(
        broadcast_if_small(latest_changes[["id"]]), "id", "anti"
    )
    table.replace(union_by_name([unchanged, latest_changes]))
    return table.read().where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def subscription_versions(changes: DataFrame) -> DataFrame:
    """Return one row per subscription version, with its validity interval."""
    tracked_columns = [name for name in SUBSCRIPTION_IMAGE if name != "id"]
    # A delete has a null state, so the next insert or update always opens a new version.
    state = F.when(F.col("op") != "delete", F.struct(*tracked_columns)).alias("state")
    change_log = changes.distinct().select("id", "lsn", "committed_at", state)
    transitions = (
        OrderedWindow.of_any_size(change_log, by=["id"], order=["lsn"])
        .with_previous("before", "state")
        .where(~F.col("state").eqNullSafe(F.col("before.state")))
        .with_next("ending", "committed_at")
        .result()
    )
    return transitions.dropna(subset="state").select(
        "id",
        F.col("lsn").alias("start_lsn"),
        "state.*",
        F.col("committed_at").alias("valid_from"),
        F.col("ending.committed_at").alias("valid_to"),
        F.col("ending").isNull().alias("is_current"),
    )


def subscription_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of all subscriptions, built from their change log."""
    table = Warehouse(spark, warehouse_dir).table(MART, "subscription_history")
    table.replace(
        subscription_versions(Extracts(spark, source_dir).read("subscription_changes"))
    )
    return table.read()


def validate_payloads(events: DataFrame) -> DataFrame:
    """Parse each message `payload` into typed columns, or set a `reject_reason`.

    The raw payload is retained only for rejected rows.
    """
    fields = F.col("fields")
    parsed = events.withColumn("fields", parse_object("payload")).withColumns(
        {
            name: typed_value(fields, name, data_type)
            for name, data_type in MESSAGE_IMAGE.items()
        }
    )
    reason = F.when(fields.isNull(), "malformed").when(F.isnull("id"), "id")
    for name in MESSAGE_IMAGE:
        reason = reason.when(F.isnull(name) & has_value(fields, name), name)
    is_valid = F.isnull("reject_reason")
    return parsed.withColumn("reject_reason", reason).select(
        *events.drop("payload").columns,
        *[F.when(is_valid, F.col(name)).alias(name) for name in MESSAGE_IMAGE],
        "reject_reason",
        F.when(~is_valid, F.col("payload")).alias("payload"),
    )


def conform_messages(feed: DataFrame) -> DataFrame:
    """Validate and deduplicate the raw feed's message events, excluding deletes.

    Each row has either typed columns or a reject reason and its raw payload.
    """
    events = feed.where(
        (F.col("source_table") == "messages") & (F.col("op") != "delete")
    )
    # Deduplicate last, when only rejected rows still carry a payload.
    return validate_payloads(events.select("lsn", "payload")).distinct()


def conform_feed_messages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid message events, quarantine invalid ones with a reason, and return both."""
    warehouse = Warehouse(spark, warehouse_dir)
    validated = materialize(
        conform_messages(Extracts(spark, source_dir).read("change_feed"))
    )
    is_valid = F.col("reject_reason").isNull()
    outputs = {
        "feed_messages": validated.where(is_valid).drop("reject_reason", "payload"),
        "feed_quarantine": validated.where(~is_valid).select(
            "lsn", "reject_reason", "payload"
        ),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.table(STAGING, name).replace(outputs[name]),
        outputs,
    )
    return union_by_name(
        warehouse.table(STAGING, name).read() for name in outputs
    ).drop("payload")


def replay_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Replay each quarantined event's latest correction and return all valid and quarantined rows.

    Events that now pass validation move to `feed_messages`; the rest keep their original payload.
    Corrected events are appended before they are removed from quarantine, and both tables record
    the replay number, so a replay interrupted between the two writes resumes with the same number.
    """
    messages_table = warehouse.table(STAGING, "feed_messages")
    quarantine_table = warehouse.table(STAGING, "feed_quarantine")
    replay_no = (quarantine_table.mark("replays") or 0) + 1
    quarantined = quarantine_table.read()
    if (
        messages_table.mark("replays") == replay_no
        and "replay_no" in messages_table.read().columns
    ):
        quarantined = quarantined.join(
            messages_table.read().where(F.col("replay_no") == replay_no), "lsn", "anti"
        )

    candidates = narrowed(
        corrections.select("lsn", "correction_id", "payload"), quarantined[["lsn"]]
    )
    latest_corrections = latest_per_key(candidates, ["lsn"], ["correction_id"])
    originals = quarantined.select("lsn", F.col("payload").alias("original"))
    validated = materialize(
        validate_payloads(latest_corrections.join(originals, "lsn")).drop("payload")
    )

    is_valid = F.isnull("reject_reason")
    corrected = validated.where(is_valid).drop("reject_reason", "original")
    messages_table.append(
        corrected.withColumn("replay_no", F.lit(replay_no)),
        marks={"replays": replay_no},
    )
    rejected = (
        validated.where(~is_valid)
        .drop(*MESSAGE_IMAGE)
        .withColumnRenamed("original", "payload")
    )
    quarantine_table.replace(
        union_by_name([quarantined.join(validated, "lsn", "anti"), rejected]),
        marks={"replays": replay_no},
    )
    all_events = union_by_name([messages_table.read(), quarantine_table.read()])
    return all_events.select(
        "lsn", *MESSAGE_IMAGE, "reject_reason", "correction_id", "replay_no"
    )


def replay_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Move corrected message events out of quarantine and return all valid and quarantined rows.

    If the quarantine table does not exist, it is first built from the change feed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table(STAGING, "feed_quarantine").exists():
        conform_feed_messages(spark, source_dir, warehouse.root)
    return replay_corrections(
        warehouse, Extracts(spark, source_dir).read("feed_corrections")
    )
