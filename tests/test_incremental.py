"""Tests that incremental runs produce the same facts as a full load with minimal writes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymart.plans import months as by_month
from tallymart.plans.incremental import (
    IncrementalRun,
    incremental_fact_refresh,
    refresh_touched_months,
    stage_changes,
)
from tallymart.plans.loads import publish_mart
from tallymart.plans.months import find_changed_months, in_partitions
from tallymart.plans.staging import CALENDAR_TABLE, stage_tables, build_staging_table
from tallymart.sources.extracts import Extracts
from tallymart.sources.tables import partition_of
from tallymart.sources.warehouse import MART, STAGING, Warehouse
from tests.support import (
    JOINED_TABLES,
    assert_rows_equal,
    at,
    query_definition,
    deliver,
    make_df,
    make_messages,
    sorted_rows,
    measure_rows_read,
    measure_shuffle_bytes,
)


def message(message_id, created_at, **overrides):
    defaults = {"prompt_tokens": 1000, "completion_tokens": 1, "model_id": "other"}
    return (
        defaults
        | {"id": message_id, "created_at": created_at and at(created_at)}
        | overrides
    )


def snapshot(snapshot_date, updated_at, price):
    prices = {
        "prompt_price_per_1k": Decimal(price),
        "completion_price_per_1k": Decimal(0),
    }
    return prices | {
        "id": "m",
        "snapshot_date": date.fromisoformat(snapshot_date),
        "updated_at": at(updated_at),
    }


def test_partition_filter_handles_thousands_of_months(spark):
    rows = [(None,), (at("3000-01-31"),), (at("3000-02-01"),)]
    partition_filter = in_partitions(
        "time", ["undated", *(f"{year}01" for year in range(2000, 4000))]
    )
    assert (
        sorted_rows(make_df(spark, "time timestamp_ntz", rows).where(partition_filter))
        == rows[:2]
    )


@pytest.mark.parametrize("hashes_clash", [False, True])
def test_find_changed_months_detects_row_changes_and_ignores_duplicates(
    spark, monkeypatch, hashes_clash
):
    if hashes_clash:
        monkeypatch.setattr(by_month, "_row_hash", lambda _: F.lit(0))
    unchanged_row = ("a", at("2026-01-05"))
    changed_row_time = at("2026-02-05")
    before_df, after_df = (
        make_df(spark, "id string, created_at timestamp_ntz", rows)
        for rows in (
            [unchanged_row, ("b", changed_row_time), ("c", None)],
            [unchanged_row, unchanged_row, ("B", changed_row_time)],
        )
    )
    assert find_changed_months(before_df, after_df) == ["202602", "undated"]


def test_initial_load_shuffles_messages_less_than_three_times(large, tmp_path):
    messages = make_messages(20_000, "2026-05")
    extracts_dir = deliver(
        tmp_path / "extracts", chat_messages=messages, **JOINED_TABLES
    )
    warehouse = Warehouse(large, str(tmp_path / "w"))
    pipeline = IncrementalRun(Extracts(large, extracts_dir), warehouse)
    shuffle_bytes = measure_shuffle_bytes(large, pipeline.run, tmp_path / "night")
    repartitioned_df = (
        warehouse.table(STAGING, "chat_messages").read().repartition("id")
    )
    assert shuffle_bytes < 3 * measure_shuffle_bytes(
        large, repartitioned_df.toArrow, tmp_path / "once"
    )
    assert_rows_equal(
        warehouse.table(MART, "fact_messages").read(),
        query_definition(extracts_dir, "fact_messages"),
    )


def test_incremental_staging_scans_source_at_most_twice(large, tmp_path):
    extracts_path = tmp_path / "extracts"
    warehouse = Warehouse(large, str(tmp_path / "w"))
    history = make_messages(10, "2026-01") + make_messages(5_000, "2026-02")
    extracts = Extracts(large, deliver(extracts_path, chat_messages=history))
    stage_changes(extracts, warehouse)
    deliver(extracts_path, chat_messages=make_messages(10, "2026-03"))
    baseline_rows_read = measure_rows_read(
        large, lambda: extracts.read_checked("chat_messages"), tmp_path / "open"
    )
    staging_rows_read = measure_rows_read(
        large, lambda: stage_changes(extracts, warehouse), tmp_path / "night"
    )
    assert staging_rows_read - baseline_rows_read < 2.5 * len(history)


def test_incrementally_staged_messages_and_calendar_match_full_staging(
    any_size, tmp_path
):
    warehouse = Warehouse(any_size, str(tmp_path / "w"))
    undated = message("a", None)
    dated = message("b", "2026-03-05")
    edge_cases = [
        dated,
        message("b", "2024-12-31 23:59:59"),
        message(None, "2027-01-01"),
        {"id": "c"},
    ]
    for batch in ([], [undated, undated], [dated], edge_cases):
        extracts = Extracts(
            any_size, deliver(tmp_path / "extracts", chat_messages=batch)
        )
        stage_changes(extracts, warehouse)
        for name in ("chat_messages", CALENDAR_TABLE):
            staged_df = warehouse.table(STAGING, name).read()
            assert sorted_rows(staged_df) == sorted_rows(
                build_staging_table(name, extracts.read)
            )


def test_refresh_rewrites_only_affected_months(spark, warehouse, tmp_path):
    created_at_by_id = {
        "a": "2026-01-05",
        "b": "2026-02-05",
        "c": "2026-06-01",
        "d": None,
    }
    review = {
        "id": "r",
        "message_id": "b",
        "rating": "5",
        "created_at": at(created_at_by_id["c"]),
    }
    extracts_dir = deliver(
        tmp_path / "extracts",
        chat_messages=[message(*pair) for pair in created_at_by_id.items()],
        message_reviews=[review],
    )
    for _ in range(2):
        months_df = incremental_fact_refresh(spark, extracts_dir, warehouse.root)
        assert sorted_rows(
            months_df.select("month_key", "rated_facts", "rewritten")
        ) == [
            (None, 0, False),
            ("202601", 0, False),
            ("202602", 1, True),
            ("202606", 0, True),
        ]
    fact_table = warehouse.table(MART, "fact_messages")
    unchanged_dirs = (
        fact_table.version(1).folders.keys() & fact_table.version().folders.keys()
    )
    assert (
        unchanged_dirs == set(fact_table.partition_folders(["202601", "undated"]))
        and len(unchanged_dirs) == 2
    )
    assert_rows_equal(
        fact_table.read(), query_definition(extracts_dir, "fact_messages")
    )


def test_refresh_does_not_scan_unaffected_months(spark, warehouse, tmp_path):
    extracts_path = tmp_path / "extracts"
    history = make_messages(5_000, "2026-02")
    reviews = [{"id": row["id"], "created_at": row["created_at"]} for row in history]
    extracts_dir = deliver(
        extracts_path,
        chat_messages=history,
        message_reviews=reviews,
        model_snapshots=[snapshot("2026-05-01", "2026-01-01", 1)],
    )
    pipeline = IncrementalRun(Extracts(spark, extracts_dir), warehouse)
    pipeline.run()
    deliver(
        extracts_path,
        chat_messages=[message("new", "2026-05-02", conversation_id="c", model_id="m")],
        chat_conversations=[
            {"id": "c", "user_id": "u", "created_at": at("2026-04-01")}
        ],
        user_subscriptions=[{"id": "s", "user_id": "u"}],
        model_snapshots=[snapshot("2026-05-02", "2026-04-01", 5)],
    )
    pipeline.run(["stage_changes", "load_dim_models", "load_dim_users"])
    rows_read = measure_rows_read(
        spark, lambda: refresh_touched_months(warehouse), tmp_path / "refresh"
    )
    assert rows_read < len(history)
    assert_rows_equal(
        warehouse.table(MART, "fact_messages").read(),
        query_definition(extracts_dir, "fact_messages"),
    )


def test_refresh_handles_edge_cases_regardless_of_staging_layout(
    spark, warehouse, tmp_path
):
    extracts_path = tmp_path / "extracts"
    duplicate = message("a", "2026-01-31 12:00", model_id="m")
    extracts_dir = deliver(
        extracts_path,
        chat_messages=[
            duplicate,
            duplicate,
            message("b", None),
            message("c", "2025-12-05"),
            {"id": "d"},
        ],
        model_snapshots=[snapshot("2026-05-01", "2025-01-01", 1)],
    )
    extracts = Extracts(spark, extracts_dir)
    IncrementalRun(extracts, warehouse).run()
    fact_table = warehouse.table(MART, "fact_messages")

    # The old price now ends at 00:00 on 31 January, the month before the new one takes effect.
    deliver(extracts_path, model_snapshots=[snapshot("2026-05-02", "2026-02-01", 5)])
    IncrementalRun(extracts, warehouse).run()
    assert fact_table.mark("rewritten_in") == {"202601": 2}

    deliver(
        extracts_path, message_reviews=[{"id": "r", "message_id": "b"}, {"id": "s"}]
    )
    stage_tables(extracts.read, warehouse, ["chat_messages", "message_reviews"])
    refresh_touched_months(warehouse)
    assert fact_table.mark("rewritten_in") == {"202601": 2, "undated": 3}
    assert_rows_equal(
        fact_table.read(), query_definition(extracts_dir, "fact_messages")
    )


def test_incremental_run_handles_new_subscriber_backdated_price_and_late_review(
    large, tmp_path
):
    extracts_path = tmp_path / "extracts"
    warehouse = Warehouse(large, str(tmp_path / "w"), "nightly_mart")
    tables = warehouse.table(STAGING, "chat_messages"), warehouse.table(
        MART, "fact_messages"
    )
    pipeline = IncrementalRun(Extracts(large, str(extracts_path)), warehouse)

    def load_and_verify(**rows_by_table):
        """Load the rows, verify the facts, and return the rewritten staging and fact partitions."""
        previous_dirs = [table.version().folders for table in tables]
        extracts_dir = deliver(extracts_path, **rows_by_table)
        pipeline.run()
        published_df = large.newSession().table("nightly_mart.fact_messages")
        expected = query_definition(
            extracts_dir, "fact_messages", "SELECT * EXCLUDE user_sk"
        )
        assert_rows_equal(published_df.drop("user_sk", "month_key"), expected)
        new_dirs = (
            table.version().folders.keys() - old
            for table, old in zip(tables, previous_dirs)
        )
        return [sorted(map(partition_of, dirs)) for dirs in new_dirs]

    initial_messages = [
        message("quiet", "2025-12-05", conversation_id="zoe"),
        message("unowned", "2026-01-05", conversation_id="abe"),
        message("priced", "2026-02-05", model_id="m"),
        message("repriced", "2026-03-05", model_id="m"),
        message("reviewed", "2026-04-05"),
        message("undated", None),
    ]
    load_and_verify(
        chat_messages=initial_messages,
        chat_conversations=[
            {"id": user, "user_id": user, "created_at": at("2025-01-01")}
            for user in ("abe", "zoe")
        ],
        user_subscriptions=[{"id": "1", "user_id": "zoe"}],
        model_snapshots=[snapshot("2026-05-01", "2026-01-01", 1)],
    )
    assert load_and_verify(
        chat_messages=[message("new", "2026-05-02"), initial_messages[0]],
        user_subscriptions=[{"id": "2", "user_id": "abe"}],
        model_snapshots=[snapshot("2026-05-02", "2026-03-01", 5)],
    ) == [["202605"], ["202601", "202603", "202605"]]
    user_keys_df = (
        tables[1].read().dropna(subset="user_sk").select("conversation_id", "user_sk")
    )
    assert sorted_rows(user_keys_df) == [("abe", 2), ("zoe", 1)]

    # If a run stops after staging a review, the next run must still process that review.
    review = {
        "id": "r",
        "message_id": "reviewed",
        "rating": "4",
        "created_at": at("2026-04-06"),
    }
    deliver(extracts_path, message_reviews=[review])
    pipeline.run(["stage_changes"])
    assert load_and_verify() == [[], ["202604"]]


def test_month_filter_prunes_partitions_of_published_facts(spark, loaded_warehouse):
    publish_mart(loaded_warehouse, "shown")
    publish_mart(loaded_warehouse, "shown")
    fact_table = loaded_warehouse.table(MART, "fact_messages")
    reader_session = spark.newSession()
    assert len(reader_session.catalog.listTables("shown")) == 8
    for condition, partition in {"= '202605'": "202605", "IS NULL": "undated"}.items():
        month_df = reader_session.table("shown.fact_messages").where(
            f"month_key {condition}"
        )
        stored_df = fact_table.read(fact_table.partition_folders([partition]))
        assert sorted_rows(month_df.drop("month_key")) == sorted_rows(stored_df)
        assert {path.split("/")[-2] for path in month_df.inputFiles()} == {
            f"partition={partition}"
        }
    with pytest.raises(ValueError, match="database's name"):
        publish_mart(loaded_warehouse, "a; b")
