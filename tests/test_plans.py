"""Test that query plans prune scans and avoid Python UDFs, cross joins and unchecked broadcasts."""

from __future__ import annotations

import re

import pytest

from tallymart.operators.sizing import (
    BROADCAST_ROWS,
    SMALL_INPUT_BYTES,
    broadcast_if_small,
)
from tallymart.plans.changes import merge_message_changes
from tallymart.plans.layers import open_layers
from tallymart.plans.loads import build_facts_from_staging
from tallymart.quality.scorecard import quality_scorecard
from tallymart.quality.source_checks import check_context_window
from tallymart.reports import conversations, cost, engagement, subscriptions
from tallymart.reports.errors import error_incidents
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.events import feed_dashboard
from tallymart.streaming.tiles import tile_recent_errors
from tests.support import make_isolated_session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_broadcast_columns(plan):
    inputs = re.findall(r"\) BroadcastExchange\n(.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    "job",
    [
        check_context_window,
        conversations.conversation_summary,
        cost.price_change_impact,
        engagement.rolling_active_users,
        subscriptions.daily_active_subscribers,
        subscriptions.subscription_churn,
        subscriptions.usage_by_plan_in_force,
    ],
)
def test_range_queries_avoid_cross_joins_udfs_and_free_text_columns(
    large, sample_dir, plan_of, job
):
    plan = plan_of(job(large, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|prompt_text|title", plan)
    # Only the dimension key offsets (one row per task) may be broadcast without a size check.
    assert all(
        columns <= {"_range", "_shift"} for columns in get_broadcast_columns(plan)
    )


def test_tile_query_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(tile_recent_errors(spark, sample_dir))
    assert "EqualTo(is_error,true)" in plan and "GreaterThanOrEqual(created_at," in plan
    assert "ReadSchema: struct<is_error:boolean,created_at:timestamp_ntz>" in plan


def test_fact_query_reads_only_tables_needed_for_selected_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        open_layers(spark, sample_dir).facts("model_id", "prompt_token_prices")
    )
    assert not re.search("message_reviews|chat_conversations|attachment_log", plan)


def test_fact_load_broadcasts_only_size_checked_prices(
    large, loaded_warehouse, plan_of
):
    large.conf.unset(BROADCAST_ROWS)
    plan = plan_of(build_facts_from_staging(Warehouse(large, loaded_warehouse.root)))
    [broadcast_columns] = get_broadcast_columns(plan)
    assert "model_sk" in broadcast_columns and "SinglePartition" not in plan


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_respects_row_count_threshold(spark, plan_of, rows, is_broadcast):
    limits = {SMALL_INPUT_BYTES: "0", BROADCAST_ROWS: "10"}
    session = make_isolated_session(
        spark, limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = session.range(100).join(broadcast_if_small(session.range(rows)), "id")
    assert ("BroadcastExchange" in plan_of(joined_df)) == is_broadcast


def test_merged_messages_are_read_without_shuffle_or_aggregation(
    spark, awkward_dir, plan_of
):
    assert not re.search(
        "Exchange|Aggregate", plan_of(merge_message_changes(spark, awkward_dir))
    )


@pytest.mark.parametrize("job", [error_incidents, quality_scorecard])
def test_downstream_plan_does_not_rescan_messages(spark, empty_dir, plan_of, job):
    assert "chat_messages.parquet" not in plan_of(job(spark, empty_dir))


def test_feed_dashboard_prunes_date_partitions_and_avoids_json_parsing(
    spark, awkward_dir, plan_of
):
    plan = plan_of(feed_dashboard(spark, awkward_dir))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >=", plan)
    assert "GreaterThanOrEqual(created_at," in plan and "json" not in plan
