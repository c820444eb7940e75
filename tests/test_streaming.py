"""Streaming job results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    utc_now,
)
from tallymart.operators.sizing import SMALL_INPUT_BYTES
from tallymart.periods import PERIOD_CLOSE
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming import (
    alerts,
    landing,
    quotas,
    reviews,
    sessions,
    spend,
    tiles,
    traffic,
)
from tallymart.streaming.events import LandedEvents, TypedEvents
from tallymart.streaming.evolving import EvolvingEvents
from tallymart.streaming.notices import TEAMS
from tallymart.streaming.touched import AffectedHours
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CrashingWarehouse,
    assert_rows_equal,
    at,
    query_definition,
    deliver,
    largest_task_share,
    sorted_rows,
    submit_checks,
    make_isolated_session,
    measure_shuffle_bytes,
)

NOON = at("2026-06-01 12:00")

# Jobs keyed by the name of their SQL definition.
APPEND_JOBS = {
    "landed_events": landing.FeedLanding,
    "unique_changes": landing.DeduplicatedChanges,
}
UPDATE_JOBS = {
    "review_matches": reviews.ReviewMatches,
    "current_subscriptions": landing.CurrentSubscriptions,
    "dashboard_tiles": partial(tiles.LiveDashboard, as_of=PERIOD_CLOSE),
    "error_alerts": alerts.ErrorAlerts,
    "sliding_error_alerts": alerts.SlidingErrorAlerts,
    "message_throughput": traffic.Throughput,
    "usage_spikes": traffic.UsageSpikes,
    "signup_trend": traffic.SignupTrend,
    "active_conversations": traffic.ActiveConversations,
    "user_sessions": sessions.UserSessions,
    "hourly_spend": spend.TokenSpend,
    "quota_alerts": quotas.QuotaAlerts,
}
STATIC_TABLES = (
    "chat_conversations",
    "user_subscriptions",
    "subscription_plans",
    "model_snapshots",
)


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=4)
    root = tmp_path_factory.mktemp("restarts")
    static_tables = {name: tables.pop(name) for name in STATIC_TABLES}

    def check_job(name):
        session = make_isolated_session(spark, {})
        inbox = root / name / "inbox"
        feed = Extracts(session, deliver(inbox, **static_tables))
        warehouse = Warehouse(session, str(root / name / "warehouse"))
        make_job = partial((APPEND_JOBS | UPDATE_JOBS)[name], feed)
        for batch_index in range(3):
            deliver(
                inbox, **{table: rows[batch_index::3] for table, rows in tables.items()}
            )
            if batch_index == 1 and name in UPDATE_JOBS:
                with pytest.raises(
                    StreamingQueryException, match="lost after the write"
                ):
                    make_job(
                        CrashingWarehouse(warehouse, make_job(warehouse).name)
                    ).catch_up()
            assert_rows_equal(
                make_job(warehouse).catch_up(), query_definition(feed.folder, name)
            )
        assert not make_job(warehouse).result().isEmpty()

    yield from submit_checks(request, check_job)


@pytest.mark.parametrize("name", APPEND_JOBS | UPDATE_JOBS)
def test_output_matches_sql_definition_across_batches_restarts_and_crashes(
    restarted, name
):
    restarted[name].result()


@dataclass
class StreamHarness:
    """Writes input rows, runs a streaming job until it catches up, and returns its output."""

    warehouse: Warehouse
    inbox: Path

    def job(self, kind, **options):
        return kind(
            Extracts(self.warehouse.spark, deliver(self.inbox)),
            self.warehouse,
            **options,
        )

    def after(self, job, **tables):
        deliver(self.inbox, **tables)
        return sorted_rows(job.catch_up())


@pytest.fixture
def live(warehouse, tmp_path):
    return StreamHarness(warehouse, tmp_path / "in box")


def make_inserts(lsns, event_time=NOON, **overrides):
    defaults = {"op": "insert", "committed_at": event_time, "created_at": event_time}
    return [defaults | {"lsn": lsn, "id": f"m{lsn}"} | overrides for lsn in lsns]


def test_error_alert_fires_only_above_threshold(live):
    job = live.job(alerts.ErrorAlerts)
    errors = make_inserts(range(100), is_error=True)
    next_window = make_inserts([200], NOON + 10 * MINUTE, is_error=True)
    assert (
        live.after(job, message_changes=errors * 2 + next_window + make_inserts([201]))
        == []
    )
    late_error = make_inserts([100], NOON + 10 * MINUTE - MICROSECOND, is_error=True)
    assert live.after(job, message_changes=late_error + errors) == [
        (NOON, NOON + 10 * MINUTE, 101)
    ]


def test_alert_window_and_threshold_are_configurable(live):
    job = live.job(alerts.SlidingErrorAlerts, window=2 * MINUTE, threshold=1)
    errors = make_inserts([1], NOON - MINUTE, is_error=True) + make_inserts(
        [2], is_error=True
    )
    assert live.after(job, message_changes=errors) == [
        (NOON - MINUTE, NOON + MINUTE, 2, 0)
    ]
    with pytest.raises(ValueError, match="not a multiple"):
        live.job(alerts.SlidingErrorAlerts, slide=3 * MINUTE)


def test_late_data_retracts_usage_spike(live):
    job = live.job(traffic.UsageSpikes)
    assert live.after(job, message_changes=make_inserts(range(20))) == [(NOON, 20, 0)]
    late_inserts = make_inserts(range(20, 100), NOON - HOUR)
    assert live.after(job, message_changes=late_inserts) == [(NOON - HOUR, 80, 0)]


def test_late_message_merges_two_sessions(live):
    def message(minutes):
        sent_at = NOON + minutes * MINUTE
        return {
            "id": str(minutes),
            "conversation_id": "c",
            "created_at": sent_at,
            "prompt_tokens": 2,
        }

    job = live.job(sessions.UserSessions)
    conversation = {"id": "c", "user_id": "u", "created_at": NOON}
    initial = live.after(
        job, chat_conversations=[conversation], chat_messages=[message(0), message(60)]
    )
    assert len(initial) == 2
    merged = live.after(job, chat_messages=[message(30), message(0)])
    assert merged == [("u", NOON, NOON + HOUR, 3, 6)]


def test_late_message_with_same_timestamp_updates_quota_alert(live):
    def ingest_message(message_id, tokens):
        row = {
            "id": message_id,
            "conversation_id": "c",
            "created_at": NOON,
            "prompt_tokens": tokens,
        }
        return [(alert[2], alert[4]) for alert in live.after(job, chat_messages=[row])]

    job = live.job(quotas.QuotaAlerts)
    deliver(
        live.inbox,
        chat_conversations=[{"id": "c", "user_id": "u", "created_at": NOON}],
        user_subscriptions=[{"id": "s", "user_id": "u", "plan_id": "p"}],
        subscription_plans=[{"id": "p", "monthly_token_limit": 10}],
    )
    assert ingest_message("b", 10) == ingest_message("b", 10) == []
    assert ingest_message("c", 5) == [("c", 15)]
    assert ingest_message("a", 1) == [("b", 11)]


def test_windows_adjacent_to_affected_hour_keep_their_counts(live):
    job = live.job(traffic.ActiveConversations)
    offsets = range(-35, 95, 5)
    inserts = [
        make_inserts([n], NOON + n * MINUTE, conversation_id=str(n))[0] for n in offsets
    ]
    live.after(job, message_changes=inserts)
    live.after(job, message_changes=make_inserts([1000], conversation_id="new"))
    assert_rows_equal(
        job.result(), query_definition(job.feed.folder, "active_conversations")
    )


def test_spend_reflects_message_timestamp_update_and_delete(live):
    job = live.job(spend.TokenSpend)
    assert live.after(job, message_changes=make_inserts([1])) == [(NOON, None, 1, 1, 0)]
    updates = make_inserts([3], NOON - DAY, id="m1", op="update")
    assert live.after(job, message_changes=updates) == [(NOON - DAY, None, 1, 1, 0)]
    deletes = make_inserts([4], id="m1", op="delete", created_at=None)
    assert live.after(job, message_changes=deletes + make_inserts([2], id="m1")) == []


@pytest.mark.parametrize(
    ("kind", "rows"),
    [
        (traffic.UsageSpikes, 2),
        (traffic.ActiveConversations, 12),
        (spend.TokenSpend, 2),
    ],
)
def test_stream_handles_sentinel_timestamps(live, kind, rows):
    earliest = make_inserts(range(20), datetime.min, conversation_id="c")
    latest = make_inserts(range(20, 40), datetime.max, conversation_id="c")
    deliver(live.inbox, message_changes=earliest + latest)
    assert live.job(kind).catch_up().where("messages = 20").count() == rows


def test_routes_each_insert_to_main_or_side_table(live):
    lags = [10 * MINUTE, -MINUTE, 10 * MINUTE + MICROSECOND, -MINUTE - MICROSECOND]
    changes = [
        make_inserts([n], committed_at=NOON + lag)[0] for n, lag in enumerate(lags)
    ]
    job = live.job(landing.InsertRouter)
    live.after(job, message_changes=changes)
    live.after(job, message_changes=changes + make_inserts([4], created_at=None))
    assert sorted_rows(job.main_table().select("lsn")) == [(0,), (1,)]
    side_rows = sorted_rows(job.side_table().select("lsn", "problem"))
    assert side_rows == [(2, "late"), (3, "future"), (4, "no_time")]


def test_redelivered_rows_are_partially_deduplicated_before_shuffle(live):
    job = live.job(landing.DeduplicatedChanges)
    deliver(
        live.inbox, message_changes=make_inserts([0]) * 30_000 + make_inserts(range(50))
    )
    query = job.start()
    query.awaitTermination()
    [state_operator] = query.lastProgress["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert job.result().count() == 50


def test_unseen_events_are_counted_regardless_of_lateness(live):
    job = live.job(traffic.Throughput)
    later_time = NOON + 900 * DAY
    live.after(job, message_changes=make_inserts([0]) + make_inserts([9], later_time))
    counts = [
        row[:2] for row in live.after(job, message_changes=make_inserts(range(5)))
    ]
    assert counts == [(NOON, 5), (later_time, 1)]


def test_future_timestamp_does_not_mark_other_rows_as_late(live):
    job = live.job(sessions.UserSessions)
    now = utc_now()
    deliver(
        live.inbox, chat_conversations=[{"id": "c", "user_id": "u", "created_at": now}]
    )
    messages = [
        {"id": message_id, "conversation_id": "c", "created_at": sent_at}
        for message_id, sent_at in {
            "future": now + 9000 * DAY,
            "first": now,
            "second": now,
        }.items()
    ]
    for message_count in (1, 2, 3):
        session_rows = live.after(job, chat_messages=messages[:message_count])
    assert [session[3] for session in session_rows] == [2, 1]


def test_reviews_are_joined_to_late_arriving_message(live):
    job = live.job(reviews.ReviewMatches)
    review_rows = [
        {"id": review_id, "message_id": "m", "created_at": NOON + delay}
        for review_id, delay in {
            "in time": DAY,
            "late": DAY + MICROSECOND,
            "early": -MINUTE,
        }.items()
    ]
    assert live.after(job, message_reviews=review_rows) == []
    matched = live.after(job, chat_messages=[{"id": "m", "created_at": NOON}] * 2)
    assert matched == [("in time", "m", None, None, None, 86_400.0)]


def test_downstream_jobs_consume_landed_feed_across_schema_changes(live):
    def make_event(lsn, extra_fields=""):
        payload = f'{{"id":"m{lsn}","created_at":"{NOON.isoformat()}Z"{extra_fields}}}'
        return make_inserts([lsn], source_table="messages", payload=payload)

    landing_job = live.job(TypedEvents)
    fields_job = live.job(landing.FeedFields)
    throughput_job = traffic.Throughput(LandedEvents(landing_job), live.warehouse)
    landing_job.catch_up()
    downstream_query = throughput_job.start(every="100 milliseconds")
    try:
        for records in (
            make_event(1),
            make_event(1) + make_event(2, ',"is_error":true'),
        ):
            live.after(landing_job, change_feed=records)
            observed_fields = sorted_rows(fields_job.catch_up())
            downstream_query.processAllAvailable()
    finally:
        downstream_query.stop()
    assert sorted_rows(throughput_job.result()) == [(NOON, 2, 1, 50.0, 0)]
    assert [row[1:4] for row in observed_fields] == [
        ("created_at", "string", 2),
        ("id", "string", 2),
        ("is_error", "boolean", 1),
    ]
    raw_job = live.job(landing.FeedLanding)
    raw_job.catch_up()
    assert (
        raw_job.event_table("messages").count(),
        raw_job.event_table("users").count(),
    ) == (3, 0)


def test_schema_evolution_handles_arbitrary_field_names_and_types(live):
    def ingest(lsn, payload):
        duplicates = make_inserts([lsn, lsn], source_table="users", payload=payload)
        return live.after(job, change_feed=duplicates)

    job = live.job(EvolvingEvents)
    ingest(1, '{"n": 7, "mixed": 1, "unset": null}')
    ingest(2, '{"n":')
    field_rows = ingest(
        3, '{"n": 8, "N": true, "mixed": 1.50, "lsn": "x", "a.`b": [1, {"c": "\'"}]}'
    )
    events_df = job.event_table("users").drop("op", "committed_at")
    assert events_df.dtypes[1:4] == [
        ("mixed", "string"),
        ("n", "bigint"),
        ("unset", "string"),
    ]
    assert sorted_rows(events_df) == [
        (1, "1", 7, None, None, None, None),
        (3, "1.50", 8, None, True, '[1, {"c": "\'"}]', "x"),
    ]
    assert [row[2] for row in field_rows if row[1] == 3] == [
        "N",
        "a.`b",
        "lsn",
        "mixed",
        "n",
    ]
    assert sorted_rows(job.side_table().select("lsn", "payload")) == [(2, '{"n":')]


def test_spend_is_independent_of_price_and_message_arrival_order(live):
    def make_snapshot(day, price):
        prices = {
            "prompt_price_per_1k": Decimal(price),
            "completion_price_per_1k": Decimal(0),
        }
        return [prices | {"id": "m", "snapshot_date": day.date(), "updated_at": day}]

    job = live.job(spend.TokenSpend)
    inserts = make_inserts([1], model_id="m", prompt_tokens=2000)
    initial = live.after(
        job, message_changes=inserts, model_snapshots=make_snapshot(NOON - DAY, 1)
    )
    assert initial == [(NOON, "m", 1, 0, 2)]
    assert live.after(job, model_snapshots=make_snapshot(NOON, 5)) == [
        (NOON, "m", 1, 0, 10)
    ]
    assert_rows_equal(job.result(), query_definition(job.feed.folder, "hourly_spend"))


def test_notification_is_retried_until_delivered_and_not_resent(live):
    attempts = []

    def flaky_notify(notices_df):
        attempts.append(sorted_rows(notices_df))
        if len(attempts) == 1:
            raise ConnectionError

    for lsns in (range(101), (), range(150), ()):
        job = live.job(alerts.ErrorAlerts, notify=flaky_notify)
        live.after(
            job,
            **({"message_changes": make_inserts(lsns, is_error=True)} if lsns else {}),
        )
    failed, delivered = attempts
    assert failed == delivered and job.outbox().pending().isEmpty()
    assert sorted(notice[4:] for notice in delivered) == [
        (team, 100, 101) for team in TEAMS
    ]


def test_user_trend_advances_with_clock_while_stream_is_idle(live, monkeypatch):
    monkeypatch.setattr("tallymart.streaming.job.REFRESH_SECONDS", 0.1)
    clock_times = [NOON]
    job = live.job(tiles.LiveUserTrend, clock=lambda: clock_times[-1])
    live.after(
        job, app_users=[{"id": str(n), "created_at": NOON - n * DAY} for n in (0, 1, 2)]
    )
    assert sorted_rows(job.result()) == [(NOON, NOON - DAY, 1), (NOON, NOON, 1)]
    query = job.start(every="1 hour")
    deadline = utc_now() + 2 * MINUTE
    clock_times.append(NOON + HOUR)
    while job.result().count() == 2 and utc_now() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    clock_times.append(NOON)
    job.refresh()
    assert sorted_rows(job.result()) == [(NOON + HOUR, NOON, 1)]


def test_review_join_distributes_skewed_key_across_tasks(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    large.conf.set("spark.sql.shuffle.partitions", "16")
    df = large.range(30_000).withColumn("created_at", timestamp_literal(NOON))
    messages_df = df.selectExpr("string(id) AS message_id", "created_at")
    reviews_df = df.selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS message_id", "created_at"
    )
    assert (
        largest_task_share(reviews.with_reviewed_message(reviews_df, messages_df))
        < 0.12
    )


@pytest.mark.parametrize("kind", [sessions.UserSessions, quotas.QuotaAlerts])
def test_small_batch_shuffle_size_does_not_scale_with_history(spark, tmp_path, kind):
    no_size_thresholds = {
        SMALL_INPUT_BYTES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = make_isolated_session(spark, no_size_thresholds)

    def make_messages(count, sent_at):
        defaults = {"created_at": sent_at, "prompt_tokens": 6}
        return [
            defaults | {"id": f"{sent_at} {n}", "conversation_id": str(n)}
            for n in range(count)
        ]

    def measure_batch_shuffle(user_count):
        user_rows = [
            {"id": str(n), "user_id": str(n), "plan_id": "p"} for n in range(user_count)
        ]
        inbox = tmp_path / str(user_count)
        job = kind(Extracts(session, str(inbox)), Warehouse(session))
        deliver(
            inbox,
            chat_conversations=[row | {"created_at": NOON} for row in user_rows],
            user_subscriptions=user_rows,
            subscription_plans=[{"id": "p", "monthly_token_limit": 10}],
            chat_messages=make_messages(user_count, NOON),
        )
        job.catch_up()
        deliver(inbox, chat_messages=make_messages(100, NOON + MINUTE))
        return measure_shuffle_bytes(
            spark, job.catch_up, tmp_path / f"events-{user_count}"
        )

    assert 0 < measure_batch_shuffle(20_000) < 1.3 * measure_batch_shuffle(2_000)


def test_dashboard_as_of_defaults_to_current_time(spark, live, monkeypatch):
    def get_user_count(tiles_df):
        return tiles_df.where("tile = 'total_users'").first().total

    now = utc_now()
    job = live.job(tiles.LiveDashboard)
    users = [{"id": str(n), "created_at": now + n * 40 * MINUTE} for n in (-2, -1, 1)]
    live.after(job, app_users=users)
    assert (
        get_user_count(job.result())
        == get_user_count(tiles.dashboard(spark, job.feed.folder))
        == 2
    )
    monkeypatch.setattr(tiles, "utc_now", lambda: now + HOUR)
    assert get_user_count(job.current()) == 1


def test_running_job_processes_input_in_size_limited_batches(spark, live):
    feed = Extracts(
        spark, deliver(live.inbox, message_changes=make_inserts([1])), batch_bytes=1
    )
    deliver(live.inbox, message_changes=make_inserts([1, 2]))
    job = landing.DeduplicatedChanges(feed, live.warehouse)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch_sizes = [
        batch["numInputRows"] for batch in query.recentProgress if batch["numInputRows"]
    ]
    assert sorted(batch_sizes) == [1, 2] and job.result().count() == 2


def test_reads_extracts_from_subdirectories_recursively(spark, live):
    job = live.job(landing.DeduplicatedChanges)
    source = Extracts(
        spark, deliver(live.inbox / "one", message_changes=make_inserts([1]))
    )
    for subdir in ("day=1", "day=2", "later/still"):
        source.read("message_changes").write.parquet(
            f"{job.feed.path('message_changes')}/{subdir}"
        )
    assert (
        sorted_rows(job.feed.read("message_changes"))
        == sorted_rows(source.read("message_changes")) * 3
    )
    assert sorted_rows(job.catch_up()) == sorted_rows(source.read("message_changes"))


@pytest.mark.parametrize("place", [Extracts, Warehouse])
def test_rejects_glob_characters_in_path_to_prevent_duplicate_reads(
    spark, tmp_path, place
):
    with pytest.raises(ValueError, match="pattern characters"):
        place(spark, str(tmp_path / "in[box]"))


def test_affected_hours_exclude_largest_gaps():
    affected_hours = AffectedHours.covering([0, 1, 3, 50, 51, 200], most_periods=3)
    assert affected_hours.periods == ((0, 4), (50, 52), (200, 201))
