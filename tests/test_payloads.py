"""Test strict JSON parsing against Python's `json` module."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallymart.functions.payloads import field_types, parse_object, scan_object
from tallymart.functions.times import HOUR, MINUTE
from tallymart.plans.changes import (
    conform_feed_messages,
    replay_corrections,
    replay_quarantine,
)
from tallymart.sources.extracts import Extracts
from tallymart.sources.warehouse import STAGING
from tallymart.streaming.events import feed_dashboard
from tallymart.streaming.landing import stream_schema_drift
from tests.support import CrashingWarehouse, at, deliver, sorted_rows, run_sql

# All of these payloads, including the malformed ones, are synthetic test data.
VALID_PAYLOAD = (
    '{"id":"m\\u00e9","model_id":"a \\"b\\"","prompt_tokens":"-07","completion_tokens":12,'
    '"is_error":true,"created_at":"2026-03-08T02:30:00.5Z","client":{"tags":[1,"x"]}}'
)
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id":"a"}]',
        "{}",
        ' {"id":"a"}\n',
    ],
    *[
        '{"id":"a"} x',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},{"end":null}]}',
        '{"id":"a",}',
    ],
    *["{'id':'a'}", '{id:"a"}', '{"id":"a\tb"}', '{"id":"\\x"}', '\ufeff{"id":"a"}'],
    *['{"id":"a"/**/}', '{"id":1,"id":"a"}', '{"id":"a","id":null}', '{"\\u0069d":""}'],
    *[
        '{"ID":"a"}',
        '{"x":{"id":"a"}}',
        '{"id":"\'","":0,"x":{"k":1,"k":2}}',
        '{"id":"a\\nb"}',
    ],
    *[
        '{"id":"$1\\\\"}',
        '{"id":"' + '\\"' * 100_000,
        '{"id":"' + '\\"' * 100_000 + '"}',
    ],
]
EDGE_CASE_VALUES = [
    *[
        "null",
        "true",
        '"true"',
        '"True"',
        "0",
        "-0",
        "1",
        "01",
        "1.0",
        "1e2",
        "1e999",
        "NaN",
    ],
    *[
        '"+1"',
        '" 1"',
        '"1\\n"',
        '"٣"',
        '""',
        "2147483647",
        "2147483648",
        '"-2147483648"',
    ],
    *[
        "9" * 40,
        f'"{"0" * 30}1"',
        "[1]",
        "{}",
        '"2026-02-30T00:00:00Z"',
        '"2026-06-30T14:00:00"',
    ],
    *[
        '"2026-06-30T24:00:00Z"',
        '"2026-06-30T23:59:60Z"',
        '"2026-06-30T14:00:00.1234567Z"',
    ],
    *[
        '"2026-06-30 14:00:00Z"',
        '"0000-01-01T00:00:00Z"',
        '"1582-10-10T00:00:00.000001Z"',
    ],
]


def parse_strict_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def as_text(value):
    return value if isinstance(value, str) else None


def as_int(value):
    is_integer = type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value))
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None


def as_flag(value):
    return (
        value
        if isinstance(value, bool)
        else {"true": True, "false": False}.get(as_text(value))
    )


def as_time(value):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", str(value), re.ASCII
    ):
        return None
    try:
        return datetime.strptime(
            value, "%Y-%m-%dT%H:%M:%S" + (".%fZ" if "." in value else "Z")
        )
    except ValueError:
        return None


READERS = {
    "id": as_text,
    "conversation_id": as_text,
    "model_id": as_text,
    "prompt_tokens": as_int,
    "completion_tokens": as_int,
    "is_error": as_flag,
    "created_at": as_time,
}


def parse_expected_row(payload):
    fields = parse_strict_object(payload)
    if fields is None:
        return (*[None] * len(READERS), "malformed")
    for name, reader in READERS.items():
        if reader(fields.get(name)) is None and (
            name == "id" or fields.get(name) is not None
        ):
            return (*[None] * len(READERS), name)
    return (*[reader(fields.get(name)) for name, reader in READERS.items()], None)


def make_corrupted_payload(rng):
    offset = rng.randrange(len(VALID_PAYLOAD))
    return (
        VALID_PAYLOAD[:offset]
        + rng.choice(["", *'"\\{}[],: 0'])
        + VALID_PAYLOAD[offset + rng.randint(0, 1) :]
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def feed_dir(request, tmp_path_factory):
    if request.param != "odd":
        return request.getfixturevalue(f"{request.param}_dir")
    rng = random.Random(1)
    payloads = [
        VALID_PAYLOAD,
        *EDGE_CASE_PAYLOADS,
        *(make_corrupted_payload(rng) for _ in range(1500)),
    ]
    payloads += [
        f'{{"id":"a","{name}":{value}}}'
        for name in READERS
        for value in EDGE_CASE_VALUES
    ]
    event = {
        "op": "insert",
        "source_table": "messages",
        "committed_at": at("2026-03-08 02:31"),
    }
    rows = [
        event | {"lsn": lsn, "payload": payload} for lsn, payload in enumerate(payloads)
    ]
    rows += [
        rows[0] | {"lsn": -1, "op": "delete"},
        rows[0] | {"lsn": -2, "source_table": "users"},
    ]
    return deliver(tmp_path_factory.mktemp("feed"), change_feed=rows + rows[:40])


def test_message_events_are_parsed_or_quarantined(spark, feed_dir, warehouse):
    events = run_sql(
        feed_dir,
        "SELECT DISTINCT lsn, payload FROM change_feed"
        " WHERE source_table = 'messages' AND op != 'delete'",
    )
    expected = [
        (lsn, payload, parse_expected_row(payload))
        for lsn, payload in sorted_rows(events)
    ]
    result_df = conform_feed_messages(spark, feed_dir, warehouse.root)
    assert sorted_rows(result_df) == [(lsn, *row) for lsn, _, row in expected]
    quarantine_df = warehouse.table(STAGING, "feed_quarantine").read()
    assert sorted_rows(quarantine_df) == [
        (lsn, row[-1], payload) for lsn, payload, row in expected if row[-1]
    ]


def test_schema_drift_counts_every_field_and_type(spark, feed_dir):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    changes = run_sql(
        feed_dir, "SELECT DISTINCT lsn, source_table, payload FROM change_feed"
    )
    lsns_by_field = defaultdict(list)
    for lsn, source, payload in sorted_rows(changes):
        fields = parse_strict_object(payload)
        if fields is None:
            lsns_by_field[source, None, "malformed"].append(lsn)
        for name, value in (fields or {}).items():
            lsns_by_field[source, name, json_types.get(type(value), "number")].append(
                lsn
            )
    assert sorted_rows(stream_schema_drift(spark, feed_dir)) == sorted_rows(
        (*field, len(lsns), min(lsns), max(lsns))
        for field, lsns in lsns_by_field.items()
    )


def test_dashboard_tile_totals_match_ingested_feed(spark, feed_dir):
    feed = sorted_rows(
        run_sql(feed_dir, "SELECT committed_at, source_table, payload FROM change_feed")
    )

    def get_recent_events(source, time_field, lookback):
        events = [
            parse_strict_object(payload) or {}
            for _, name, payload in feed
            if name == source
        ]
        timestamped = [event for event in events if as_time(event.get(time_field))]
        return [
            event
            for event in timestamped
            if as_time(event[time_field]) >= feed[-1][0] - lookback
        ]

    messages = get_recent_events("messages", "created_at", 5 * MINUTE)
    plans = [
        event.get("plan_id")
        for event in get_recent_events("user_subscriptions", "start_time", HOUR)
    ]
    assert dict(
        sorted_rows(feed_dashboard(spark, feed_dir).select("tile", "total"))
    ) == {
        "total_messages": len(messages),
        "total_error_messages": sum(
            as_flag(event.get("is_error")) is True for event in messages
        ),
        "total_users": len(get_recent_events("users", "created_at", HOUR)),
        "total_vip_users": plans.count("plan_basic") + plans.count("plan_ultra"),
    }


def test_scanner_and_parser_return_same_field_types(spark, feed_dir):
    feed_df = Extracts(spark, feed_dir).read("change_feed")
    comparison_df = feed_df.select(
        parse_object("payload").alias("a"), scan_object(feed_df.payload).alias("b")
    )
    parsed, scanned = (
        F.sort_array(field_types(comparison_df[column])) for column in "ab"
    )
    assert comparison_df.where(~parsed.eqNullSafe(scanned)).collect() == []


def test_parses_deeply_nested_and_very_long_payloads(spark, tmp_path):
    nested_array = "[" * 100_000 + "]" * 100_000
    fields = [
        f'"x":{nested_array}',
        f'"prompt_tokens":{"9" * 9000}',
        f'"{"n" * 60_000}":1',
        f'"x":[{nested_array}',
    ]
    event = {"op": "insert", "source_table": "messages"}
    rows = [
        event | {"lsn": n, "payload": f'{{{field},"id":"a"}}'}
        for n, field in enumerate(fields)
    ]
    input_dir = deliver(tmp_path, change_feed=rows)
    reasons_df = conform_feed_messages(spark, input_dir).select("lsn", "reject_reason")
    assert sorted_rows(reasons_df) == list(
        enumerate([None, "prompt_tokens", None, "malformed"])
    )
    types_df = (
        stream_schema_drift(spark, input_dir)
        .where("changes = 1")
        .select("first_lsn", "json_type")
    )
    assert sorted_rows(types_df) == list(
        enumerate(["array", "number", "number", "malformed"])
    )


def test_interrupted_replay_does_not_lose_or_duplicate_events(
    spark, warehouse, tmp_path
):
    event = {"op": "insert", "source_table": "messages", "payload": "cut of"}
    corrections = [
        (1, '{"id":"old"}'),
        (1, '{"id":"a"}'),
        (2, '{"id":"old"}'),
        (2, "{}"),
        (None, ""),
    ]
    input_dir = deliver(
        tmp_path / "feed",
        change_feed=[event | {"lsn": lsn} for lsn in (1, 2, 3)],
        feed_corrections=[
            {"correction_id": n, "lsn": lsn, "payload": payload}
            for n, (lsn, payload) in enumerate(corrections)
        ],
    )
    conform_feed_messages(spark, input_dir, warehouse.root)
    corrections_df = Extracts(spark, input_dir).read("feed_corrections")
    with pytest.raises(OSError, match="lost after the write"):
        replay_corrections(
            CrashingWarehouse(warehouse, "feed_messages"), corrections_df
        )
    for _ in range(2):
        events_df = replay_quarantine(spark, input_dir, warehouse.root)
        assert sorted_rows(events_df.select("lsn", "id", *events_df.columns[-3:])) == [
            (1, "a", None, 1, 1),
            (2, None, "id", 3, None),
            (3, None, "malformed", None, None),
        ]
    quarantine_df = warehouse.table(STAGING, "feed_quarantine").read()
    assert sorted_rows(quarantine_df.select("payload")) == [("cut of",)] * 2
