"""Test running aggregates, dense keys and intervals against Python reference implementations."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymart.functions.times import DAY, HOUR
from tallymart.operators.calendars import count_active_terms, fill_missing_days
from tallymart.operators.intervals import ActiveTermLookup, number_islands
from tallymart.operators.keys import number_rows
from tallymart.operators.ordered import OrderedWindow
from tallymart.operators.sizing import has_skewed_group
from tests.awkward import EDGE_CASE_IDS
from tests.support import at, make_df, largest_task_share, sorted_rows

TERMS_SCHEMA = "id string, user string, plan string, start_time timestamp_ntz, end_time timestamp_ntz"


def random_time(rng):
    return rng.choice([None] + [at("2025-01-01") + rng.randint(0, 40) * 12 * HOUR] * 12)


def random_terms(rng, count):
    users = ["busy"] * 6 + ["a", "b", "", None]
    plans = ["x", "y", "z", None]
    return [
        (
            f"t{i}",
            rng.choice(users),
            rng.choice(plans),
            random_time(rng),
            random_time(rng),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "ordered", [OrderedWindow, OrderedWindow.split], ids=["whole", "split"]
)
def test_running_aggregates_are_computed_per_group(large, ordered):
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(groups), step, rng.choice([None, -2, 1, 9])) for step in range(200)
    ]
    result_df = (
        ordered(
            make_df(large, "key string, step int, value int", rows), ["key"], ["step"]
        )
        .with_earlier(before=(F.sum, F.col("value")))
        .with_next("next_nine", among=F.col("value") == 9)
        .result()
    )

    def get_expected_row(key, step):
        preceding_values = [
            value for k, s, value in rows if k == key and s < step and value is not None
        ]
        matching_steps = [
            s for k, s, value in rows if k == key and s > step and value == 9
        ]
        return (
            step,
            sum(preceding_values) if preceding_values else None,
            min(matching_steps, default=None),
        )

    actual = sorted_rows(result_df.select("step", "before", "next_nine.step"))
    assert actual == [get_expected_row(key, step) for key, step, _ in rows]


def test_only_skewed_groups_are_split_across_tasks(large):
    large.conf.set("spark.sql.shuffle.partitions", "16")
    uniform_df = large.range(9000).withColumn("key", F.col("id") % 500)
    skewed_df = uniform_df.withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("key"))
    )
    assert not has_skewed_group(uniform_df, ["key"])
    window = OrderedWindow.of_any_size(skewed_df, ["key"], ["id"]).with_earlier(
        n=(F.sum, F.lit(1))
    )
    assert largest_task_share(window.result()) < 0.25


def test_adjacent_or_overlapping_intervals_share_an_island(any_size):
    intervals = [
        (0, 10),
        (2, 3),
        (5, 6),
        (10, 12),
        (13, 14),
        (13, 20),
        (15, 16),
        (30, 30),
    ]
    df = make_df(
        any_size,
        "key string, start int, end int",
        [("k", *interval) for interval in intervals],
    )
    window = OrderedWindow.of_any_size(df, ["key"], ["start", "end"])
    islands_df = number_islands(window, "start", F.col("end"), "island")
    assert [row[-1] for row in sorted_rows(islands_df)] == [1, 1, 1, 1, 2, 2, 2, 3]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_keys_are_dense_and_in_code_point_order(any_size, count):
    names = [None, *EDGE_CASE_IDS, *map(str, range(300))][:count]
    df = make_df(any_size, "name string", [(name,) for name in names])
    sorted_names = sorted_rows((name,) for name in names)
    assert sorted_rows(number_rows(df, ["name"], "key", first=11)) == [
        (name, key) for key, (name,) in enumerate(sorted_names, start=11)
    ]


def test_key_assignment_is_distributed_for_large_tables(large):
    assert largest_task_share(number_rows(large.range(5000), ["id"], "key")) < 0.3


@pytest.mark.parametrize("few", [0, 12, 1000], ids=["timeline", "both", "lists"])
def test_each_event_matches_most_recently_started_active_term(spark, few):
    rng = random.Random(few)
    terms = random_terms(rng, 120)
    users = ["busy", "busy", "a", "b", "", "stranger", None]
    events = [(rng.choice(users), random_time(rng)) for _ in range(400)]

    def get_active_plan(user, event_time):
        active_terms = [
            (start, term_id, plan)
            for term_id, term_user, plan, start, end in terms
            if None not in (user, event_time, start) and term_user == user
            if start <= event_time and (end is None or event_time < end)
        ]
        return max(active_terms)[2] if active_terms else None

    lookup = ActiveTermLookup(
        make_df(spark, TERMS_SCHEMA, terms), key="user", value="plan", few=few
    )
    joined_df = lookup.attach(make_df(spark, "user string, time timestamp_ntz", events))
    assert sorted_rows(lookup.resolve(joined_df, at="time")) == sorted_rows(
        (*event, get_active_plan(*event)) for event in events
    )


def test_counts_active_terms_and_distinct_users_at_each_midnight(spark):
    terms = random_terms(random.Random(5), 80)
    expected = []
    for midnight in (at("2025-01-03") + offset * DAY for offset in range(15)):
        for plan in ("x", "y", "z", None):
            active_users = [
                user
                for _, user, term_plan, start, end in terms
                if term_plan == plan and None not in (user, start)
                if start <= midnight and (end is None or midnight < end)
            ]
            if active_users:
                expected.append(
                    (plan, midnight.date(), len(active_users), len(set(active_users)))
                )
    period = {"first_day": date(2025, 1, 3), "last_day": date(2025, 1, 17)}
    counts_df = count_active_terms(
        make_df(spark, TERMS_SCHEMA, terms), holder="user", by=["plan"], **period
    )
    assert sorted_rows(counts_df) == sorted_rows(expected)


def test_missing_days_are_filled_with_nulls(spark):
    daily_df = make_df(
        spark, "day date, value int", [(date(2024, 2, 28), 1), (date(2024, 3, 1), 2)]
    )
    assert [value for _, value in sorted_rows(fill_missing_days(daily_df, "day"))] == [
        1,
        None,
        2,
    ]
