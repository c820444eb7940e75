"""Tests for lookup joins and point-in-time joins."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymart.operators.history import OPEN_END_DATE
from tallymart.operators.joins import (
    clustered_lookup,
    join_versions,
    lookup,
    salted_join,
)
from tallymart.operators.latest import latest_per_key
from tests.support import at, make_df, largest_task_share, sorted_rows

VERSIONS = [
    ("m", 1, date(2025, 1, 10), date(2025, 3, 19)),
    ("m", 2, date(2025, 3, 20), date(2025, 6, 30)),
    ("m", 3, date(2025, 7, 1), date(2025, 5, 31)),
    ("m", 4, date(2025, 6, 1), OPEN_END_DATE),
]

# (key, event time, expected versions by default, expected versions when end dates span the day)
EVENTS = [
    ("m", "2025-01-09 23:59:59.999999", [None], [None]),
    ("m", "2025-01-10", [1], [1]),
    ("m", "2025-03-19", [1], [1]),
    ("m", "2025-03-19 00:00:00.000001", [None], [1]),
    ("m", "2025-03-20", [2], [2]),
    ("m", "2025-06-15 12:00", [2, 4], [2, 4]),
    ("m", "2525-01-01", [4], [4]),
    ("m", "9999-12-31 08:00", [None], [4]),
    ("m", None, [None], [None]),
    ("M", "2025-02-01", [None], [None]),
    (None, "2025-02-01", [None], [None]),
]


@pytest.mark.parametrize("whole_day", [False, True])
def test_events_join_to_versions_valid_at_event_time(any_size, whole_day):
    versions_df = make_df(
        any_size, "key string, version int, start date, end date", VERSIONS
    )
    events_df = make_df(
        any_size,
        "event int, key string, time timestamp_ntz",
        [
            (event_id, key, time and at(time))
            for event_id, (key, time, *_) in enumerate(EVENTS)
        ],
    )
    joined_df = join_versions(
        events_df,
        versions_df,
        key="key",
        at="time",
        start="start",
        end="end",
        whole_day=whole_day,
    )
    assert sorted_rows(joined_df.select("event", "version")) == [
        (event_id, version)
        for event_id, event in enumerate(EVENTS)
        for version in event[2 + whole_day]
    ]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_handles_map_columns_and_salt_column_name_collisions(large, how):
    keys = ["hot"] * 50 + [None, "a", "orphan"]
    df = make_df(large, "key string, _SALT int", [(key, 7) for key in keys])
    df = df.withColumn("tags", F.create_map(F.lit("k"), F.lit("v")))
    lookup_df = make_df(large, "key string, _salt_ int", [("hot", 1), ("a", 2)])
    joined_df = salted_join(df, lookup_df, "key", how, dealt_by="key")
    assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_plain_join(any_size, how):
    keys = ["hot"] * 50 + [None] * 20 + ["", "a", "A", "orphan", "orphan"]
    df = make_df(any_size, "row int, key string", enumerate(keys)).repartition(4, "row")
    lookup_df = make_df(
        any_size, "key string, value int", [("hot", 1), ("", 2), ("a", 3), (None, 4)]
    )
    assert sorted_rows(lookup(df, lookup_df, "key", how)) == sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_distributes_skewed_key_across_partitions(large, hot_key):
    large.conf.set("spark.sql.shuffle.partitions", "16")
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    df = large.range(16_000, numPartitions=16).select(key.alias("key"))
    lookup_df = large.range(16_000).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(lookup(df, lookup_df, "key")) < 0.2


def test_latest_per_key_ranks_nulls_last_and_breaks_ties_by_code_point(spark):
    rows = [
        ("tie", 1, "～", "loses"),
        ("tie", 1, "\U0001f600", None),
        ("dated", None, "z", "loses"),
        ("dated", -5, "a", "wins"),
        ("undated", None, "a", "wins"),
        (None, 1, "a", "loses"),
        (None, 2, "a", "wins"),
    ]
    df = make_df(spark, "key string, time int, id string, value string", rows)
    latest_df = latest_per_key(df, ["key"], ["time", "id"])
    assert sorted_rows(latest_df) == sorted_rows(
        row for row in rows if row[3] != "loses"
    )


def test_lookup_distributes_many_hot_keys_across_partitions(large):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    large.conf.set("spark.sql.shuffle.partitions", "200")
    df = large.range(20_000).selectExpr("id", "id % 100 AS key")
    joined_df = lookup(df, large.range(100).toDF("key"), "key")
    key_partitions = joined_df.select(
        "key", F.spark_partition_id().alias("task")
    ).toArrow()
    partitions_per_key = key_partitions.group_by("key").aggregate(
        [("task", "count_distinct")]
    )["task_count_distinct"]
    assert len(key_partitions) == 20_000 and min(partitions_per_key.to_pylist()) >= 8


def test_clustered_lookup_matches_left_join(any_size):
    keys = ["hot"] * 7 + ["twice", "bare", "unknown", None]
    groups = [1, 2, None]
    rows = [(keys[n % 11], groups[n % 3], n // 66) for n in range(330)]
    df = make_df(any_size, "key string, part int, n int", rows)
    lookup_rows = [
        ("hot", 1),
        ("twice", 2),
        ("twice", 3),
        ("bare", None),
        ("unused", 4),
        (None, 5),
    ]
    lookup_df = make_df(any_size, "key string, value int", lookup_rows)
    joined_df = clustered_lookup(df, lookup_df, "key", by=F.col("part"), like=df)
    assert sorted_rows(joined_df) == sorted_rows(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("key", ["hot", None])
def test_clustered_lookup_distributes_skewed_key_and_preserves_clustering(large, key):
    df = large.range(20_000).withColumn("key", F.lit(key).cast("string"))
    lookup_df = make_df(large, "key string, value int", [("hot", 1)])
    cluster_key = F.col("id") % 10 == 0
    joined_df = clustered_lookup(df, lookup_df, "key", by=cluster_key, like=df)
    assert largest_task_share(joined_df) < 0.35
    assert (
        len(set(sorted_rows(joined_df.select(cluster_key, F.spark_partition_id()))))
        <= 6
    )
