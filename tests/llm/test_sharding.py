"""Tests that shards are balanced, have contiguous slots and do not depend on input partitioning."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq

from tallymart.llm.queries import document_shards
from tallymart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    collect_column,
    get_physical_plan,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, largest_task_share, sorted_rows

RECORDS_SCHEMA = "doc_id long, size long, topic string"


def assign(records_df, num_shards):
    return assign_shards(records_df, num_shards, size="size", group="topic")


def assert_balanced_and_gapless(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    shard_sizes = [
        sum(max(row.size or 0, 0) for row in rows_by_shard[shard])
        for shard in range(num_shards)
    ]
    mean_size = sum(shard_sizes) / num_shards
    max_record_size = max(row.size or 0 for row in rows)
    assert len(rows_by_shard) == num_shards
    assert all(
        abs(size - mean_size) <= 0.02 * mean_size + max_record_size
        for size in shard_sizes
    )
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )


def make_skewed_records(count):
    rng = random.Random(1)
    return [
        (n, rng.randrange(1, 50), f"t{n // 3}" if n % 3 else "hot")
        for n in range(count)
    ]


def test_splits_only_skewed_group_across_shards(large):
    assigned_df = assign(make_df(large, RECORDS_SCHEMA, make_skewed_records(30_000)), 8)
    assert_balanced_and_gapless(assigned_df.collect(), 8)
    shard_counts_df = (
        assigned_df.select("topic", "shard").distinct().groupBy("topic").count()
    )
    assert [row.topic for row in shard_counts_df.where("count > 1").collect()] == [
        "hot"
    ]
    assert largest_task_share(assigned_df) < 0.27


def test_assignment_is_independent_of_partitioning(spark):
    records_df = make_df(spark, RECORDS_SCHEMA, make_skewed_records(3000))
    assert sorted_rows(assign(records_df, 5)) == sorted_rows(
        assign(records_df.repartition(7, "size"), 5)
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    rows = [(None, 5, None), (1, None, "a"), (2, -3, ""), (3, 0, "a" * 10**6)]
    rows += [(4, 9, "b")] * 3000
    conflicting_cols = ["shard", "slot", "_key", "_size", "_range", "key"]
    actual = assign(
        with_conflicting_columns(
            make_df(spark, RECORDS_SCHEMA, rows), conflicting_cols
        ),
        4,
    ).collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(rows)
    assert {row[5:] for row in actual} == {tuple(conflicting_cols[2:])}
    assert_balanced_and_gapless(actual, 4)


def test_fewer_records_than_shards(spark):
    assert assign(make_df(spark, RECORDS_SCHEMA, []), 3).collect() == []
    assert_balanced_and_gapless(
        assign(make_df(spark, RECORDS_SCHEMA, make_skewed_records(2)), 9).collect(), 9
    )


def test_writes_shards_in_slot_order(large, tmp_path):
    write_shards(
        assign(make_df(large, RECORDS_SCHEMA, make_skewed_records(600)), 2),
        str(tmp_path / "shards"),
    )
    files_per_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    slots = [pq.read_table(files)["slot"].to_pylist() for files in files_per_shard]
    assert sum(map(len, slots)) == 600 and slots == [
        list(range(len(shard_slots))) for shard_slots in slots
    ]


def test_report_balances_shards_without_python_udfs(spark, sample_dir):
    report_df = document_shards(spark, sample_dir)
    texts = read_sample_table(sample_dir, "documents")["text"]
    assert collect_column(report_df, "size") == [
        len(text.encode()) + 16 for text in texts
    ]
    assert_balanced_and_gapless(report_df.collect(), 40)
    assert "Python" not in get_physical_plan(report_df)
