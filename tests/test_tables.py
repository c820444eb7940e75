"""Table writes are atomic, and keyed tables apply upserts and deletes by key."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymart.session import run_concurrently
from tallymart.sources.files import Journal
from tallymart.sources.keyed import DELETED_COLUMN, KeyedTable
from tallymart.sources.schemas import INT, TIME, columns
from tallymart.sources.tables import TableNotFound
from tallymart.sources.warehouse import MART
from tests.support import at, make_df, sorted_rows


@pytest.fixture
def table(warehouse):
    return warehouse.table(MART, "numbers")


def test_table_can_be_overwritten_from_itself(spark, table):
    assert table.replace(spark.range(3)) == 3
    snapshot_df = table.read()
    assert table.replace(table.read().where("id > 0")) == 2
    assert sorted_rows(table.read()) == [(1,), (2,)]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_rows_and_marks_unchanged(spark, table):
    table.replace(spark.range(2), marks={"night": 1})
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "bad row").isNull()
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df, marks={"night": 2})
    assert (table.read().count(), table.mark("night")) == (2, 1)
    assert len(table.unused_folders()) == 1


def test_drop_removes_table_but_keeps_data_files(spark, warehouse, table):
    table.replace(spark.range(2), marks={"night": 1})
    table.drop()
    assert warehouse.table_names(MART) == []
    with pytest.raises(TableNotFound):
        table.read()
    assert list(Path(table.path).rglob("*.parquet"))
    table.create(columns(other=INT))
    assert (table.read().dtypes, table.read().count()) == ([("other", "int")], 0)
    assert table.mark("night") is None


def test_unused_folders_excludes_retained_versions(spark, table):
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    assert table.unused_folders(2) == [
        f"{table.path}/{name}" for name in table.version(1).folders
    ]
    with pytest.raises(ValueError, match="current version"):
        table.unused_folders(0)


def test_concurrent_log_writes_preserve_all_rows(spark, table):
    schema = columns(number=INT, time=TIME)
    timestamp = at("2026-03-08 02:30:00.000001")
    run_concurrently(
        spark, lambda n: table.log(schema, {"number": n, "time": timestamp}), range(6)
    )
    assert sorted_rows(table.read()) == [(number, timestamp) for number in range(6)]


def test_journal_finds_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    reader = Journal(spark, str(tmp_path))
    for number in range(1, 20):
        writer.add(number, {"number": number})
        assert (
            reader.last_number()
            == Journal(spark, str(tmp_path)).last_number()
            == number
        )
    with pytest.raises(FileExistsError):
        reader.add(19, {})
    assert reader.read(19) == {"number": 19}


@pytest.mark.parametrize("sequence", [None, "lsn"])
def test_compaction_preserves_upserts_and_deletes(spark, table, sequence):
    rng = random.Random(7)
    keyed_table = KeyedTable(table, ["key"], sequence, max_folders=3)
    lsns = rng.sample(range(1000), 1000)
    latest_by_key = {}
    for batch_size in (40, 3, 5, 2, 4, 30, 3, 3, 6):
        keys = rng.sample([None, *range(40)], batch_size)
        rows = [(key, lsns.pop(), rng.random() < 0.3) for key in keys]
        keyed_table.upsert(
            make_df(spark, f"key int, lsn int, {DELETED_COLUMN} boolean", rows)
        )
        for key, *change in rows:
            latest_by_key[key] = (
                max(change, latest_by_key.get(key, change)) if sequence else change
            )
        assert len(table.version().folders) <= 3
        expected_rows = [
            (key, lsn) for key, (lsn, deleted) in latest_by_key.items() if not deleted
        ]
        assert sorted_rows(keyed_table.read()) == sorted_rows(expected_rows)


def test_replace_where_deletes_matching_rows_missing_from_source(spark, table):
    keyed_table = KeyedTable(table, ["key"])
    keyed_table.upsert(
        make_df(spark, "key int, value string", [(1, "old"), (2, "old"), (3, "old")])
    )
    keyed_table.replace_where(
        F.col("key") >= 2, make_df(spark, "key int, value string", [(3, "new")])
    )
    assert sorted_rows(keyed_table.read()) == [(1, "old"), (3, "new")]


def test_rows_written_counts_partitioned_write_once(spark, table):
    assert table.rows_written() == 0
    table.replace(spark.range(6), partition_by=F.col("id") % 3)
    table.append(spark.range(2))
    assert table.rows_written() == 8
