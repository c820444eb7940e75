"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.definitions import load_sql_definition
from tallymart.operators.sizing import BROADCAST_ROWS, SMALL_INPUT_BYTES
from tallymart.sources.schemas import SCHEMAS
from tallymart.sources.tables import Table
from tallymart.sources.warehouse import Warehouse

# Disable small-input optimizations so that jobs use the same query plans as on a cluster.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES: "-1",
    BROADCAST_ROWS: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

at = datetime.fromisoformat


class CrashingTable(Table):
    def replace(self, rows, **options):
        super().replace(rows, **options)
        raise OSError("lost after the write")


class CrashingWarehouse(Warehouse):
    """A warehouse that fails right after writing to one table, forcing a micro-batch replay."""

    def __init__(self, warehouse, name):
        super().__init__(warehouse.spark, warehouse.root)
        self.name = name

    def table(self, schema, name):
        table = super().table(schema, name)
        return CrashingTable(self.spark, table.path) if name == self.name else table


def make_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a new session whose settings do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def submit_checks(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Submit `check` for the `name` parameter of each selected test that uses the calling fixture.

    Checks run concurrently because a single job on tiny inputs leaves most cores idle.
    """
    fixture_param = getattr(request, "param", None)
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    test_params = [item.callspec.params for item in tests]
    names = [
        params["name"]
        for params in test_params
        if params.get(request.fixturename) == fixture_param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def deliver(extracts_dir: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each given extract and create any other missing extracts empty.

    Omitted columns are null.
    """
    for name, schema in SCHEMAS.items():
        extract_path = extracts_dir / f"{name}.parquet"
        if name in tables or not extract_path.exists():
            extract_path.mkdir(parents=True, exist_ok=True)
            rows = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            pq.write_table(rows, extract_path / f"{uuid.uuid4().hex}.parquet")
    return str(extracts_dir)


def run_sql(extracts_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the extracts in `extracts_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            extract_path = Path(extracts_dir, f"{name}.parquet")
            files = (
                extract_path / "*.parquet" if extract_path.is_dir() else extract_path
            )
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def query_definition(extracts_dir: str, definition: str, clauses: str = "") -> pa.Table:
    """Run a SQL definition against the extracts, applying optional SQL `clauses` to its result."""
    return run_sql(extracts_dir, f"FROM ({load_sql_definition(definition)}) {clauses}")


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of `rows` in the largest output partition, as a measure of skew."""
    partition_ids = rows.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Return the shuffle bytes written by `action`.

    The metric comes from an event log written to `log_dir`, which must not exist yet.
    """
    return _sum_task_metric("Shuffle Bytes Written", spark, action, log_dir)


def measure_rows_read(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows `action` reads from tables and checkpoints. See `measure_shuffle_bytes`."""
    return _sum_task_metric("Records Read", spark, action, log_dir)


def _sum_task_metric(
    metric: str, spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = "".join(path.read_text() for path in log_dir.rglob("events_*"))
    return sum(map(int, re.findall(rf'"{metric}":(\d+)', events)))


# One row for each table joined to `make_messages` output, as Spark skips joins to empty tables.
JOINED_TABLES = {
    "chat_conversations": [{"id": "c", "user_id": "u", "created_at": at("2025-01-01")}],
    "message_reviews": [{"id": "r", "message_id": "unknown"}],
    "user_subscriptions": [{"id": "s", "user_id": "u"}],
}


def make_messages(count: int, month: str) -> list[dict]:
    """Generate consistent messages for one month, such as "2026-05", with pseudorandom IDs."""
    usage_fields = {"model_id": "m", "prompt_tokens": 9, "completion_tokens": 9}
    metadata = {"conversation_id": "c", "created_at": at(f"{month}-05")}
    ids = (uuid.uuid5(uuid.NAMESPACE_OID, f"{month} {i}") for i in range(count))
    return [usage_fields | metadata | {"id": str(id_)} for id_ in ids]


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(result, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert sorted_rows(actual) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted_rows(expected)
    ]
