"""End-to-end tests for the batch pipeline: auditing, failure handling, recovery and idempotency."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymart.functions.times import HOUR, utc_now
from tallymart.plans.audit import run_audited
from tallymart.plans.changes import merge_message_changes
from tallymart.plans.deploy import initial_mart_build
from tallymart.plans.incremental import stable_user_keys
from tallymart.plans.loads import (
    load_dim_date,
    load_dim_models,
    load_fact_messages,
    load_table,
    refresh_dim_users,
    write_mart_table,
)
from tallymart.plans.nightly import MART_STEPS, NightlyRun
from tallymart.plans.staging import (
    stage_messages,
    stage_source_tables,
    stage_from_extracts,
)
from tallymart.quality.mart_checks import check_mart_references
from tallymart.reports.cost import top_spending_users
from tallymart.reports.load_health import audit_failure_alerts, audit_run_history
from tallymart.sources.extracts import Extracts
from tallymart.sources.schemas import DATABASE_TABLES, SchemaMismatch
from tallymart.sources.tables import Table, TableNotFound
from tallymart.sources.warehouse import AUDIT, MART, RAW, REPORTS, STAGING, Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    JOINED_TABLES,
    assert_rows_equal,
    query_definition,
    deliver,
    make_messages,
    sorted_rows,
    run_sql,
    measure_shuffle_bytes,
)


def read_load_log(warehouse, *columns):
    log_df = (
        warehouse.table(AUDIT, "load_logs").read().orderBy("start_time", "end_time")
    )
    return [tuple(row) for row in log_df.select(*columns).collect()]


@pytest.mark.parametrize("name", DATABASE_TABLES)
def test_raw_tables_are_exact_copies(loaded_warehouse, awkward_dir, name):
    assert_rows_equal(
        loaded_warehouse.table(RAW, name).read(), run_sql(awkward_dir, f"FROM {name}")
    )


def test_nightly_run_writes_mart_and_logs_loads_in_order(loaded_warehouse, awkward_dir):
    expected_log = []
    for name in ("dim_models", "dim_users", "dim_date", "fact_messages"):
        expected_rows = query_definition(awkward_dir, name)
        assert_rows_equal(loaded_warehouse.table(MART, name).read(), expected_rows)
        expected_log += [
            (f"load_{name}", "RUNNING", None),
            (f"load_{name}", "SUCCESS", len(expected_rows)),
        ]
    assert (
        read_load_log(loaded_warehouse, "proc_name", "status", "rows_affected")
        == expected_log
    )
    report_df = loaded_warehouse.table(REPORTS, "executive_monthly").read()
    assert_rows_equal(report_df, query_definition(awkward_dir, "executive_monthly"))


def test_nightly_run_shuffles_less_than_twice_the_message_bytes(large, tmp_path):
    messages = make_messages(20_000, "2026-05")
    messages += messages[::100]
    input_dir = deliver(tmp_path / "extracts", chat_messages=messages, **JOINED_TABLES)
    warehouse = Warehouse(large, str(tmp_path / "w"))
    nightly = NightlyRun(Extracts(large, input_dir), warehouse)
    nightly_bytes = measure_shuffle_bytes(large, nightly.run, tmp_path / "night")
    repartitioned_df = (
        warehouse.table(STAGING, "chat_messages").read().repartition("id")
    )
    assert nightly_bytes < 2 * measure_shuffle_bytes(
        large, repartitioned_df.toArrow, tmp_path / "once"
    )
    assert_rows_equal(
        warehouse.table(MART, "fact_messages").read(),
        query_definition(input_dir, "fact_messages"),
    )


def test_failed_load_logs_notifies_raises_and_preserves_data(spark, awkward_dir):
    warehouse = stage_from_extracts(spark, awkward_dir, None)
    notifications = []
    nightly = NightlyRun(
        Extracts(spark, awkward_dir),
        warehouse,
        lambda *args: notifications.append(args),
    )
    nightly.run(["load_dim_users"])
    warehouse.table(STAGING, "app_reviews").drop()
    with pytest.raises(TableNotFound) as exc_info:
        nightly.run([*MART_STEPS, "refresh_executive_report"])

    assert read_load_log(warehouse, "proc_name", "status")[2:] == [
        ("load_dim_models", "RUNNING"),
        ("load_dim_models", "SUCCESS"),
        ("load_dim_users", "RUNNING"),
        ("load_dim_users", "FAILED"),
    ]
    running_entry, failed_entry = read_load_log(
        warehouse, "start_time", "error_message"
    )[-2:]
    assert running_entry[0] == failed_entry[0] and "app_reviews" in failed_entry[1]
    notices_df = warehouse.table(AUDIT, "failure_notices").read()
    assert sorted_rows(notices_df.select("step")) == [("load_dim_users",)]
    assert notifications == [("load_dim_users", exc_info.value)]
    assert_rows_equal(
        warehouse.table(MART, "dim_users").read(),
        query_definition(awkward_dir, "dim_users"),
    )
    assert warehouse.table_names(REPORTS) == []


def test_interrupted_run_resumes_from_persisted_state(
    spark, warehouse, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables(seed=2)
    snapshots = tables.pop("model_snapshots")
    input_dir = tmp_path / "extracts"
    initial_snapshots = [
        row for row in snapshots if row["snapshot_date"] < date(2026, 6, 1)
    ]
    extracts = Extracts(
        spark, deliver(input_dir, model_snapshots=initial_snapshots, **tables)
    )
    load_dim_models(spark, extracts.folder, warehouse.root)
    deliver(
        input_dir,
        model_snapshots=[row for row in snapshots if row not in initial_snapshots],
    )
    original_publish = Table._publish

    def interrupt_model_publish(table, version):
        if table.path.endswith("mart/dim_models"):
            raise KeyboardInterrupt
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_publish", interrupt_model_publish)
        NightlyRun(extracts, warehouse).run()
    restarted = NightlyRun(extracts, Warehouse(spark, warehouse.root))
    assert restarted.remaining_steps()[0] == "load_dim_models"
    restarted.resume()

    assert restarted.remaining_steps() == []
    assert warehouse.table(RAW, "chat_messages").version().number == 1
    for name in ("dim_models", "fact_messages"):
        assert_rows_equal(
            warehouse.table(MART, name).read(), query_definition(extracts.folder, name)
        )
    runs_df = audit_run_history(spark, warehouse).where("proc_name = 'load_dim_models'")
    assert [run[2] for run in sorted_rows(runs_df)] == [
        "SUCCESS",
        "UNFINISHED",
        "SUCCESS",
    ]


@pytest.mark.parametrize(
    "job",
    [load_dim_models, stable_user_keys, merge_message_changes, initial_mart_build],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    first_run_rows = sorted_rows(job(spark, awkward_dir, warehouse.root))
    assert sorted_rows(job(spark, awkward_dir, warehouse.root)) == first_run_rows


def test_reports_stay_correct_between_user_load_and_fact_load(
    spark, awkward_dir, warehouse
):
    load_fact_messages(spark, awkward_dir, warehouse.root)
    load_dim_date(spark, awkward_dir, warehouse.root)
    subscriptions = warehouse.table(STAGING, "user_subscriptions")
    subscriptions.replace(subscriptions.read().where("user_id > 'u2'"))
    refresh_dim_users(warehouse)

    assert_rows_equal(
        top_spending_users(spark, warehouse),
        query_definition(awkward_dir, "top_spending_users"),
    )
    checks_df = check_mart_references(spark, warehouse).where(
        "dimension_state = 'current'"
    )
    assert sorted_rows(checks_df.where("orphans > 0").select("key_column")) == [
        ("user_sk",)
    ]


def test_facts_are_not_loaded_before_their_dimensions(spark, empty_dir):
    with pytest.raises(TableNotFound, match="dim_users"):
        load_table(stage_from_extracts(spark, empty_dir, None), "fact_messages")


def test_mart_write_rejects_schema_mismatch(loaded_warehouse, warehouse):
    facts_df = loaded_warehouse.table(MART, "fact_messages").read()
    invalid_df = facts_df.withColumn(
        "prompt_token_prices", facts_df.prompt_token_prices.cast("double")
    )
    with pytest.raises(SchemaMismatch, match="prompt_token_prices is double"):
        write_mart_table(warehouse, "fact_messages", invalid_df)
    assert warehouse.table_names(MART) == []


def test_row_count_overflowing_audit_log_is_stored_separately(spark, warehouse):
    for count in (7, 2**40, 2**40 + 5):
        assert run_audited(warehouse, "huge", lambda _, count=count: count) == count
    large_counts_df = warehouse.table(AUDIT, "large_counts").read()
    assert sorted_rows(large_counts_df.select("large_count")) == [
        (2**40,),
        (2**40 + 5,),
    ]
    changes_df = (
        audit_run_history(spark, warehouse).orderBy("start_time").select("rows_change")
    )
    assert [change for (change,) in changes_df.collect()] == [None, 2**40 - 7, 5]


def test_load_running_for_three_hours_triggers_stuck_alert(spark, tmp_path):
    log_rows = [
        {
            "proc_name": f"{hours} h",
            "status": "RUNNING",
            "start_time": utc_now() - hours * HOUR,
        }
        for hours in (1, 3)
    ]
    alerts_df = audit_failure_alerts(spark, deliver(tmp_path, load_logs=log_rows))
    assert sorted_rows(alerts_df.select("proc_name", "alert")) == [("3 h", "STUCK")]


def test_staging_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "chat_messages.parquet")
    with pytest.raises(
        SchemaMismatch, match="id is bigint, not string.*model_id is missing"
    ):
        stage_messages(spark, str(tmp_path))


@pytest.mark.parametrize("price", [None, pa.array(["1"])])
def test_staging_fails_on_price_schema_mismatch_in_one_file(spark, tmp_path, price):
    input_dir = deliver(tmp_path, model_snapshots=[{"id": "a"}])
    extract_dir = tmp_path / "model_snapshots.parquet"
    invalid_table = pq.read_table(extract_dir).drop("prompt_price_per_1k")
    invalid_table = (
        invalid_table
        if price is None
        else invalid_table.append_column("prompt_price_per_1k", price)
    )
    pq.write_table(invalid_table, extract_dir / "z.parquet")
    with pytest.raises(SchemaMismatch):
        stage_source_tables(spark, input_dir)
