"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallymart import cli
from tallymart.functions.times import MINUTE
from tallymart.plans.loads import dimension_versions, source_versions
from tallymart.sources.warehouse import LIVE, MART
from tests.support import assert_rows_equal, at, query_definition, run_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


def test_nightly_run_can_skip_date_dimension(run, awkward_dir, warehouse):
    path_args = ("--extracts", awkward_dir, "--warehouse", warehouse.root)
    assert run("nightly", *path_args, "--skip", "load_dim_date") == 0
    assert run("nightly", *path_args, "--resume") == 0
    assert warehouse.table_names(MART) == ["dim_models", "dim_users", "fact_messages"]


def test_warehouse_report_is_written_to_output_path(
    run, loaded_warehouse, awkward_dir, tmp_path
):
    output = tmp_path / "cost"
    run(
        "run",
        "total_token_cost",
        "--warehouse",
        loaded_warehouse.root,
        "--output",
        output,
    )
    assert_rows_equal(
        pq.read_table(output), query_definition(awkward_dir, "total_token_cost")
    )


def test_fail_on_rows_sets_exit_code(run, awkward_dir, empty_dir):
    check_args = ("run", "check_subscription_terms", "--fail-on-rows", "--extracts")
    assert (run(*check_args, awkward_dir), run(*check_args, empty_dir)) == (1, 0)


def test_old_dimension_versions_are_unused_only_after_fact_reload(
    run, spark, warehouse, capsys
):
    def list_unused_paths():
        run("unused", "--warehouse", warehouse.root, "--versions-kept", 1)
        return capsys.readouterr().out.split()

    def load_facts():
        metadata = {"dimension_versions": dimension_versions(warehouse)}
        metadata["source_versions"] = source_versions(warehouse)
        warehouse.table(MART, "fact_messages").replace(spark.range(1), marks=metadata)

    warehouse.table(MART, "dim_users").replace(spark.range(1))
    load_facts()
    warehouse.table(MART, "dim_users").replace(spark.range(2))
    assert list_unused_paths() == []
    load_facts()
    assert [path.split("/")[-2] for path in list_unused_paths()] == [
        "dim_users",
        "fact_messages",
    ]


def test_sql_command_can_query_mart_tables(run, loaded_warehouse, capsys):
    run(
        "sql",
        "SELECT max(day_name) FROM mart_dim_date",
        "--warehouse",
        loaded_warehouse.root,
    )
    assert "Wednesday" in capsys.readouterr().out


def test_stream_command_runs_multiple_jobs(run, awkward_dir, warehouse):
    path_args = ("--extracts", awkward_dir, "--warehouse", warehouse.root)
    assert run("stream", "throughput", "error_alerts", *path_args) == 0
    assert warehouse.table_names(LIVE) == ["error_alerts", "throughput"]


def test_stream_waits_for_upstream_landing_job(run, awkward_dir, warehouse, tmp_path):
    warehouse_args = ("--warehouse", warehouse.root)
    output = tmp_path / "changes"
    jobs = ("unique_changes", "typed_events")
    run("stream", *jobs, "--from-landed", "--extracts", awkward_dir, *warehouse_args)
    run(
        "sql",
        "SELECT lsn FROM live_unique_changes",
        "--output",
        output,
        *warehouse_args,
    )
    expected_sql = (
        "SELECT DISTINCT lsn FROM change_feed WHERE source_table = 'messages'"
    )
    assert_rows_equal(pq.read_table(output), run_sql(awkward_dir, expected_sql))


def test_job_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    incident_args = parse(["run", "error_incidents", "--window", "15m"])
    assert (incident_args.window, incident_args.threshold) == (15 * MINUTE, 100)
    dashboard_args = parse(
        ["run", "dashboard", "--extracts", "x", "--as-of", "2026-07-01T04:00+07:00"]
    )
    assert dashboard_args.as_of == at("2026-06-30 21:00")


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "star_report"],
        ["run", "load_dim_users", "--warehouse", "x"],
        ["run", "error_incidents", "--extracts", "x", "--window", "15"],
    ],
)
def test_incomplete_commands_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
