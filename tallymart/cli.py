"""Load the warehouse, run reports and checks, and keep live tables current."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.times import DAY, HOUR, MINUTE, SECOND, as_utc, utc_now
from tallymart.jobs import JOBS, STREAMING_JOBS
from tallymart.plans.incremental import IncrementalRun
from tallymart.plans.loads import facts_are_current
from tallymart.plans.nightly import NightlyRun
from tallymart.session import build_session
from tallymart.sources.database import SourceDatabase
from tallymart.sources.extracts import BATCH_BYTES, Extracts
from tallymart.sources.warehouse import BATCH_SCHEMAS, LIVE, MART, STAGING, Warehouse
from tallymart.streaming.events import LandedEvents, TypedEvents


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now', assuming UTC if no offset is given."""
    return utc_now() if text == "now" else as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 10m, 2h or 60d."""
    units = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
    if text[-1:] not in units:
        raise ValueError(f"{text!r} does not end in s, m, h or d")
    return int(text[:-1]) * units[text[-1]]


_ARG_PARSERS = {datetime: moment, date: date.fromisoformat, timedelta: duration}


def run_nightly(spark: SparkSession, args: Namespace) -> int:
    """Load the source tables through raw and staging into the mart, and refresh the report."""
    if args.database:
        upstream = SourceDatabase(
            spark, **json.loads(args.database.read_text(encoding="utf-8"))
        )
    else:
        upstream = Extracts(spark, args.extracts)
    run_cls = IncrementalRun if args.incremental else NightlyRun
    pipeline = run_cls(upstream, Warehouse(spark, args.warehouse, args.publish_as))
    steps = pipeline.remaining_steps() if args.resume else pipeline.steps
    pipeline.run([step for step in steps if step not in args.skip])
    return 0


def run_job(spark: SparkSession, args: Namespace) -> int:
    """Run one load, check, report or model."""
    options = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    if "warehouse_dir" in inspect.signature(args.job).parameters:
        options["warehouse_dir"] = args.warehouse
    source = args.extracts or Warehouse(spark, args.warehouse)
    return _output_results(args.job(spark, source, **options), args)


def run_streams(spark: SparkSession, args: Namespace) -> int:
    """Run streaming jobs until they catch up or, with a trigger interval, until one fails."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = Extracts(spark, args.extracts, args.batch_bytes)
    if args.from_landed:
        feed = LandedEvents(TypedEvents(feed, warehouse))
    selected_jobs, active_queries = [
        job for job in STREAMING_JOBS if job.name in args.names
    ], []
    for job_cls in selected_jobs:
        query = job_cls(feed, warehouse).start(args.every)
        active_queries.append(query)
        if job_cls is TypedEvents and not args.every:
            # Downstream jobs only process events that have landed by the time they start.
            query.awaitTermination()
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
    return 0


def run_sql(spark: SparkSession, args: Namespace) -> int:
    """Run Spark SQL against warehouse views such as mart_dim_users and live_throughput."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.register_views(*BATCH_SCHEMAS)
    # Reading a job's table only requires the feed's declared schemas, so any directory works.
    feed = Extracts(spark, warehouse.root)
    for job_cls in STREAMING_JOBS:
        job = job_cls(feed, warehouse)
        if job.has_run():
            job.result().createOrReplaceTempView(f"{LIVE}_{job.name}")
    return _output_results(spark.sql(args.statement), args)


def list_unused(spark: SparkSession, args: Namespace) -> int:
    """List data directories not referenced by any recent table version. Nothing is deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    for schema in (*BATCH_SCHEMAS, LIVE):
        # After an incomplete run, the facts still depend on the versions they were built from.
        if schema in (STAGING, MART) and not facts_are_current(warehouse):
            continue
        for table_name in warehouse.table_names(schema):
            for folder in warehouse.table(schema, table_name).unused_folders(
                args.versions_kept
            ):
                print(folder)
    return 0


def _output_results(rows: DataFrame, args: Namespace) -> int:
    if args.output:
        rows.write.save(args.output, format=args.format, header=True)
    else:
        rows.show(args.show, truncate=False)
    return int(args.fail_on_rows and not rows.isEmpty())


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session, source and warehouse directory."""
    parameters = list(inspect.signature(job, eval_str=True).parameters.values())[2:]
    return [parameter for parameter in parameters if parameter.name != "warehouse_dir"]


def _add_command(subparsers, name: str, handler: Callable) -> ArgumentParser:
    description = inspect.getdoc(handler)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="a new folder to write all the rows to")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    parser.add_argument(
        "--fail-on-rows", action="store_true", help="exit with 1 if there are any"
    )


def _add_job_command(subparsers, job: Callable) -> None:
    parser = _add_command(subparsers, job.__name__, job)
    parser.set_defaults(command=run_job, job=job)
    requires_extracts = "source_dir" in inspect.signature(job).parameters
    parser.add_argument(
        "--extracts", required=requires_extracts, help="the folder of extracts"
    )
    parser.add_argument(
        "--warehouse", help="where tables go; without --extracts also the source"
    )
    for param in _get_job_parameters(job):
        param_type = (get_args(param.annotation) or [param.annotation])[0]
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=_ARG_PARSERS.get(param_type, param_type),
            default=param.default,
            help="default: %(default)s",
        )
    _add_output_options(parser)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each job's options and help come from its signature and docstring."""
    parser = ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_warehouse_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = _add_command(subparsers, name, handler)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
        return subparser

    nightly = add_warehouse_command("nightly", run_nightly)
    source_group = nightly.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extracts", help="the folder of extracts")
    source_group.add_argument(
        "--database", type=Path, help="a JSON file with the JDBC settings"
    )
    nightly.add_argument(
        "--resume", action="store_true", help="finish the last run instead"
    )
    nightly.add_argument(
        "--incremental", action="store_true", help="rewrite touched months only"
    )
    nightly.add_argument(
        "--publish-as", metavar="DATABASE", help="name the mart in the catalog"
    )
    steps = [*NightlyRun.steps, *IncrementalRun.steps]
    nightly.add_argument(
        "--skip", action="append", default=[], choices=steps, metavar="STEP"
    )

    jobs = _add_command(subparsers, "run", run_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for job in JOBS:
        _add_job_command(jobs, job)

    stream = add_warehouse_command("stream", run_streams)
    stream.add_argument(
        "names", nargs="+", choices=[job.name for job in STREAMING_JOBS]
    )
    stream.add_argument(
        "--extracts", required=True, help="the folder into which changes arrive"
    )
    stream.add_argument(
        "--from-landed", action="store_true", help="read what typed_events stored"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '10 seconds'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="per micro-batch"
    )

    sql = add_warehouse_command("sql", run_sql)
    sql.add_argument("statement")
    _add_output_options(sql)

    add_warehouse_command("unused", list_unused).add_argument(
        "--versions-kept", type=int, default=2
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not args.warehouse and not args.extracts:
        parser.error("give --extracts or --warehouse")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    return args.command(build_session(), args)
