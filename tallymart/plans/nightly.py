"""Scheduler-agnostic nightly pipeline, from source ingestion to the executive report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.joins import union_by_name
from tallymart.operators.latest import latest_per_key
from tallymart.plans.audit import record_failure
from tallymart.plans.executive import publish_executive_report
from tallymart.plans.ingest import Upstream, copy_to_raw
from tallymart.plans.loads import MART_LOADS, load_table
from tallymart.plans.staging import (
    CALENDAR_TABLE,
    CLEANED_TABLES,
    FREE_TEXT_COLUMNS,
    stage_tables,
)
from tallymart.sources.extracts import Extracts
from tallymart.sources.files import Journal
from tallymart.sources.schemas import DATABASE_TABLES, DEDUP_KEYS
from tallymart.sources.warehouse import AUDIT, MART, RAW, STAGING, Warehouse

logger = logging.getLogger(__name__)

Step = Callable[[Upstream, Warehouse], object]


def _make_staging_step(*tables: str) -> Step:
    def step(_: Upstream, warehouse: Warehouse) -> object:
        raw_counts = {
            name: warehouse.table(RAW, name).rows_written() for name in DEDUP_KEYS
        }
        return stage_tables(
            lambda name: warehouse.table(RAW, name).read(),
            warehouse,
            tables,
            raw_counts,
        )

    return step


def _make_load_step(table: str) -> Step:
    return lambda _, warehouse: load_table(warehouse, table)


MART_STEPS = {f"load_{table}": _make_load_step(table) for table in MART_LOADS}
STEPS: dict[str, Step] = {
    "ingest_raw_snapshot": copy_to_raw,
    "stage_messages": _make_staging_step("chat_messages"),
    "stage_source_tables": _make_staging_step(*FREE_TEXT_COLUMNS, CALENDAR_TABLE),
    **MART_STEPS,
    "refresh_executive_report": lambda _, warehouse: publish_executive_report(
        warehouse
    ),
}


class NightlyRun:
    """Runs the pipeline steps in order, each reading the persisted output of earlier steps.

    The first failure aborts the run: the error is recorded in `audit.failure_notices`, passed to
    `notify` with the step name, and re-raised. Every step is safe to retry.
    """

    steps: ClassVar[Mapping[str, Step]] = STEPS

    def __init__(
        self,
        upstream: Upstream,
        warehouse: Warehouse,
        notify: Callable[[str, Exception], None] | None = None,
    ):
        self._upstream = upstream
        self._warehouse = warehouse
        self._notify = notify
        self._progress = Journal(
            warehouse.spark, f"{warehouse.root}/{AUDIT}/_nightly_progress"
        )

    def run(self, steps: Iterable[str] | None = None) -> None:
        """Run the named steps, or all steps by default."""
        selected_steps = {
            name: self.steps[name] for name in (self.steps if steps is None else steps)
        }
        names = list(selected_steps)
        for index, name in enumerate(names):
            self._note_remaining(names[index:])
            logger.info("step %d of %d: %s", index + 1, len(names), name)
            try:
                selected_steps[name](self._upstream, self._warehouse)
            except Exception as error:
                self._report(name, error)
                raise
        self._note_remaining([])

    def resume(self) -> None:
        """Resume the last run from the step that failed or was interrupted."""
        self.run(self.remaining_steps())

    def remaining_steps(self) -> list[str]:
        """Return the steps that the last run did not complete."""
        entry_number = self._progress.last_number()
        return self._progress.read(entry_number)["remaining"] if entry_number else []

    def _note_remaining(self, steps: list[str]) -> None:
        self._progress.add(self._progress.last_number() + 1, {"remaining": steps})

    def _report(self, step: str, error: Exception) -> None:
        # Always send the notification, even if the warehouse itself is failing.
        try:
            record_failure(self._warehouse, step, error)
        finally:
            if self._notify:
                self._notify(step, error)


def build_warehouse_inventory(warehouse: Warehouse) -> DataFrame:
    """Return row counts for raw, staging and mart tables, with each mart load's latest status."""
    tables_by_layer = {RAW: DATABASE_TABLES, STAGING: CLEANED_TABLES, MART: MART_LOADS}
    row_counts = union_by_name(
        warehouse.table(layer, name)
        .read()
        .agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, names in tables_by_layer.items()
        for name in names
    )
    load_logs = warehouse.table(AUDIT, "load_logs").read()
    statuses = latest_per_key(
        load_logs, ["proc_name"], ["start_time", "end_time"]
    ).select(
        F.lit(MART).alias("layer"),
        F.regexp_replace("proc_name", "^load_", "").alias("table_name"),
        F.col("status").alias("load_status"),
    )
    return row_counts.join(statuses, ["layer", "table_name"], "left")


def daily_batch_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly pipeline on an extracts directory and return the warehouse inventory."""
    warehouse = Warehouse(spark, warehouse_dir)
    NightlyRun(Extracts(spark, source_dir), warehouse).run()
    return build_warehouse_inventory(warehouse)
