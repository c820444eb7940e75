"""Initial deployment: build the star schema from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.profile import describe_columns
from tallymart.plans.dimensions import get_first_snapshot
from tallymart.plans.loads import (
    MART_LOADS,
    refresh_dim_date,
    refresh_dim_models,
    refresh_dim_users,
    refresh_fact_messages,
)
from tallymart.plans.staging import stage_from_extracts
from tallymart.session import run_concurrently
from tallymart.sources.schemas import SCHEMAS
from tallymart.sources.warehouse import AUDIT, MART, STAGING, Warehouse


def restart_price_history(warehouse: Warehouse) -> int:
    """Drop the model dimension and rebuild it from the earliest staged snapshot."""
    snapshots = warehouse.table(STAGING, "model_snapshots").read()
    warehouse.table(MART, "dim_models").drop()
    return refresh_dim_models(warehouse, get_first_snapshot(snapshots))


def deploy_mart(warehouse: Warehouse) -> None:
    """Replace any existing mart with an initial build from staging and create an empty load log."""
    for schema in (MART, AUDIT):
        warehouse.create_schema(schema)
    log_table = warehouse.table(AUDIT, "load_logs")
    for table in (*(warehouse.table(MART, name) for name in MART_LOADS), log_table):
        table.drop()
    dimension_loaders = (restart_price_history, refresh_dim_users, refresh_dim_date)
    run_concurrently(
        warehouse.spark, lambda load_fn: load_fn(warehouse), dimension_loaders
    )
    refresh_fact_messages(warehouse)
    log_table.create(SCHEMAS["load_logs"])


def dim_models_baseline(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and return the model dimension using only the earliest catalogue snapshot."""
    warehouse = stage_from_extracts(
        spark, source_dir, warehouse_dir, ["model_snapshots"]
    )
    restart_price_history(warehouse)
    return warehouse.table(MART, "dim_models").read()


def initial_mart_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deploy the mart and return the type, row count and null count of every stored column."""
    warehouse = stage_from_extracts(spark, source_dir, warehouse_dir)
    deploy_mart(warehouse)
    tables = {name: warehouse.table(MART, name).read() for name in MART_LOADS}
    return describe_columns(
        {**tables, "load_logs": warehouse.table(AUDIT, "load_logs").read()}
    )
