"""Register warehouse tables in the Spark catalog under stable names for SQL clients to query."""

from __future__ import annotations

import re
import uuid

from pyspark.sql.types import StructType

from tallymart.sources.files import Folder
from tallymart.sources.tables import UNDATED, Table, partition_of


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(
    table: Table, database: str, name: str, partition_column: str | None = None
) -> None:
    """Publish the current version of `table` as `database.name` without copying data.

    Creates a view over an external table on the current data directories, so the swap is atomic.
    If `partition_column` is set, filters on it use partition pruning.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database's name may hold letters, digits and _ only: {database}"
        )
    spark, version = table.spark, table.version()
    external_table = f"{database}.{name}__{uuid.uuid4().hex}"
    paths = {
        partition_of(folder): f"{table.path}/{folder}" for folder in version.folders
    }
    empty_dir = Folder(spark, f"{table.path}/empty")
    empty_dir.create()

    def location_clause(path: str | None) -> str:
        return f"LOCATION {_sql_string_literal((Folder(spark, path) if path else empty_dir).address())}"

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    schema_ddl = StructType.fromJson(version.schema).toNullable().toDDL()
    if partition_column is None:
        spark.sql(
            f"CREATE TABLE {external_table} ({schema_ddl}) USING parquet {location_clause(paths.get(''))}"
        )
    else:
        table_clauses = (
            f"PARTITIONED BY ({partition_column} string) {location_clause(None)}"
        )
        spark.sql(
            f"CREATE TABLE {external_table} ({schema_ddl}) USING parquet {table_clauses}"
        )
        literals = {
            value: "null" if value == UNDATED else _sql_string_literal(value)
            for value in paths
        }
        partition_specs = [
            f"PARTITION ({partition_column} = {literals[partition]}) {location_clause(path)}"
            for partition, path in paths.items()
        ]
        if partition_specs:
            spark.sql(f"ALTER TABLE {external_table} ADD {' '.join(partition_specs)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {external_table}"
    )

    # Drop superseded external tables. This removes only catalog metadata, not the data files.
    for entry in spark.catalog.listTables(database, f"{name}__*"):
        is_generated = re.fullmatch(f"{name}__[0-9a-f]{{32}}", entry.name)
        if (
            is_generated
            and entry.tableType == "EXTERNAL"
            and f"{database}.{entry.name}" != external_table
        ):
            spark.sql(f"DROP TABLE {database}.{entry.name}")
