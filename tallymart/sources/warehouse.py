"""Warehouse layout: one directory per schema, with one subdirectory per table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallymart.session import make_unique_path
from tallymart.sources.files import Folder, require_plain_path
from tallymart.sources.tables import Table

RAW = "raw"
STAGING = "staging"
MART = "mart"
AUDIT = "audit"
REPORTS = "reports"
LIVE = "live"

BATCH_SCHEMAS = (RAW, STAGING, MART, AUDIT, REPORTS)


class Warehouse:
    """A warehouse stored at `root`, which defaults to a new path in the checkpoint directory.

    If `database` is set, loads publish the mart tables to that database in the Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.database = database
        self.root = (
            make_unique_path(spark, "warehouse")
            if root is None
            else str(root).rstrip("/")
        )
        require_plain_path(self.root)
        self._tables: dict[str, Table] = {}

    def table(self, schema: str, name: str) -> Table:
        """Return a handle to the table `schema.name`, which may not exist yet."""
        path = f"{self.root}/{schema}/{name}"
        return self._tables.get(path) or self._tables.setdefault(
            path, Table(self.spark, path)
        )

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        Folder(self.spark, f"{self.root}/{schema}").create()

    def table_names(self, schema: str) -> list[str]:
        """List the names of the existing tables in `schema`."""
        names = Folder(self.spark, f"{self.root}/{schema}").names()
        return [name for name in names if self.table(schema, name).exists()]

    def register_views(self, *schemas: str) -> None:
        """Register each table's current version as a temporary view named `<schema>_<table>`."""
        for schema in schemas:
            for name in self.table_names(schema):
                self.table(schema, name).read().createOrReplaceTempView(
                    f"{schema}_{name}"
                )
