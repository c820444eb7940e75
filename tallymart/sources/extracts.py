"""Parquet extracts of the source tables, each a file or directory named `<table>.parquet`.

Directories are read recursively, without partition discovery.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymart.sources.files import require_plain_path
from tallymart.sources.schemas import SCHEMAS, SchemaMismatch, require_columns

# Maximum micro-batch size when processing a backlog. Each batch is committed before the next.
BATCH_BYTES = 16 << 30

# An extreme value per type, chosen so that Parquet min/max statistics skip almost every file.
_SENTINEL_VALUES = {
    "boolean": "true",
    "date": "DATE '9999-12-30'",
    "decimal": "999999999999",
    "integer": "-2147483647",
    "long": "-9223372036854775807",
    "string": "'\U0010ffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
}


@dataclass(frozen=True)
class Extracts:
    """Reader for a directory of extracts. `batch_bytes` caps the input size of a micro-batch."""

    spark: SparkSession
    folder: str
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        require_plain_path(str(self.folder))

    def path(self, table: str) -> str:
        """Return the path of the extract for `table`."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read `table` with its declared schema. Does not trigger a Spark job."""
        reader = self.spark.read.schema(SCHEMAS[table])
        return reader.parquet(self.path(table), recursiveFileLookup=True)

    def read_checked(self, table: str) -> DataFrame:
        """Like `read`, but raise if any file has a missing column or a type mismatch."""
        df = self.read(table)
        files = df.inputFiles()
        for path in self._doubtful(table) if len(files) > 1 else [self.path(table)]:
            require_columns(table, self._schema_at(path), SCHEMAS[table])
        return df

    def _schema_at(self, path: str) -> StructType:
        """Return the merged schema of all files under `path`. Executors read the footers."""
        try:
            return self.spark.read.parquet(
                path, recursiveFileLookup=True, mergeSchema=True
            ).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatch(
                f"the files in {path} disagree on a column's type"
            ) from error

    def _doubtful(self, table: str) -> Iterator[str]:
        """Yield the paths to validate: the extract root, then each file that may lack a column.

        Missing columns default to sentinel values, and the files are filtered for those values.
        Parquet statistics skip the valid files, so the executors read mostly footers.
        """
        yield self.path(table)
        probe_schema, predicates = StructType(), []
        for field in SCHEMAS[table]:
            dtype = field.dataType
            sentinel = (
                f"CAST({_SENTINEL_VALUES[dtype.typeName()]} AS {dtype.simpleString()})"
            )
            probe_schema.add(field.name, dtype, metadata={"EXISTS_DEFAULT": sentinel})
            predicates.append(f"{field.name} = {sentinel}")
        df = self.spark.read.schema(probe_schema).parquet(
            self.path(table), recursiveFileLookup=True
        )
        candidate_files = (
            df.where(" OR ".join(predicates)).select("_metadata.file_path").distinct()
        )
        for row in candidate_files.collect():
            yield unquote(row.file_path)

    def stream(self, table: str) -> DataFrame:
        """Read `table` as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.options(
            maxFileAge="36500d", maxBytesPerTrigger=self.batch_bytes
        )
        # A literal streaming source path must be a directory, but a glob also matches a file.
        return reader.parquet(self.path(f"{{{table}}}"), recursiveFileLookup=True)
