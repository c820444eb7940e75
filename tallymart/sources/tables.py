"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data first, so a failed load loses the table and a job
cannot overwrite its own input. Here each write goes to a new directory, then commits a numbered
manifest listing the table's directories. Readers use the latest manifest, so they see the previous
version until the write commits. Files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.sources.files import Folder, Journal

_DATA_PREFIX = "data-"
_PARTITION = "partition"

# Most of a table's bytes are hexadecimal IDs, which Snappy, Spark's default, cannot compress.
_CODEC = "zstd"

# Partition value for rows with a null timestamp.
UNDATED = "undated"

ProgressMarkers = Mapping[str, Any]


class TableNotFound(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class Version:
    """The manifest for one version of a table.

    `folders` maps each data directory to the row count of the write that created it. `marks` holds
    progress markers, such as the last snapshot loaded, that must commit atomically with the data.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


def partition_of(folder: str) -> str:
    """Return a data directory's partition value, or an empty string if it is unpartitioned."""
    return folder.partition(f"/{_PARTITION}=")[2]


class Table:
    """A versioned table stored at `path`. DataFrame writes return the number of rows written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/_versions")
        self._logging = threading.Lock()

    def version(self, number: int | None = None) -> Version:
        """Return the given version of the table, defaulting to the latest."""
        number = self._versions.last_number() if number is None else number
        return Version(**self._versions.read(number)) if number else Version()

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped."""
        return self.version().schema is not None

    def mark(self, name: str) -> Any:
        """Return a progress marker from the current version, or None if it is not set."""
        return self.version().marks.get(name)

    def rows_written(self) -> int:
        """Sum the row counts of the writes in the current version, without triggering a Spark job.

        Partitions overwritten since are still counted, and rows appended by `log` are not.
        """
        row_counts = {
            name.split("/")[0]: count for name, count in self.version().folders.items()
        }
        return sum(row_counts.values())

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or only the given data directories."""
        current = self.version()
        if current.schema is None:
            raise TableNotFound(f"there is no table at {self.path}")
        schema = StructType.fromJson(current.schema)
        folders = current.folders if folders is None else folders
        if not folders:
            nulls = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.spark.range(0).select(nulls).where(F.lit(False))
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def partition_folders(self, partitions: Collection[str]) -> list[str]:
        """Return the current data directories for the given partitions."""
        return [
            name for name in self.version().folders if partition_of(name) in partitions
        ]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        current = self.version()
        if current.schema is None:
            self._publish(Version(current.number + 1, schema.jsonValue()))

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its data files."""
        current = self.version()
        if current.schema is not None:
            self._publish(Version(current.number + 1))

    def append(self, rows: DataFrame, *, marks: ProgressMarkers | None = None) -> int:
        """Append `rows` to the table."""
        return self.replace(rows, folders=(), marks=marks)

    def log(self, schema: StructType, row: Mapping[str, object]) -> None:
        """Append one row from the driver without a Spark job, so it works even if executors fail."""
        with self._logging:
            current = self.version()
            folders = current.folders or {_DATA_PREFIX + uuid.uuid4().hex: 1}
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_pylist([row], to_arrow_schema(schema)), buffer)
            latest_folder = Folder(self.spark, f"{self.path}/{list(folders)[-1]}")
            latest_folder.put(
                f"{uuid.uuid4().hex}.parquet", buffer.getvalue().to_pybytes()
            )
            if not current.folders:
                self._publish(Version(current.number + 1, schema.jsonValue(), folders))

    def replace(
        self,
        rows: DataFrame,
        *,
        folders: Collection[str] | None = None,
        partition_by: Column | None = None,
        marks: ProgressMarkers | None = None,
    ) -> int:
        """Atomically overwrite the whole table, or only the given data directories, with `rows`.

        `partition_by` must give each row an alphanumeric partition value. Each task writes one file
        per partition value it contains, so cluster the rows first to avoid small files.
        """
        current = self.version()
        replaced = current.folders if folders is None else folders
        retained = {
            name: count
            for name, count in current.folders.items()
            if name not in replaced
        }
        new_folders, count = self._write(rows, partition_by)
        self._publish(
            Version(
                number=current.number + 1,
                schema=rows.schema.jsonValue(),
                folders=retained | dict.fromkeys(new_folders, count),
                marks={**current.marks, **(marks or {})},
            )
        )
        return count

    def unused_folders(self, versions_to_keep: int = 2) -> list[str]:
        """List data directories unreferenced by the latest versions, for a retention job to delete.

        Call only when no write is in progress, as uncommitted data would be reported as unused.
        """
        if versions_to_keep < 1:
            raise ValueError("the current version must be kept")
        latest_version = self.version().number
        retained = range(
            max(latest_version - versions_to_keep, 0) + 1, latest_version + 1
        )
        used = {
            name.split("/")[0]
            for number in retained
            for name in self.version(number).folders
        }
        all_folders = Folder(self.spark, self.path).names(_DATA_PREFIX)
        return [f"{self.path}/{name}" for name in all_folders if name not in used]

    def _write(
        self, rows: DataFrame, partition_by: Column | None
    ) -> tuple[Sequence[str], int]:
        name = _DATA_PREFIX + uuid.uuid4().hex
        target_path = f"{self.path}/{name}"
        observation = Observation()
        count_expr = F.count(F.lit(1)).alias("rows")
        if partition_by is None:
            rows.observe(observation, count_expr).write.parquet(
                target_path, compression=_CODEC
            )
            folders = [name]
        else:
            rows = rows.withColumn(_PARTITION, partition_by)
            writer = rows.observe(observation, count_expr).write.partitionBy(_PARTITION)
            writer.parquet(target_path, compression=_CODEC)
            partitions = Folder(self.spark, target_path).names(f"{_PARTITION}=")
            folders = [f"{name}/{partition}" for partition in partitions]
        row_count = observation.get["rows"]
        return (folders if row_count else []), row_count

    def _publish(self, version: Version) -> None:
        self._versions.add(version.number, asdict(version))
