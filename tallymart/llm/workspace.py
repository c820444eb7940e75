"""Storage for the intermediate tables of a multi-step job that survives executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.session import make_unique_path, session_settings

# A step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """A new folder under `spark.checkpoint.dir` that lasts until the end of a `with` block.

    A result that is to outlive the block must be checkpointed inside it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "workspace")
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a Parquet table and return a DataFrame that reads it."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def clear(self) -> None:
        """Delete the workspace directory and all its tables."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
