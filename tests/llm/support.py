"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.definitions import load_sql_definition
from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def make_skewed_documents(spark: SparkSession, num_docs: int) -> DataFrame:
    """Create 128-byte documents, 90% of them identical, with a map column and a `_salt` column."""
    doc_id = F.when(F.col("id") % 10 == 1, F.col("id")).otherwise(0)
    return spark.range(num_docs, numPartitions=12).select(
        doc_id.alias("doc_id"),
        F.sha2(doc_id.cast("string"), 512).alias("text"),
        F.create_map(F.lit("origin"), F.lit("web")).alias("tags"),
        F.lit("own").alias("_salt"),
    )


def with_conflicting_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add the given columns, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in column_names})


def collect_column(df: DataFrame, column: str, sort_key: str = "doc_id") -> list:
    """Collect a column's values, ordered by `sort_key`."""
    return df.select(sort_key, column).toArrow().sort_by(sort_key)[column].to_pylist()


def read_sample_table(data_dir: str, table_name: str) -> dict[str, list]:
    """Read a sample table into a dict of columns, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pydict()


def run_reference_sql(data_dir: str, table_name: str, definition: str) -> pa.Table:
    """Run a reference SQL definition in DuckDB against one sample table."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return conn.sql(load_sql_definition(definition)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
