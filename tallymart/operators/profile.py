"""Column profiling of stored tables, for auditing the results of a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import union_by_name


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its data type, row count and null count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for column, data_type in df.dtypes
        ]
        return df.agg(F.array(*column_stats).alias("entries")).select(
            F.inline("entries")
        )

    return union_by_name(describe_table(name, df) for name, df in tables.items())


def count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with exact row, null and distinct counts.

    All tables share one shuffle of (column, value) pairs.
    """
    labels = [(name, column) for name, df in tables.items() for column in df.columns]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        values = F.array(*[F.col(column).cast("string") for column in df.columns])
        label = F.col("pos") + labels.index((name, df.columns[0]))
        return df.select(F.posexplode(values)).select(
            label.alias("label"), F.col("col").alias("value"), F.lit(1).alias("rows")
        )

    spark = next(iter(tables.values())).sparkSession
    all_labels = spark.range(len(labels), numPartitions=1).select(
        F.col("id").cast("int").alias("label"), F.lit(0).alias("rows")
    )
    counts = (
        union_by_name(
            [*(unpivot_table(name, df) for name, df in tables.items()), all_labels]
        )
        .groupBy("label", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("label")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    table_names, column_names = (
        F.lit(list(names))[F.col("label")] for names in zip(*labels)
    )
    return counts.select(
        table_names.alias("table_name"),
        column_names.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
    )
