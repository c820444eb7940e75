"""Dense integer surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.ordered import RANGE_COLUMN, partition_by_range
from tallymart.operators.sizing import is_small_input
from tallymart.session import materialize


def number_rows(
    df: DataFrame, order: Sequence[str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at `first`, sorted by `order` with nulls first.

    A `row_number` window would move every row to one task. Instead the rows are range-partitioned,
    and each partition is numbered independently and offset by the row count of those before it.
    """
    row_id = F.monotonically_increasing_id()
    if is_small_input(df):
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(output_column, row_id + first)
        )

    partitioned = partition_by_range(df, order).sortWithinPartitions(*order)
    partitioned = materialize(partitioned.withColumn(output_column, row_id))
    partition_stats = partitioned.groupBy(RANGE_COLUMN).agg(
        F.count("*").alias("size"), F.min(output_column).alias("lowest")
    )
    rows_before = F.sum("size").over(Window.orderBy(RANGE_COLUMN)) - F.col("size")
    offsets = partition_stats.select(
        RANGE_COLUMN, (rows_before + first - F.col("lowest")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    with_offsets = partitioned.join(F.broadcast(offsets), RANGE_COLUMN)
    return with_offsets.select(
        *df.columns, (F.col(output_column) + F.col("_shift")).alias(output_column)
    )


def next_key(df: DataFrame, key_column: str) -> int:
    """Return the maximum of `key_column` plus one, or 1 if there are no keys."""
    return (df.agg(F.max(key_column)).first()[0] or 0) + 1
