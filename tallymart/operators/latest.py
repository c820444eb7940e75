"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by `order` for each value of `keys`.

    Nulls sort first, and null keys form their own group. This uses an aggregate rather than a
    window, so each task shuffles only one row per key, however many it read.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_row")
    )
    return latest.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
