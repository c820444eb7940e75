"""Size and skew checks for choosing between a cheap plan and one that scales to any input.

These checks affect only the execution plan, never the result. Both thresholds are session configs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.session import materialize

SMALL_INPUT_BYTES = "spark.tallymart.smallInputBytes"
BROADCAST_ROWS = "spark.tallymart.broadcastRows"

_DEFAULTS = {SMALL_INPUT_BYTES: 2 << 20, BROADCAST_ROWS: 200_000}

# Target sample size and minimum sampling fraction for estimating key frequencies.
_SAMPLE_BYTES = 8 << 20
_MIN_SAMPLE_FRACTION = 0.001


def _get_threshold(rows: DataFrame, config_key: str) -> int:
    return int(rows.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def _input_bytes(rows: DataFrame) -> int:
    """Return the total input file size without running a job. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input file size is too small to be worth distributing."""
    return _input_bytes(rows) <= _get_threshold(rows, SMALL_INPUT_BYTES)


def can_broadcast(rows: DataFrame, max_row_count: int | None = None) -> bool:
    """Return whether `rows` is small enough to broadcast, based on input size or row count.

    Counting requires a scan. Pass a tight upper bound as `max_row_count` to skip it.
    """
    if is_small_input(rows):
        return True
    return (rows.count() if max_row_count is None else max_row_count) <= _get_threshold(
        rows, BROADCAST_ROWS
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if can_broadcast(rows) else rows


def narrowed(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter `rows` by the join keys in `wanted`. The result may still include unmatched rows.

    With few keys, unmatched rows are dropped at scan time so the downstream join does not shuffle
    the whole table. With many keys, much of the table is needed anyway, so it is left unfiltered.
    """
    if is_small_input(rows):
        return rows
    # An approximate count shuffles no keys and rules out most cases before the exact count.
    approx_key_count = wanted.agg(F.approx_count_distinct(F.xxhash64("*")))
    if not is_small_input(wanted) and approx_key_count.first()[0] > _get_threshold(
        rows, BROADCAST_ROWS
    ):
        return rows
    keys = broadcast_if_small(materialize(wanted.distinct()))
    return rows.join(keys, keys.columns, "left_semi").select(rows.columns)


def _sample(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / (_input_bytes(rows) or 1))
    )
    return rows.select(*keys).sample(fraction, seed=1)


def find_skewed_keys(rows: DataFrame, key: str) -> list[tuple[object, float]]:
    """Return (value, load) for each non-null value of `key` with an estimated load of at least 0.5.

    Load is the value's row count relative to the average shuffle partition, so the result has at
    most twice as many entries as there are shuffle partitions.
    """
    num_partitions = shuffle_partitions(rows)
    key_counts = (
        _sample(rows, [key]).toDF("value").rollup("value").count().where("count > 1")
    )
    # The rollup's grand total sorts first.
    top_counts = key_counts.orderBy(F.desc("count")).head(2 * num_partitions + 2)
    loads = (
        (value, count * num_partitions / top_counts[0]["count"])
        for value, count in top_counts
    )
    return [(value, load) for value, load in loads if value is not None and load >= 0.5]


def has_skewed_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any `keys` group exceeds 1.5 times the average shuffle partition size."""
    if is_small_input(rows):
        return False
    is_skewed = F.max("count") > 1.5 * F.sum("count") / shuffle_partitions(rows)
    return bool(_sample(rows, keys).groupBy(*keys).count().agg(is_skewed).first()[0])
