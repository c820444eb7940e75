"""Dealing records into shards of nearly equal size by sampled splitters, in built-in functions.

Records are ordered by a hash, which also shuffles them for training. Keys are sampled in proportion
to their records' sizes, and quantiles of the sample cut the order into many small ranges. Ranges
that prove overfull are sampled and cut again. A shard is a run of neighbouring ranges, and slots
are numbered range by range, so no task ever sorts a whole shard. All that is collected is a few
keys and one total per range, however many records there are.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymart.llm.expressions import unique_column_name
from tallymart.operators.sizing import shuffle_partitions
from tallymart.session import materialize

_SAMPLES_PER_RANGE = 6
_MAX_SKEW_FACTOR = 2
_HASH_DIGITS = 16
_ROUNDS_WITHOUT_ROW_NUMBERS = 8


def _hex_hash(*values: Column | str) -> Column:
    return F.lpad(F.hex(F.xxhash64(*values)), _HASH_DIGITS, "0")


def _array_literal(values: Sequence[object], kind: str) -> Column:
    """A constant array, sent as one string since thousands of literals are slow to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _range_index(key: Column, splitters: Sequence[str]) -> Column:
    """The number of the last splitter that is not after `key`, by binary search."""
    listed = _array_literal(splitters, "string")
    strides = [1 << power for power in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda low, stride: F.when(
            F.get(listed, low + stride) <= key, low + stride
        ).otherwise(low),
    )


def _collect_range_stats(keys: DataFrame, splitters: Sequence[str]) -> list[Row]:
    """The number of records, their size and the largest one's, for each range that has any."""
    ranges = keys.groupBy(_range_index(F.col("key"), splitters).alias("number")).agg(
        F.count("*").alias("records"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
    )
    return sorted(ranges.collect())


def _subdivide(
    keys: DataFrame, splitters: Sequence[str], target: float, seed: int
) -> list[str]:
    """Add a splitter at every `target` bytes of a size-weighted sample of `keys`."""
    # Row numbers vary with the partitioning, so they count only where nothing else parts a range.
    if seed < _ROUNDS_WITHOUT_ROW_NUMBERS:
        keys = keys.withColumn("key", F.substring("key", 1, 2 * _HASH_DIGITS))
    stride = target / _SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    sample = keys.where(chance * stride < F.col("size")).distinct().collect()
    chosen, weight = set(splitters), 0.0
    for key, size in sorted(sample):
        if weight + max(size, stride) > target:
            # Cut ahead of the key's group, and inside it only if it reaches the next cut too.
            group = key[:_HASH_DIGITS]
            chosen.add(key if group in chosen else group)
            weight = 0.0
        weight += max(size, stride)
    return sorted(chosen)


def _compute_balanced_ranges(
    keys: DataFrame, wanted: int
) -> tuple[list[str], list[Row]]:
    """Splitters, and the measures of their ranges, of which none is overfull."""
    splitters = [""]
    for seed in itertools.count():
        ranges = _collect_range_stats(keys, splitters)
        target = sum(one.size for one in ranges) / wanted
        overfull = {
            one.number
            for one in ranges
            if one.size - one.largest > _MAX_SKEW_FACTOR * target
        }
        if not overfull:
            break
        is_overfull = _array_literal(
            [number in overfull for number in range(len(splitters))], "boolean"
        )
        crowded = keys.where(is_overfull[_range_index(F.col("key"), splitters)])
        splitters = _subdivide(crowded, splitters, target, seed)
    return splitters, ranges


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    size: Column | str,
    group: Column | str,
    id_column: str = "doc_id",
    ranges_per_shard: int = 100,
) -> DataFrame:
    """Add `shard` (from 0) and `slot`, the record's place in its shard, from 0 without gaps.

    A shard's total `size` is off the mean by at most the largest record and `2 / ranges_per_shard`
    of the mean. Records with an equal `group` are neighbours, and share a shard unless the group
    fills more than a range. Unless rows repeat, the result is the same for any partitioning.

    A size that is null or below 1 counts as 1. Null is a group and an id like others. Repeated rows
    get a slot each and may be parted. With fewer records than shards some shards stay empty, and an
    empty table stays empty. Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key, weight, number = (
        unique_column_name(records, stem) for stem in ("_key", "_size", "_range")
    )
    # The row number parts repeated rows. The checkpoint fixes it, should a task be run again.
    order = F.concat(
        _hex_hash(group), _hex_hash(id_column), F.hex(F.monotonically_increasing_id())
    )
    records = materialize(
        records.withColumns(
            {key: order, weight: F.greatest(size, F.lit(1)).cast("long")}
        )
    )
    splitters, ranges = _compute_balanced_ranges(
        records.select(key, weight).toDF("key", "size"),
        max(shards * ranges_per_shard, shuffle_partitions(records)),
    )

    total = sum(one.size for one in ranges)
    before = 0
    filled = Counter()
    shard_of = [0] * len(splitters)
    first_slot = [0] * len(splitters)
    for one in ranges:
        shard = min((2 * before + one.size) * shards // (2 * total), shards - 1)
        shard_of[one.number], first_slot[one.number] = shard, filled[shard]
        before += one.size
        filled[shard] += one.records

    place = F.row_number().over(Window.partitionBy(number).orderBy(key)) - 1
    placed = {
        "shard": _array_literal(shard_of, "int")[F.col(number)],
        "slot": _array_literal(first_slot, "long")[F.col(number)] + place,
    }
    ranged = records.withColumn(number, _range_index(F.col(key), splitters))
    return ranged.withColumns(placed).drop(key, weight, number)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new folder, as Parquet under `shard=N`.

    Each file holds a run of slots in order, and a shard's files follow each other by name.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
