"""Bloom filter pre-filtering, to avoid shuffling rows that a join or `distinct` cannot affect.

A Bloom filter of bounded size selects candidate rows, and only those go through the exact
operation. The number of keys therefore affects the savings, never the result. The exact operation
must not be a semi or anti join: Spark would push it below the filter and shuffle every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.sizing import can_broadcast
from tallymart.session import materialize

# The filter is at most 8 MB and rejects most non-matching keys up to about 30 million entries.
_BLOCKS = 1 << 18
_WORDS_PER_BLOCK = 4


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BLOCKS))


def _bloom_filter_bits(key: Column) -> list[Column]:
    """Return the key's bit mask for each word of its block. Shift amounts are taken modulo 64."""
    bit_positions = (
        F.shiftrightunsigned(F.xxhash64(key), 58 - 6 * word_index)
        for word_index in range(_WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]


def _split(
    rows: DataFrame, key: Column, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    value = F.col("value").try_cast(rows.select(key).schema[0].dataType)
    words = F.array(*map(F.bit_or, _bloom_filter_bits(value))).alias("_words")
    bloom_filter = materialize(
        wanted.toDF("value").groupBy(_block(value).alias("_block")).agg(words)
    )
    probed = rows.withColumn("_block", _block(key)).join(
        F.broadcast(bloom_filter), "_block", "left"
    )
    may_match = F.isnotnull("_words")
    for word_index, mask in enumerate(_bloom_filter_bits(key)):
        may_match &= F.col("_words")[word_index].bitwiseAND(mask) != 0
    columns = rows.columns
    return probed.where(may_match).select(columns), probed.where(~may_match).select(
        columns
    )


def split_by_bloom_filter(
    rows: DataFrame, key: str, wanted: DataFrame, at_most: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches of `key` in `wanted`.

    `wanted` must have a single column. Both outputs read `rows`, so it should be cheap to compute.
    If it is small enough to broadcast, all rows go to the first output. The rows are counted first,
    unless `at_most` gives an upper bound on the count.
    """
    return (
        (rows, rows.limit(0))
        if can_broadcast(rows, at_most)
        else _split(rows, F.col(key), wanted)
    )


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi join on `key`, shuffling only the matching rows and Bloom filter false positives."""
    wanted = wanted.select(key)
    if can_broadcast(wanted):
        return rows.join(F.broadcast(wanted), key, "semi")
    candidates, _ = _split(rows, F.col(key), wanted)
    return candidates.join(wanted.distinct(), key)


def bloom_anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join on `key`, shuffling only the dropped rows and Bloom filter false positives."""
    excluded = excluded.select(key)
    if can_broadcast(excluded):
        return rows.join(F.broadcast(excluded), key, "anti")
    candidates, unmatched = _split(rows, F.col(key), excluded)
    flagged = candidates.join(
        excluded.distinct().withColumn("_unwanted", F.lit(True)), key, "left"
    )
    return flagged.where(F.isnull("_unwanted")).drop("_unwanted").unionByName(unmatched)


def distinct_rows(rows: DataFrame, key: str, at_most: int | None = None) -> DataFrame:
    """Remove duplicate rows. For rows with a unique `key`, only the key's hash is shuffled.

    `rows` is read three times, so it should be cheap to compute. Counting the rows takes one more
    pass, unless `at_most` gives an upper bound on the count.
    """
    if can_broadcast(rows, at_most):
        return rows.distinct()
    key_hash = F.xxhash64(key)
    duplicate_hashes = rows.groupBy(key_hash).count().where("count > 1").drop("count")
    candidates, unique_rows = _split(rows, key_hash, duplicate_hashes)
    return unique_rows.unionByName(candidates.distinct())
