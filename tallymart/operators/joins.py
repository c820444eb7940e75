"""Many-to-one lookup joins and point-in-time joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.times import day_of, midnight
from tallymart.operators.sizing import (
    broadcast_if_small,
    find_skewed_keys,
    is_small_input,
)

_BUCKET_DAYS = 32
_SALTS_PER_TASK = 8


def _salt_count(rows: DataFrame, key: str) -> Column:
    """Return the salt count for each value of `key`: a power of two scaled to its frequency."""
    keys_by_salt_count = defaultdict(list)
    for value, load in find_skewed_keys(rows, key):
        keys_by_salt_count[2 ** math.ceil(math.log2(load * _SALTS_PER_TASK))].append(
            value
        )
    num_salts = F.lit(1)
    for count, values in keys_by_salt_count.items():
        num_salts = F.when(F.col(key).isin(values), count).otherwise(num_salts)
    return num_salts


def salted_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "left",
    *,
    like: DataFrame | None = None,
    dealt_by: str = "*",
) -> DataFrame:
    """Join `rows` to `parents`, which has one row per `key`, using salting to handle skew.

    Null keys and keys that would fill half a task are salted: their rows are distributed over many
    tasks, and the parent is replicated to each. Detecting skew takes a pass over the join key, so
    if `rows` is expensive to compute, pass its source table as `like`. The salt is a hash of all
    columns, or of the column `dealt_by` when others, such as maps, cannot be hashed.
    """
    num_salts = _salt_count(rows if like is None else like, key)
    salt_column = "_salt"
    while salt_column in map(str.lower, rows.columns + parents.columns):
        salt_column += "_"
    # The hash is deterministic across task retries, and the partition ID spreads duplicate rows.
    row_hash = F.hash(F.spark_partition_id(), dealt_by)
    salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        rows.withColumn(salt_column, salt)
        .join(parents.withColumn(salt_column, exploded_salts), [key, salt_column], how)
        .drop(salt_column)
    )


def lookup(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if `parents` is small enough, and a `salted_join` otherwise."""
    if is_small_input(parents):
        return rows.join(F.broadcast(parents), key, how)
    return salted_join(rows, parents, key, how, like=like)


def clustered_lookup(
    rows: DataFrame, parents: DataFrame, key: str, *, by: Column, like: DataFrame
) -> DataFrame:
    """Run a left `lookup` and cluster the result on `by`, shuffling `rows` only once.

    A join would partition the rows by `key` alone. Here they are range-partitioned on `by`, and
    each parent is replicated to every cluster that references it, salted as in `salted_join`. Those
    clusters are taken from `like`, which must contain every (`key`, `by`) pair in `rows`.
    """
    clustered = rows.withColumn("_cluster", by)
    if is_small_input(parents):
        return (
            lookup(clustered, parents, key)
            .hint("rebalance", "_cluster")
            .drop("_cluster")
        )
    num_salts = _salt_count(like, key)
    row_hash = F.hash(F.spark_partition_id(), "*")
    key_clusters = like.select(key, by.alias("_cluster")).distinct()
    replicated_parents = key_clusters.join(parents, key).select(
        key,
        "_cluster",
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        F.struct(*parents.drop(key).columns).alias("_parent"),
    )
    salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    matches = F.collect_list("_parent").over(
        Window.partitionBy(key, "_cluster", "_salt")
    )
    return (
        union_by_name([clustered.withColumn("_salt", salt), replicated_parents])
        .repartitionByRange("_cluster", key, "_salt")
        .withColumn("_matches", matches)
        .where(F.isnull("_parent"))
        .select(key, *rows.drop(key).columns, F.inline_outer("_matches"))
    )


def _date_bucket(day: Column) -> Column:
    # Open-ended versions run to the year 9999, so all future dates share today's bucket.
    return F.floor(F.unix_date(F.least(day, F.current_date())) / _BUCKET_DAYS)


def join_versions(
    events: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    start: str = "effective_start_date",
    end: str = "effective_end_date",
    whole_day: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join each event to the versions of its `key` that are valid at its time `at`.

    A version is valid from 00:00 on its `start` date to 00:00 on its `end` date, both inclusive,
    or through the whole of the end date if `whole_day` is set. Overlapping versions all match.

    Versions are exploded into each 32-day bucket they overlap, so an event is compared only with
    the few versions in its own bucket rather than the key's whole history.
    """
    start_date, end_date = F.col(start), F.col(end)
    bucketed_versions = (
        versions.where(start_date <= end_date)
        .withColumnRenamed(key, "_key")
        .withColumns({"_from": midnight(start_date), "_to": midnight(end_date)})
        .withColumn(
            "_bucket",
            F.explode(F.sequence(_date_bucket(start_date), _date_bucket(end_date))),
        )
    )
    event_time = midnight(day_of(at)) if whole_day else F.col(at)
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (_date_bucket(day_of(at)) == F.col("_bucket"))
        & event_time.between(F.col("_from"), F.col("_to"))
    )
    joined = events.join(broadcast_if_small(bucketed_versions), join_condition, how)
    return joined.drop("_key", "_from", "_to", "_bucket")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def values_to_df(
    spark: SparkSession, column_name: str, values: Iterable[object]
) -> DataFrame:
    """Build a one-column DataFrame of a few literals, for groups that must appear even if empty."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column_name)
    )
