"""Helpers for reading and incrementally overwriting tables partitioned by calendar month."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import month_key
from tallymart.operators.joins import union_by_name
from tallymart.operators.sifting import distinct_rows
from tallymart.session import materialize
from tallymart.sources.tables import UNDATED, Table, partition_of


def month_partition(time: str) -> Column:
    """Return the month partition value for a timestamp column, or `UNDATED` for nulls."""
    return F.coalesce(month_key(time), F.lit(UNDATED))


def in_partitions(time: str, partitions: Iterable[str]) -> Column:
    """Return a predicate for timestamps in `partitions`. Use `read_months` to also prune files."""

    def build_predicate(partition: str) -> str:
        if partition == UNDATED:
            return f"{time} IS NULL"
        start = _partition_start_sql(partition)
        return f"{time} >= {start} AND {time} < {start} + INTERVAL 1 MONTH"

    # Spark's SQL parser balances long OR chains, whereas chaining Columns builds a deep tree.
    return F.expr(" OR ".join(map(build_predicate, partitions)) or "false")


def in_or_after_partitions(time: str, partitions: Collection[str]) -> Column:
    """Return a predicate for timestamps in or after the earliest dated month in `partitions`."""
    dated_months = set(partitions) - {UNDATED}
    return F.expr(
        f"{time} >= {_partition_start_sql(min(dated_months))}"
        if dated_months
        else "false"
    )


def _partition_start_sql(partition: str) -> str:
    return f"TIMESTAMP_NTZ '{partition[:4]}-{partition[4:]}-01'"


def cluster_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows by month to avoid small files while still splitting skewed months."""
    rebalanced = rows.withColumn("_month", month_partition("created_at")).hint(
        "rebalance", "_month"
    )
    return rebalanced.drop("_month")


def list_month_partitions(rows: DataFrame) -> list[str]:
    """Return the distinct month partitions of `created_at`, sorted."""
    months = rows.select(month_partition("created_at")).distinct()
    return sorted(month for (month,) in months.collect())


def make_start_month_filter(partitions: Iterable[str]) -> Callable[[str], bool]:
    """Return a filter that accepts dated months from the earliest one in `partitions` onward."""
    start_month = min(set(partitions) - {UNDATED}, default=None)
    return (
        lambda month: start_month is not None
        and month != UNDATED
        and month >= start_month
    )


def read_months(table: Table, month_filter: Callable[[str], bool]) -> DataFrame:
    """Read a table, pruning the month partitions rejected by `month_filter`.

    Unpartitioned data is read in full, so the result may include rows from other months.
    """
    folder_months = {folder: partition_of(folder) for folder in table.version().folders}
    return table.read(
        [
            folder
            for folder, month in folder_months.items()
            if not month or month_filter(month)
        ]
    )


def read_first_and_last_month(table: Table) -> DataFrame:
    """Read the earliest and latest dated partitions of a month-partitioned table."""
    dated_months = sorted(set(map(partition_of, table.version().folders)) - {UNDATED})
    return table.read(table.partition_folders(dated_months[:1] + dated_months[-1:]))


def _row_hash(columns: Collection[str]) -> Column:
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = union_by_name(
        [before.withColumn("_side", F.lit(1)), after.withColumn("_side", F.lit(2))]
    )
    return combined.groupBy(before.columns).agg(
        (F.bit_or("_side") != 3).alias("_differs")
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, ignoring duplicates."""
    return _compare_rows(before, after).where("_differs").drop("_differs")


def find_changed_months(before: DataFrame, after: DataFrame) -> list[str]:
    """Return the month partitions that contain changed rows (see `find_changed_rows`).

    Row hashes are compared first. A hash found on only one side proves that its month changed, so
    full rows are shuffled only for the remaining months, to rule out hash collisions.
    """
    hash_columns = month_partition("created_at").alias("month"), _row_hash(
        before.columns
    ).alias("hash")
    hash_diff = _compare_rows(before.select(*hash_columns), after.select(*hash_columns))
    differs_by_month = dict(
        hash_diff.groupBy("month").agg(F.bool_or("_differs")).collect()
    )
    changed_months = [month for month in differs_by_month if differs_by_month[month]]
    if unverified_months := differs_by_month.keys() - changed_months:
        predicate = in_partitions("created_at", unverified_months)
        changed_months += list_month_partitions(
            find_changed_rows(before.where(predicate), after.where(predicate))
        )
    return sorted(changed_months)


def read_rewritten_since(table: Table, number: int) -> tuple[DataFrame, DataFrame]:
    """Read version `number` and the current version of a table, skipping folders they share."""
    old_folders = table.version(number).folders.keys()
    new_folders = table.version().folders.keys()
    return table.read(old_folders - new_folders), table.read(new_folders - old_folders)


def read_changes_since(table: Table, number: int) -> DataFrame:
    """Return rows added or removed since version `number`, without reading unchanged folders."""
    return find_changed_rows(*read_rewritten_since(table, number))


def restage_changed_months(table: Table, rows: DataFrame) -> list[str]:
    """Sync `table` with the deduplicated `rows`, overwriting only changed months, and return those.

    The first pass computes a checksum per month without shuffling full rows. Duplicate deliveries
    also change a checksum, so mismatched months are then compared row by row. A second pass
    materializes those months to avoid rescanning all of `rows` for the comparison and the write.
    """
    checksum = F.sum(_row_hash(rows.columns).cast("decimal(38)")).cast("string")
    checksums = dict(
        rows.groupBy(month_partition("created_at")).agg(checksum).collect()
    )
    if table.exists() and all(map(partition_of, table.version().folders)):
        stored_checksums = (table.version().folders and table.mark("checksums")) or {}
        candidate_months = {
            month for month, _ in checksums.items() ^ stored_checksums.items()
        }
        existing = table.read(table.partition_folders(candidate_months))
        rows = materialize(rows.where(in_partitions("created_at", candidate_months)))
        changed_months = find_changed_months(existing, rows)
        rows = rows.where(in_partitions("created_at", changed_months))
        folders_to_replace = table.partition_folders(changed_months)
    else:
        changed_months = sorted(checksums)
        folders_to_replace = None
    table.replace(
        cluster_by_month(distinct_rows(rows, "id")),
        folders=folders_to_replace,
        partition_by=month_partition("created_at"),
        marks={"checksums": checksums},
    )
    return changed_months
