"""Operators on time intervals: gaps-and-islands merging and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import DAY, timestamp_literal, interval_literal
from tallymart.operators.joins import lookup, union_by_name
from tallymart.operators.ordered import OrderedWindow
from tallymart.session import materialize


def number_islands(
    intervals: OrderedWindow, start: str, end: Column, output_column: str
) -> DataFrame:
    """Number each group's islands of overlapping or adjacent intervals from 1, in time order.

    `intervals` must be ordered by `start` and then by a tiebreaker.
    """
    starts_island = F.coalesce(F.col(start) > F.col("_reach"), F.lit(True)).cast("int")
    with_max_end = intervals.with_earlier(_reach=(F.max, end))
    with_island_count = with_max_end.with_earlier(
        _opened=(F.sum, starts_island)
    ).result()
    return with_island_count.withColumn(
        output_column, F.zeroifnull("_opened") + starts_island
    ).drop("_reach", "_opened")


class ActiveTermLookup:
    """Looks up the `value` of the term that was active for a `key` at a point in time.

    `terms` has `key`, `value`, `id`, `start_time` and `end_time`. A term is active from its start
    (inclusive) to its end (exclusive, open-ended if null). If several are active, the latest start
    takes precedence, then the greatest id.

    For a key with at most `few` terms, the terms are collected into an array and scanned. On skewed
    keys that would compare every event with every term, so those are resolved on a sorted timeline.
    """

    # The column that `attach` adds and `resolve` needs.
    COLUMN = "_terms"

    def __init__(self, terms: DataFrame, *, key: str, value: str, few: int = 64):
        self._key, self._value = key, value
        end = F.coalesce(
            "end_time", timestamp_literal(datetime.max) + interval_literal(DAY)
        )
        terms = terms.where(F.isnotnull(key) & (F.col("start_time") < end)).select(
            key,
            F.struct("start_time", "id", end.alias("end_time"), value).alias("term"),
        )
        skewed_keys = terms.groupBy(key).count().where(F.col("count") > few)
        self._crowded_terms = None
        if not skewed_keys.isEmpty():
            terms = lookup(terms, materialize(skewed_keys), key)
            self._crowded_terms = terms.dropna(subset="count")
            # An empty array marks a skewed key.
            terms = terms.withColumn("term", F.when(F.isnull("count"), F.col("term")))
        terms_by_priority = F.sort_array(F.collect_list("term"), asc=False)
        term_array = F.transform(terms_by_priority, lambda term: term.dropFields("id"))
        self._lists = terms.groupBy(key).agg(term_array.alias(self.COLUMN))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add `COLUMN` to the events, or to a smaller table from which they inherit their key."""
        return lookup(df, self._lists, self._key)

    def resolve(self, events: DataFrame, at: str) -> DataFrame:
        """Add the value of the term active at each event's time `at`, or null if there is none."""
        terms, event_time = F.col(self.COLUMN), F.col(at)
        active_terms = F.filter(
            terms,
            lambda term: (term["start_time"] <= event_time)
            & (event_time < term["end_time"]),
        )
        new_columns = {
            self._value: F.get(active_terms, 0)[self._value],
            "_listed": F.array_size(terms),
        }
        events = events.withColumns(new_columns).drop(self.COLUMN)
        if self._crowded_terms is None:
            return events.drop("_listed")

        events = materialize(events)
        is_skewed = F.col("_listed").eqNullSafe(0)
        resolved_skewed = self._follow_timeline(events.where(is_skewed), at)
        return union_by_name([events.where(~is_skewed), resolved_skewed]).drop(
            "_listed"
        )

    def _follow_timeline(self, events: DataFrame, at: str) -> DataFrame:
        key, value = self._key, self._value
        changes = _resolve_terms_at_boundaries(self._crowded_terms, key).select(
            key, F.col("edge").alias(at), F.col("step").alias("_step"), f"term.{value}"
        )
        # An event's `_step` only spreads events with the same timestamp across range partitions.
        # Changes at that timestamp sort before them.
        events = events.withColumns(
            {"_event": F.lit(True), "_step": F.spark_partition_id()}
        )
        combined = union_by_name([events, materialize(changes)])
        timeline = OrderedWindow.split(combined, [key], [at, "_event", "_step"])
        resolved = timeline.with_previous(
            "_change", value, among=F.isnull("_event")
        ).result()
        resolved = resolved.where("_event").withColumn(value, F.col(f"_change.{value}"))
        return resolved.drop("_event", "_step", "_change")


def _resolve_terms_at_boundaries(terms: DataFrame, key: str) -> DataFrame:
    """For each term start and end, return the term that applies until the key's next boundary.

    A key's boundaries are numbered in time order, so each term covers a range of steps. As in a
    segment tree, a range is covered by at most two aligned blocks of each power-of-two size. Each
    block keeps its highest-priority term, and each step takes the highest-priority term among the
    blocks that contain it. This produces O(n log n) rows.
    """

    def explode_levels(size: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))

    def get_block_index(step: Column) -> Column:
        return F.call_function("shiftright", step, F.col("level"))

    boundary = F.explode(F.array("term.start_time", "term.end_time")).alias("edge")
    boundaries = OrderedWindow.split(
        terms.select(key, "term", boundary), [key], ["edge", "term"]
    )
    boundaries = boundaries.with_earlier(step=(F.sum, F.lit(1))).result()
    boundaries = materialize(boundaries.withColumn("step", F.zeroifnull("step") + 1))

    step_ranges = boundaries.groupBy(key, "term").agg(
        F.min("step").alias("low"), F.max("step").alias("high")
    )
    first_block = get_block_index(F.col("low") - 1) + 1
    last_block = get_block_index(F.col("high")) - 1
    node = F.concat_ws(":", "level", "block", key).alias("node")
    top_term_per_block = (
        step_ranges.withColumn("level", explode_levels(F.col("high") - F.col("low")))
        .where(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy(node)
        .agg(F.max("term").alias("term"))
    )
    ancestor_blocks = (
        boundaries.withColumn("level", explode_levels(F.col("step")))
        .withColumn("block", get_block_index(F.col("step")))
        .select(key, "edge", "step", node)
    )
    candidates = lookup(ancestor_blocks, top_term_per_block, "node")
    return candidates.groupBy(key, "edge", "step").agg(F.max("term").alias("term"))
