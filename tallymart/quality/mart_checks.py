"""Star schema checks: key uniqueness, referential integrity and price history validity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.times import timestamp_literal, midnight
from tallymart.operators.calendars import cumulative_window
from tallymart.operators.history import IS_CURRENT_COLUMN, END_COLUMN, START_COLUMN
from tallymart.operators.joins import values_to_df, union_by_name
from tallymart.periods import CLOSING_MONTH
from tallymart.plans.dimensions import build_dim_models, build_dim_users
from tallymart.plans.layers import Source, open_layers
from tallymart.sources.schemas import DEDUP_KEYS

FOREIGN_KEYS = ("user_sk", "model_sk", "date_key")


def check_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate key values in retried extracts and in the mart.

    In a valid mart, dimension keys are unique and fact ids repeat only where price versions overlap.
    """
    layers = open_layers(spark, source, newest=True)
    keys_by_table = {
        **{table: layers.raw(table).select(*key) for table, key in DEDUP_KEYS.items()},
        "fact_messages": layers.facts("id"),
        "dim_users": layers.dim_users.select("user_sk"),
        "dim_models": layers.dim_models.select("model_sk"),
        "dim_date": layers.dim_date.select("date_key"),
    }
    keys = union_by_name(
        df.select(
            F.lit(table).alias("table_name"),
            F.concat_ws("|", *[df[c].cast("string") for c in df.columns]).alias(
                "key_value"
            ),
        )
        for table, df in keys_by_table.items()
    )
    counts = keys.groupBy("table_name", "key_value").agg(
        F.count("*").alias("occurrences")
    )
    return counts.where(F.col("occurrences") > 1)


def count_references(
    facts: DataFrame, states: dict[str, dict[str, DataFrame]]
) -> DataFrame:
    """Count the fact rows whose foreign keys are null, orphaned or matched.

    `states` maps each dimension state name to a mapping of key column to dimension. The facts are
    scanned once and matched against all dimensions in a single aggregation by key value.
    """

    def to_key_struct(key: str) -> Column:
        return F.struct(
            F.lit(key).alias("key_column"), F.col(key).cast("string").alias("value")
        )

    fact_keys = facts.select(
        F.inline(F.array(*map(to_key_struct, FOREIGN_KEYS))), F.lit(1).alias("facts")
    )
    dimension_keys = [
        dimension.select(
            F.inline(F.array(to_key_struct(key))), F.lit(True).alias(state)
        )
        for state, dimensions in states.items()
        for key, dimension in dimensions.items()
    ]
    placeholder_rows = values_to_df(facts.sparkSession, "key_column", FOREIGN_KEYS)
    value_counts = (
        union_by_name([fact_keys, *dimension_keys, placeholder_rows])
        .groupBy("key_column", "value")
        .agg(
            F.count("facts").alias("facts"),
            *[F.count(state).alias(state) for state in states],
        )
    )

    def count_facts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("facts")).otherwise(0))

    has_key = F.col("value").isNotNull()
    state_metrics = [
        F.struct(
            F.lit(state).alias("dimension_state"),
            "key_column",
            F.sum("facts").alias("facts"),
            count_facts_where(~has_key).alias("null_keys"),
            count_facts_where(has_key & (F.col(state) == 0)).alias("orphans"),
            count_facts_where(has_key & (F.col(state) > 0)).alias("matched"),
        )
        for state in states
    ]
    metrics_by_key = value_counts.groupBy("key_column").agg(
        F.array(*state_metrics).alias("verdicts")
    )
    return metrics_by_key.select(F.inline("verdicts"))


def check_mart_references(
    spark: SparkSession, source: Source, stale_since: datetime = CLOSING_MONTH
) -> DataFrame:
    """Check the fact table's foreign keys against both current and simulated stale dimensions.

    The stale results count the facts that would be orphaned if dimension loads were skipped from
    `stale_since` onward.
    """
    layers = open_layers(spark, source, newest=True)
    cutoff = timestamp_literal(stale_since)
    stale_users = build_dim_users(
        layers.staged("user_subscriptions").where(F.col("start_time") < cutoff),
        layers.staged("app_reviews"),
        layers.staged("subscription_plans"),
    )
    # Model surrogate keys increase with snapshot date, so excluding later snapshots preserves them.
    stale_models = build_dim_models(
        layers.cleaned("model_snapshots").where(midnight("snapshot_date") < cutoff)
    )
    stale_dates = layers.dim_date.where(midnight("full_date") < cutoff)
    states = {
        "current": dict(
            zip(FOREIGN_KEYS, (layers.dim_users, layers.dim_models, layers.dim_date))
        ),
        "stale": dict(zip(FOREIGN_KEYS, (stale_users, stale_models, stale_dates))),
    }
    return count_references(layers.facts(*FOREIGN_KEYS), states)


def check_version_integrity(dim_models: DataFrame) -> DataFrame:
    """Count current, inverted and overlapping versions per model, and flag valid histories.

    Overlaps are counted with a sweep line over start and end dates rather than a self-join: each
    version overlaps those still open when it starts and any others that start on the same day.
    """
    is_valid_range = (F.col(START_COLUMN) <= F.col(END_COLUMN)).cast("int")
    start_event = F.struct(
        F.unix_date(START_COLUMN).alias("day"), F.lit(1).alias("begins")
    )
    end_event = F.struct(
        (F.unix_date(END_COLUMN) + 1).alias("day"), F.lit(0).alias("begins")
    )
    is_start = F.col("begins")
    boundaries = (
        dim_models.select("*", F.inline(F.array(start_event, end_event)))
        .groupBy("model_id", "day")
        .agg(
            F.sum(is_start).alias("versions"),
            F.count_if((is_start == 1) & (F.col(IS_CURRENT_COLUMN) == 1)).alias(
                "current_versions"
            ),
            F.sum(is_start * is_valid_range).alias("opened"),
            F.sum((1 - is_start) * is_valid_range).alias("closed"),
        )
    )
    opened, depth = F.col("opened"), F.col("depth")
    next_boundary = F.lead("day").over(Window.partitionBy("model_id").orderBy("day"))
    intervals = boundaries.withColumns(
        {
            "depth": F.sum(opened - F.col("closed")).over(
                cumulative_window("day", "model_id")
            ),
            "days": next_boundary - F.col("day"),
        }
    )
    new_overlaps = opened * (depth - opened) + F.shiftright(opened * (opened - 1), 1)
    totals = intervals.groupBy("model_id").agg(
        F.sum("versions").alias("versions"),
        F.sum("current_versions").alias("current_versions"),
        F.sum(F.col("versions") - opened).alias("inverted_versions"),
        F.sum(new_overlaps).alias("overlapping_pairs"),
        F.sum(F.when(depth > 1, F.col("days")).otherwise(0)).alias("overlap_days"),
    )
    violations = F.col("inverted_versions") + F.col("overlapping_pairs")
    return totals.withColumn(
        "is_sound", (F.col("current_versions") == 1) & (violations == 0)
    )


def check_model_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each model has one current price version and no overlapping or inverted ranges."""
    return check_version_integrity(open_layers(spark, source, newest=True).dim_models)
