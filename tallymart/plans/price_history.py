"""Alternative views of the model catalogue history that differ from the mart's model dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.calendars import cumulative_window
from tallymart.operators.history import (
    IS_CURRENT_COLUMN,
    END_COLUMN,
    SNAPSHOT_COLUMN,
    START_COLUMN,
    Type2History,
)
from tallymart.operators.latest import latest_per_key
from tallymart.plans.dimensions import (
    MODEL_ATTRIBUTES,
    PRICE_HISTORY,
    filter_versionable_snapshots,
)
from tallymart.plans.facts import COST_COLUMNS, with_prices
from tallymart.plans.layers import Source, open_layers

FULL_HISTORY = Type2History(
    key="model_id", tracked=MODEL_ATTRIBUTES, null_is_change=True
)


def replay_model_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Count the dimension rows that each snapshot would insert and expire if loaded in order."""
    snapshots = open_layers(spark, source).staged("model_snapshots")
    source_counts = snapshots.groupBy(SNAPSHOT_COLUMN).agg(
        F.count("*").alias("source_rows"),
        F.count_if(F.col("updated_at").isNull()).alias("skipped_rows"),
    )
    version_counts = (
        PRICE_HISTORY.versions(filter_versionable_snapshots(snapshots))
        .groupBy(SNAPSHOT_COLUMN)
        .agg(
            F.count_if(F.col("version_no") == 1).alias("new_models"),
            F.count_if(F.col("version_no") > 1).alias("rows_expired"),
            F.count("*").alias("rows_affected"),
        )
    )
    load_stats = source_counts.join(version_counts, SNAPSHOT_COLUMN, "left").fillna(0)
    return load_stats.withColumn(
        "total_versions",
        F.sum("rows_affected").over(cumulative_window(SNAPSHOT_COLUMN)),
    )


def dim_models_null_aware(spark: SparkSession, source: Source) -> DataFrame:
    """Build SCD Type 2 model history with null-safe change detection on all attributes."""
    snapshots = filter_versionable_snapshots(
        open_layers(spark, source).cleaned("model_snapshots")
    )
    versions = FULL_HISTORY.versions(snapshots)
    return versions.select(
        "model_id",
        "version_no",
        *MODEL_ATTRIBUTES,
        START_COLUMN,
        END_COLUMN,
        IS_CURRENT_COLUMN,
    )


def price_messages_whole_day(spark: SparkSession, source: Source) -> DataFrame:
    """Price every message exactly once.

    Unlike in the fact table, a version is valid through the end of its last day, and the latest
    version takes precedence on overlap. One shuffle removes both duplicates and join fan-out.
    """
    layers = open_layers(spark, source)
    priced = with_prices(
        layers.cleaned("chat_messages"), layers.dim_models, whole_day=True
    ).select(
        "id",
        "model_id",
        "created_at",
        "provider",
        START_COLUMN,
        *COST_COLUMNS,
        "model_sk",
    )
    return latest_per_key(priced, ["id"], ["model_sk"]).drop("model_sk")
