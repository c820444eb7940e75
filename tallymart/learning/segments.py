"""Usage-based user segmentation to inform plan limits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import day_of
from tallymart.functions.usage import consumed_tokens
from tallymart.plans.facts import TOKEN_COLUMNS
from tallymart.plans.layers import Source, open_layers
from tallymart.session import run_concurrently, materialize

USAGE_FEATURES = ("messages", "active_days", "avg_tokens")


def build_usage_features(messages_df: DataFrame) -> DataFrame:
    """Compute each user's message count, active days and average tokens per message."""
    return (
        messages_df.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(day_of("created_at")).alias("active_days"),
            (F.sum(consumed_tokens()) / F.count("*")).alias("avg_tokens"),
        )
    )


def standardise_features(usage_df: DataFrame) -> Column | None:
    """Return a vector of z-scores of the log-transformed features, or None if none of them vary."""
    log_cols = [F.log1p(name) for name in USAGE_FEATURES]
    stddevs = [F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols]
    stats = usage_df.agg(*map(F.array, map(F.avg, log_cols), stddevs)).first()
    if not any(stddev for _, stddev in stats):
        return None
    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return array_to_vector(F.array(*z_scores))


def fit_segments(features_df: DataFrame, segments: int, n_init: int = 3) -> KMeansModel:
    """Return the lowest-cost of `n_init` k-means fits, as one run can hit a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=segments, seed=seed, initSteps=3, tol=0.005, maxIter=100)
        # The block solver, which Spark may select automatically, fails on fewer than three points.
        return kmeans.setSolver("row").setPredictionCol("segment").fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit, range(n_init)).values()
    return min(models, key=lambda model: model.summary.trainingCost)


def user_usage_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Cluster users by usage features with k-means and return each user's segment."""
    usage_df = build_usage_features(
        open_layers(spark, source).attributed(*TOKEN_COLUMNS)
    )
    # Centroid initialisation samples rows by position, so sort them for reproducible results.
    usage_df = materialize(usage_df.sortWithinPartitions("user_id"))
    feature_vector = standardise_features(usage_df)
    if feature_vector is None:
        return usage_df.withColumn("segment", F.lit(0))
    features_df = usage_df.withColumn("features", feature_vector)
    return fit_segments(features_df, segments).transform(features_df).drop("features")
