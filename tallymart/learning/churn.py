"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import day_of, midnight
from tallymart.operators.joins import union_by_name
from tallymart.periods import CHURN_CUTOFF
from tallymart.plans.layers import Source, open_layers
from tallymart.reports.engagement import aggregate_conversation_activity
from tallymart.session import materialize

# Users who sent a message within RECENT_DAYS are scored. Churn is CHURN_INACTIVITY_DAYS without one.
RECENT_DAYS = 60
CHURN_INACTIVITY_DAYS = 30

FEATURES = ("days_idle", "days_last_month", "days_month_before")

# Cold-start prior: two synthetic examples, a retained frequent user and a churned one-off user.
# Only added when the training data is missing a class, so that a new service gets sensible scores.
_PRIOR_SQL = f"""
    SELECT * FROM VALUES (1, 15, 15, 0, 1), (60, 0, 1, 1, 1)
    AS prior({", ".join(FEATURES)}, churned, count)
"""


def build_churn_features(
    activity_df: DataFrame, cutoff: date, training_periods: int
) -> DataFrame:
    """Build features for recently active users at `cutoff` (`period` 0) and at earlier cutoffs.

    The earlier cutoffs are `CHURN_INACTIVITY_DAYS` apart, so their `churned` labels are known.
    """
    age = F.col("age")
    periods = F.explode(F.sequence(F.lit(0), F.lit(training_periods)))
    return (
        activity_df.withColumn("period", periods)
        .withColumn(
            "age",
            F.datediff(F.lit(cutoff), "day") - CHURN_INACTIVITY_DAYS * F.col("period"),
        )
        .where(age.between(1 - CHURN_INACTIVITY_DAYS, RECENT_DAYS))
        .groupBy("user_id", "period")
        .agg(
            F.min(F.when(age > 0, age)).alias("days_idle"),
            F.count_if(age.between(1, RECENT_DAYS // 2)).alias("days_last_month"),
            F.count_if(age > RECENT_DAYS // 2).alias("days_month_before"),
            F.bool_and(age > 0).cast("int").alias("churned"),
        )
        .dropna(subset="days_idle")
    )


def _log_features() -> list[Column]:
    return [F.log1p(name) for name in FEATURES]


def fit_churn_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of `churned` on the log-transformed features.

    The features are small day counts, so any number of users aggregates to a few thousand
    weighted samples. Fitting them in a fixed order makes training deterministic.
    """
    samples_df = training_df.groupBy(*FEATURES, "churned").count()
    if training_df.select("churned").distinct().count() < 2:
        samples_df = union_by_name(
            [samples_df, training_df.sparkSession.sql(_PRIOR_SQL)]
        )
    samples_df = samples_df.repartition(1).sortWithinPartitions(samples_df.columns)
    lr = LogisticRegression(labelCol="churned", weightCol="count", regParam=0.01)
    return lr.fit(
        samples_df.withColumn("features", array_to_vector(F.array(*_log_features())))
    )


def churn_risk_scores(
    spark: SparkSession,
    source: Source,
    cutoff: date = CHURN_CUTOFF,
    training_periods: int = 3,
) -> DataFrame:
    """Predict 30-day churn probability for each user active in the 60 days before `cutoff`.

    The model trains on all users at `training_periods` earlier cutoffs, 30 days apart, which
    keeps the training set bounded and recent. Data dated on or after the cutoff is excluded.
    """
    layers = open_layers(spark, source)
    start_date = cutoff - timedelta(
        RECENT_DAYS + CHURN_INACTIVITY_DAYS * training_periods
    )
    sent_at = F.col("created_at")
    messages_df = layers.cleaned("chat_messages").where(
        (sent_at >= midnight(F.lit(start_date))) & (sent_at < midnight(F.lit(cutoff)))
    )
    activity_df = aggregate_conversation_activity(
        messages_df, layers.staged("chat_conversations"), day=day_of(sent_at)
    )
    features_df = materialize(
        build_churn_features(activity_df.dropna().distinct(), cutoff, training_periods)
    )

    model = fit_churn_model(features_df.where(F.col("period") > 0))
    terms = [
        feature * float(coef)
        for feature, coef in zip(_log_features(), model.coefficients)
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    risk = (1 / (1 + F.exp(-log_odds))).alias("churn_risk")
    return features_df.where(F.col("period") == 0).select("user_id", "days_idle", risk)
