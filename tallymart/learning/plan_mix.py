"""Plan mix projection using a Markov chain of monthly plan transitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.times import midnight, month_starts
from tallymart.functions.usage import PLAN_TIERS, plan_tier
from tallymart.periods import CLOSING_DAY, PERIOD_START
from tallymart.plans.layers import Source, open_layers

# Indexed by plan tier.
STATES = ("none", *PLAN_TIERS)
_TIERS = range(len(STATES))


def monthly_transitions(subscriptions_df: DataFrame, months: list[date]) -> DataFrame:
    """Return each user's month-to-month transitions from `state` to `following`.

    A user's state is their highest active tier at the start of the month, tracked from their
    first subscription onward. `following` is null for the last month.
    """

    def get_state(month: date) -> Column:
        month_start = midnight(F.lit(month))
        tier = F.when(F.col("end_time") <= month_start, 0).otherwise(F.col("tier"))
        return F.max(F.when(F.col("start_time") <= month_start, tier))

    return (
        subscriptions_df.dropna(subset=["user_id", "start_time"])
        .withColumn("tier", plan_tier("plan_id"))
        .groupBy("user_id")
        .agg(F.array(*map(get_state, months)).alias("states"))
        .select("states", F.posexplode("states").alias("month", "state"))
        .select("state", F.get("states", F.col("month") + 1).alias("following"))
        .dropna(subset="state")
    )


def fit_markov_chain(transitions_df: DataFrame) -> DataFrame:
    """Return one row with current counts per state (`users`) and the transition matrix (`chances`)."""
    state = F.col("state")
    next_state = F.col("following")

    def estimate_probability(src: int, dst: int) -> Column:
        transition_count = F.count_if((state == src) & (next_state == dst))
        probability = F.try_divide(
            transition_count, F.count_if((state == src) & next_state.isNotNull())
        )
        # Treat a state with no observed transitions as absorbing.
        return F.coalesce(probability, F.lit(float(src == dst)))

    counts = [
        F.count_if((state == tier) & next_state.isNull()).cast("double")
        for tier in _TIERS
    ]
    matrix = [
        F.array(*[estimate_probability(src, dst) for dst in _TIERS]) for src in _TIERS
    ]
    return transitions_df.agg(
        F.array(*counts).alias("users"), F.array(*matrix).alias("chances")
    )


def plan_mix_projection(
    spark: SparkSession,
    source: Source,
    after: date = PERIOD_START,
    until: date = CLOSING_DAY,
    months_ahead: int = 12,
) -> DataFrame:
    """Project monthly user counts per plan, assuming constant transition probabilities.

    User states are sampled at each month start between `after` (exclusive) and `until` (inclusive).
    """
    subscriptions_df = open_layers(spark, source).staged("user_subscriptions")
    months = [month for month in month_starts(after, until) if month > after]

    def apply_transition(counts: Column, matrix: Column) -> Column:
        return F.array(
            *[sum(counts[src] * matrix[src][dst] for src in _TIERS) for dst in _TIERS]
        )

    expected = F.aggregate(
        F.array_repeat("chances", "months_ahead"), "users", apply_transition
    )
    users_by_state = F.map_from_arrays(F.lit(list(STATES)), expected)
    return (
        fit_markov_chain(monthly_transitions(subscriptions_df, months))
        .withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months_ahead)))
        )
        .select(
            "months_ahead",
            F.explode(users_by_state).alias("plan_state", "expected_users"),
        )
    )
