"""Row-level business rules for messages and subscriptions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# All plans in ascending price order, and the paid subset.
PLAN_TIERS = ("plan_free", "plan_basic", "plan_ultra")
PAID_PLANS = ("plan_basic", "plan_ultra")

# Valid review ratings.
RATINGS = ("1", "2", "3", "4", "5")

# An alert fires when the error count within one window exceeds the threshold.
ALERT_THRESHOLD = 100
ALERT_WINDOW = timedelta(minutes=10)


def has_log_content(log_col: str) -> Column:
    """Return whether a log contains anything besides spaces, tabs and newlines. Never null."""
    return F.coalesce(F.btrim(log_col, F.lit(" \t\r\n")) != "", F.lit(False))


def is_consistent() -> Column:
    """Return whether `completion_tokens` is 0 for an error or positive for a successful message."""
    completion_tokens = F.col("completion_tokens")
    return F.when(F.col("is_error"), completion_tokens == 0).when(
        ~F.col("is_error"), completion_tokens > 0
    )


def total_tokens() -> Column:
    """Return recorded prompt plus completion tokens as a long, treating nulls as 0."""
    return F.zeroifnull("prompt_tokens").cast("long") + F.zeroifnull(
        "completion_tokens"
    )


def consumed_tokens() -> Column:
    """Return prompt plus completion tokens as a long, treating null or negative counts as 0."""
    zero = F.lit(0).cast("long")
    return F.greatest("prompt_tokens", zero) + F.greatest("completion_tokens", zero)


def rating_value(rating_col: str) -> Column:
    """Cast a rating to an integer, returning null unless it exactly matches one of `RATINGS`."""
    return F.when(F.col(rating_col).isin(*RATINGS), F.col(rating_col).try_cast("int"))


def is_paid_plan() -> Column:
    """Return whether `plan_id` is a paid plan."""
    return F.col("plan_id").isin(*PAID_PLANS)


def plan_tier(plan_col: str) -> Column:
    """Return a plan's 1-based position in `PLAN_TIERS`, or 0 if it is unknown or null."""
    return F.zeroifnull(
        F.array_position(F.lit(list(PLAN_TIERS)), F.col(plan_col))
    ).cast("int")
