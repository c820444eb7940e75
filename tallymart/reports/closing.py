"""Monitoring jobs evaluated as of the reporting period close, for period-end records.

The underlying jobs default to the current time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tallymart.periods import PERIOD_CLOSE
from tallymart.plans.layers import Source
from tallymart.quality import source_checks
from tallymart.reports import load_health
from tallymart.streaming import tiles


def as_of_period_close(
    job: Callable[..., DataFrame],
) -> Callable[[SparkSession, Source], DataFrame]:
    """Wrap a job so that it runs with `as_of` fixed to `PERIOD_CLOSE`."""

    @wraps(job)
    def wrapper(spark: SparkSession, source: Source) -> DataFrame:
        return job(spark, source, as_of=PERIOD_CLOSE)

    return wrapper


audit_failure_alerts = as_of_period_close(load_health.audit_failure_alerts)
check_freshness = as_of_period_close(source_checks.check_freshness)
tile_new_users = as_of_period_close(tiles.tile_new_users)
tile_paid_subscriptions = as_of_period_close(tiles.tile_paid_subscriptions)
tile_recent_errors = as_of_period_close(tiles.tile_recent_errors)
tile_recent_messages = as_of_period_close(tiles.tile_recent_messages)
tile_user_trend = as_of_period_close(tiles.tile_user_trend)
tile_user_trend_hourly = as_of_period_close(tiles.tile_user_trend_hourly)
