"""Summary scorecard for the data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.joins import union_by_name
from tallymart.plans.layers import SharedLayers, Source
from tallymart.quality import mart_checks, message_checks, source_checks
from tallymart.sources.extracts import Extracts

# Maps each check to a SQL expression for the number of findings per result row.
FINDING_COUNT_EXPRS = {
    source_checks.check_required_columns: "row_count",
    source_checks.check_source_references: "1",
    source_checks.check_value_domains: "row_count",
    source_checks.check_text_lengths: "too_long",
    source_checks.check_subscription_terms: "1",
    source_checks.check_context_window: "1",
    message_checks.rejected_messages: "1",
    message_checks.unpriced_messages: "1",
    mart_checks.check_duplicate_keys: "1",
    mart_checks.check_mart_references: "if(dimension_state = 'current', orphans, 0)",
    mart_checks.check_model_versions: "if(is_sound, 0, 1)",
}


def quality_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the finding count for each batch data check, for monitoring across nightly runs."""
    if isinstance(source, str):
        source = SharedLayers(Extracts(spark, source))
    return union_by_name(
        check(spark, source).agg(
            F.lit(check.__name__).alias("check_name"),
            F.zeroifnull(F.sum(F.expr(count_expr))).alias("findings"),
        )
        for check, count_expr in FINDING_COUNT_EXPRS.items()
    )
