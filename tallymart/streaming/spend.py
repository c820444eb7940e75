"""Streaming token spend per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymart.functions.amounts import TOTAL_COST_TYPE, bulk_cost
from tallymart.functions.times import HOUR, floor_time
from tallymart.operators.joins import join_versions, union_by_name
from tallymart.operators.latest import latest_per_key
from tallymart.operators.sizing import broadcast_if_small
from tallymart.plans.dimensions import PRICES, build_dim_models
from tallymart.plans.facts import TOKEN_COLUMNS
from tallymart.session import materialize
from tallymart.sources.extracts import Extracts
from tallymart.sources.keyed import DELETED_COLUMN, KeyedTable
from tallymart.sources.schemas import BIGINT, INT, STRING, TIME, columns
from tallymart.sources.warehouse import LIVE, MART, Warehouse
from tallymart.streaming.job import RefreshingJob
from tallymart.streaming.touched import AffectedHours

HOURLY_SPEND_SCHEMA = columns(
    hour_start=TIME,
    model_id=STRING,
    messages=BIGINT,
    unpriced_messages=BIGINT,
    token_cost=TOTAL_COST_TYPE,
)

_SUM_COLUMNS = ("messages", *TOKEN_COLUMNS)
_HOURLY_USAGE_SCHEMA = columns(
    hour_start=TIME, model_id=STRING, **dict.fromkeys(_SUM_COLUMNS, BIGINT)
)
_MESSAGE_USAGE_SCHEMA = columns(
    id=STRING, model_id=STRING, **dict.fromkeys(TOKEN_COLUMNS, INT), hour_start=TIME
)


def hourly_spend(usage: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Compute token cost per `hour_start` and model, using the latest version valid on that day."""
    joined = join_versions(
        usage, dim_models, key="model_id", at="hour_start", whole_day=True
    )
    prompt_cost, completion_cost = map(bulk_cost, TOKEN_COLUMNS, PRICES)
    return latest_per_key(joined, ["hour_start", "model_id"], ["model_sk"]).select(
        "hour_start",
        "model_id",
        "messages",
        F.when(F.isnull("model_sk"), F.col("messages"))
        .otherwise(0)
        .alias("unpriced_messages"),
        (prompt_cost + completion_cost).alias("token_cost"),
    )


class TokenSpend(RefreshingJob):
    """Maintains hourly spend per model, accounting for updates, deletes and price changes.

    The streaming state holds each message's latest change and every hour it has been assigned to.
    A change upserts the message into its current hour and deletes it from the others, and the
    delta is applied to the token totals per hour and model. Spend is computed from those totals:
    for the affected hours after a micro-batch, and for every hour and model when prices change.

    Prices come from the warehouse's model dimension, or from the snapshots until it exists.
    """

    name = "token_spend"

    def writer(self) -> DataStreamWriter:
        self._filed().create(_MESSAGE_USAGE_SCHEMA)
        self._hourly("token_usage").create(_HOURLY_USAGE_SCHEMA)
        self._hourly(self.name).create(HOURLY_SPEND_SCHEMA)
        hour = F.when(F.col("op") != "delete", floor_time("created_at", HOUR))
        latest = F.max(F.struct("lsn", hour.alias("hour"), "model_id", *TOKEN_COLUMNS))
        updates = (
            self.feed.stream("message_changes")
            .groupBy("id")
            .agg(latest.alias("latest"), F.collect_set(hour).alias("hours"))
            .select("id", "latest.*", F.explode("hours").alias("hour_start"))
            .withColumn(DELETED_COLUMN, ~F.col("hour_start").eqNullSafe(F.col("hour")))
        )
        return self.settling(updates.drop("lsn", "hour"), self._absorb)

    def result(self) -> DataFrame:
        return self._hourly(self.name).read()

    def settle(self) -> None:
        spend_table, (checksum, prices) = self._hourly(self.name), self._prices()
        if spend_table.table.mark("prices") != checksum:
            repriced = hourly_spend(self._hourly("token_usage").read(), prices)
            spend_table.upsert(repriced, marks={"prices": checksum})

    def _filed(self) -> KeyedTable:
        return self.keyed_table("messages_by_hour", "hour_start", "id")

    def _hourly(self, name: str) -> KeyedTable:
        return self.keyed_table(name, "hour_start", "model_id")

    def _prices(self) -> tuple[str, DataFrame]:
        """Return the source checksum and price versions, rebuilt only when the checksum changes."""
        dim_table = self.warehouse.table(MART, "dim_models")
        price_cache = self.warehouse.table(LIVE, "prices")
        source = (
            dim_table.read()
            if dim_table.exists()
            else self.feed.read("model_snapshots")
        )
        checksum = str(
            source.agg(F.sum(F.xxhash64("*").cast("decimal(38)"))).first()[0]
        )
        if price_cache.mark("checksum") != checksum:
            versions = source if dim_table.exists() else build_dim_models(source)
            price_cache.replace(versions, marks={"checksum": checksum})
        return checksum, price_cache.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        usage_table = self._hourly("token_usage")
        if not (affected_hours := AffectedHours.of(updates, "hour_start")):
            return
        hour_filter = affected_hours.contain("hour_start")
        # Deltas must be applied exactly once. The other two writes are idempotent.
        if usage_table.table.mark("batch") != batch_id:
            keys = broadcast_if_small(updates.select("hour_start", "id"))
            existing = self._filed().read(
                hour_filter, lambda df: df.join(keys, keys.columns, "semi")
            )
            usage_dfs = [
                usage_table.read(hour_filter),
                _to_usage_deltas(existing, -1),
                _to_usage_deltas(updates[~F.col(DELETED_COLUMN)], 1),
            ]
            sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
            totals = union_by_name(usage_dfs).groupBy(*usage_table.keys).agg(*sums)
            is_empty = F.col("messages") == 0
            usage_table.upsert(
                totals.withColumn(DELETED_COLUMN, is_empty), marks={"batch": batch_id}
            )
        self._filed().upsert(updates)
        spend = hourly_spend(usage_table.read(hour_filter), self._prices()[1])
        self._hourly(self.name).replace_where(hour_filter, spend)


def _to_usage_deltas(messages: DataFrame, sign: int) -> DataFrame:
    """Convert messages to signed deltas for the hourly usage totals."""
    token_deltas = (
        (F.col(name).cast("long") * sign).alias(name) for name in TOKEN_COLUMNS
    )
    return messages.select(
        "hour_start", "model_id", F.lit(sign).alias("messages"), *token_deltas
    )


def stream_token_spend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process available message changes and return the token cost per hour and model."""
    return TokenSpend(
        Extracts(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).catch_up()
