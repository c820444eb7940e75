"""Column expressions for exact decimal costs and percentages.

Spark silently reduces the scale when a decimal result needs more than 38 digits of precision, so
inputs are cast to a fixed precision first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(18, 6)
COST_TYPE = DecimalType(34, 11)
TOTAL_COST_TYPE = DecimalType(38, 11)


def _price_per_token(price_per_1k: str) -> Column:
    return (F.col(price_per_1k).cast(PRICE_TYPE) * F.lit(Decimal("0.001"))).cast(
        DecimalType(18, 9)
    )


def token_cost(tokens: str, price_per_1k: str) -> Column:
    """Return the cost of a message's tokens, or null if the count or price is null."""
    return (F.col(tokens).cast("int") * _price_per_token(price_per_1k)).cast(COST_TYPE)


def bulk_cost(tokens: str, price_per_1k: str) -> Column:
    """Return the cost of an aggregated token count, or 0 if null. Adding two results is exact."""
    cost = F.col(tokens).cast(DecimalType(19, 0)) * _price_per_token(price_per_1k)
    return F.zeroifnull(cost).cast(DecimalType(37, 11))


def message_cost() -> Column:
    """Return a fact row's prompt cost plus completion cost, treating nulls as 0."""
    return F.zeroifnull("prompt_token_prices") + F.zeroifnull("completion_token_prices")


def total_cost(cost: Column | str) -> Column:
    """Return the sum of `cost`, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(cost)).cast(TOTAL_COST_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if `denominator` is 0 or null."""
    return F.try_divide(100 * numerator.cast("double"), denominator.cast("double"))
