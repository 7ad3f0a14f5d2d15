"""Repricing trips from the tariff in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tariff: flag fall, per mile and per minute, in dollars.
BASE_FARE = Decimal("2.50")
PER_MILE = Decimal("2.75")
PER_MINUTE = Decimal("0.35")

# Widths at which Spark keeps every digit of base x multiplier (38 in all). Values
# that don't fit a width become NULL.
_MILES = "decimal(22,14)"
_MULTIPLIER = "decimal(10,6)"
_AMOUNT = "decimal(24,10)"
_MONEY = "decimal(14,2)"


def as_decimal(value: Column | str, width: str = _AMOUNT) -> Column:
    """A double as the decimal of its shortest text (2.3 for the double nearest 2.3).

    NaN and infinities have no decimal value and become NULL.
    """
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string").try_cast(width)


def reprice_trips(trips: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Recompute fare, surged fare and total, half-up to cents, and compare totals.

    base = 2.50 + 2.75 x miles + 0.35 x minutes (unrounded); the fare is base
    rounded; the surged fare is base x multiplier rounded; the total is the
    surged fare plus tip and tolls, rounded. ``total_matches`` allows one cent.
    """
    minutes = F.col("trip_duration_min").cast("decimal(10,0)")
    base = F.lit(BASE_FARE) + F.lit(PER_MILE) * as_decimal("trip_distance", _MILES) + F.lit(PER_MINUTE) * minutes
    surged = F.round(base * as_decimal("surge_multiplier", _MULTIPLIER), 2)
    total = F.round(surged + as_decimal("tip_amount") + as_decimal("tolls_amount"), 2)
    stored = as_decimal("total_amount")
    matches = F.when(stored.isNotNull() & total.isNotNull(), F.abs(stored - total) <= F.lit(Decimal(tolerance)))
    return trips.select(
        "trip_id",
        F.round(base, 2).try_cast(_MONEY).alias("repriced_fare"),
        surged.try_cast(_MONEY).alias("repriced_surged"),
        total.try_cast(_MONEY).alias("repriced_total"),
        matches.alias("total_matches"),
    )
