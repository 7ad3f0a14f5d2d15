"""When the revenue of a day is final, while late trips and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormfare.functions.measures import exact_sum
from stormfare.operators.dedup import latest_by_key
from stormfare.operators.silver import add_pickup_time, valid_trips

DAYS = 14


def trip_versions(bronze: DataFrame) -> DataFrame:
    """Each copy of a trip that was the latest valid one at the end of some day, and for which days.

    ``known_from`` is the day it arrived, ``known_until`` the day a newer copy replaced it
    (NULL if none did). Copies are newer by topic position. Only the newest copy of each
    day is ranked, so that a trip sent over and over has one row a day.
    """
    arrived = valid_trips(add_pickup_time(bronze)).select(
        "trip_id", "kafka_offset", "kafka_partition", "pickup_date", "total_amount", F.to_date("kafka_ts").alias("known_from")
    )
    daily = latest_by_key(arrived, ["trip_id", "known_from"], [F.col("kafka_offset").desc(), F.col("kafka_partition").desc()])
    position = F.struct("kafka_offset", "kafka_partition")
    in_time = Window.partitionBy("trip_id").orderBy("known_from")
    newest = F.max(position).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    # A message that arrives late on an earlier position never becomes the latest.
    counted = daily.withColumn("newest", newest).where(F.col("newest").isNull() | (position > F.col("newest"))).drop("newest")
    return counted.withColumn("known_until", F.lead("known_from").over(in_time))


def revenue_settlement(bronze: DataFrame, days: int = DAYS) -> DataFrame:
    """Trips and revenue of each pickup date as known at the end of that day and of the ``days`` after it.

    ``settled`` is the share of the final revenue; corrections can take it above 1.
    """
    final = days + 1
    first = F.greatest(F.datediff("known_from", "pickup_date"), F.lit(0))
    last = F.least(F.coalesce(F.datediff("known_until", "pickup_date") - 1, F.lit(days)), F.lit(days))
    during = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    known = F.when(F.col("known_until").isNull(), F.array_append(during, F.lit(final))).otherwise(during)
    states = (
        trip_versions(bronze).where(F.col("pickup_date").isNotNull())
        .select("pickup_date", "total_amount", F.explode(known).alias("days_after"))
        .groupBy("pickup_date", "days_after")
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))
    )
    at_last = F.max(F.when(F.col("days_after") == final, F.col("revenue"))).over(Window.partitionBy("pickup_date"))
    with_final = states.withColumn("final_revenue", at_last).where(F.col("days_after") < final)
    settled = F.when(F.col("final_revenue") != 0, F.col("revenue") / F.col("final_revenue"))
    return with_final.select("pickup_date", "days_after", "trips", "revenue", "final_revenue", settled.alias("settled"))
