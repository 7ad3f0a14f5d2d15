"""How weather changes the demand and the fares of single zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.functions.measures import exact_mean


def hourly_zone_trips(silver: DataFrame) -> DataFrame:
    """Trips per pickup zone, calendar hour and weather flag, where the weather is known."""
    known = silver.where(F.col("is_bad_weather").isNotNull())
    return known.groupBy("pickup_zone_id", "pickup_hour", "is_bad_weather").agg(F.count(F.lit(1)).alias("trips"))


def zone_demand_by_weather(hourly: DataFrame) -> DataFrame:
    """Trips per hour in good and bad weather for each zone and hour of day.

    The hours are those of the whole city: a zone without trips in an hour has had
    that hour too. They are counted once, so no grid of zones and hours is built.
    """
    bad, hour = F.col("is_bad_weather"), F.hour("pickup_hour").alias("hour_of_day")
    hours = (
        hourly.select("pickup_hour", "is_bad_weather").distinct()
        .groupBy(hour).agg(F.count_if(~bad).alias("hours_good"), F.count_if(bad).alias("hours_bad"))
    )
    trips = lambda side: F.coalesce(F.sum(F.when(side, F.col("trips"))), F.lit(0))
    zones = hourly.groupBy("pickup_zone_id", hour).agg(trips(~bad).alias("trips_good"), trips(bad).alias("trips_bad"))
    rate = lambda side: F.when(F.col(f"hours_{side}") > 0, F.col(f"trips_{side}") / F.col(f"hours_{side}"))
    rated = zones.join(hours, "hour_of_day").withColumn("rate_good", rate("good")).withColumn("rate_bad", rate("bad"))
    change = F.when(F.col("rate_good") > 0, (F.col("rate_bad") - F.col("rate_good")) / F.col("rate_good"))
    return rated.select(
        "pickup_zone_id", "hour_of_day", "hours_good", "hours_bad", "trips_good", "trips_bad", "rate_good", "rate_bad", change.alias("demand_change")
    )


def zone_weather_sensitivity(silver: DataFrame, z: float = 1.96) -> DataFrame:
    """Fare uplift in bad weather per pickup zone with its confidence interval, surest uplift first.

    The interval keeps zones with few trips from the top. Trips of unknown weather
    count on neither side, and NaN fares not at all.
    """
    fare, bad = F.col("fare_amount"), F.col("is_bad_weather")
    sides = {"good": F.when(~bad, fare), "bad": F.when(bad, fare)}
    measures = [
        m
        for side, value in sides.items()
        for m in (F.count(value).alias(f"trips_{side}"), exact_mean(value).alias(f"fare_{side}"), F.var_samp(value).alias(f"var_{side}"))
    ]
    zones = silver.where(~F.isnan(fare)).groupBy("pickup_zone_id").agg(*measures)
    uplift = F.col("fare_bad") - F.col("fare_good")
    error = z * F.sqrt(F.col("var_good") / F.col("trips_good") + F.col("var_bad") / F.col("trips_bad"))
    error = F.when((F.col("trips_good") > 1) & (F.col("trips_bad") > 1), error)
    return zones.select(
        "pickup_zone_id", "trips_good", "trips_bad", "fare_good", "fare_bad",
        uplift.alias("fare_uplift"), (uplift / F.col("fare_good")).alias("fare_uplift_pct"),
        (uplift - error).alias("uplift_low"), (uplift + error).alias("uplift_high"),
    ).orderBy(F.desc_nulls_last("uplift_low"))
