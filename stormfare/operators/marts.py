"""Silver to gold: staging and enriched views, the fact table, the zone
dimension and the surge marts that answer which zones cost more in bad weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormfare.functions.flags import daypart
from stormfare.functions.measures import exact_mean
from stormfare.schemas import FCT_TRIP_COLUMNS, STAGING_TRIP_COLUMNS

CALENDAR_HOUR = "calendar_hour"
HOUR_OF_DAY = "hour_of_day"


def stg_trips(silver: DataFrame) -> DataFrame:
    """Staging view: silver without topic positions, drain stamps and raw time text."""
    return silver.select(*STAGING_TRIP_COLUMNS)


def revenue_per_mile(total: Column | str = "total_amount", distance: Column | str = "trip_distance") -> Column:
    """Total over distance when the distance is positive, else NULL."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(distance) if isinstance(distance, str) else distance
    return F.when(d > 0, t / d)


def tip_rate(tip: Column | str = "tip_amount", fare: Column | str = "fare_amount") -> Column:
    """Tip over fare when the fare is positive, else NULL (a NaN fare gives NaN)."""
    t = F.col(tip) if isinstance(tip, str) else tip
    f = F.col(fare) if isinstance(fare, str) else fare
    return F.when(f > 0, t / f)


def enriched_trips(stg: DataFrame) -> DataFrame:
    """Staging columns plus revenue per mile, tip rate and daypart."""
    return stg.withColumns(
        {
            "revenue_per_mile": revenue_per_mile(),
            "tip_rate": tip_rate(),
            "daypart": daypart("pickup_ts"),
        }
    )


def fct_trips(silver: DataFrame) -> DataFrame:
    """Fact table: one row per silver trip with weather embedded."""
    return enriched_trips(stg_trips(silver)).select(*FCT_TRIP_COLUMNS)


def dim_zones(silver: DataFrame) -> DataFrame:
    """Distinct observed pickup (zone id, name, borough) combinations.

    Text is compared exactly, so a zone seen under two spellings appears
    twice. Dropoff zones do not contribute. ``distinct`` aggregates partially
    before the shuffle, so a busy zone ships one row per map task.
    """
    return (
        silver.filter(F.col("pickup_zone_id").isNotNull())
        .select(
            F.col("pickup_zone_id").alias("zone_id"),
            F.col("pickup_zone_name").alias("zone_name"),
            F.col("pickup_borough").alias("borough"),
        )
        .distinct()
    )


def _grain_column(grain: str) -> Column:
    if grain == CALENDAR_HOUR:
        return F.col("pickup_hour")
    if grain == HOUR_OF_DAY:
        return F.hour("pickup_ts").cast("int").alias(HOUR_OF_DAY)
    raise ValueError(f"unknown grain {grain!r}; use {CALENDAR_HOUR!r} or {HOUR_OF_DAY!r}")


def zone_hour_stats(trips: DataFrame, grain: str = CALENDAR_HOUR) -> DataFrame:
    """Trips and mean fare, surge, rain and wind per borough, zone, hour and weather flag."""
    return trips.groupBy("pickup_borough", "pickup_zone_name", _grain_column(grain), "is_bad_weather").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("surge_multiplier").alias("avg_surge"),
        exact_mean("precipitation_mm").alias("avg_precip_mm"),
        exact_mean("wind_speed_kmh").alias("avg_wind_kmh"),
    )


def surge_metrics(
    trips: DataFrame,
    grain: str = CALENDAR_HOUR,
    measure: str = "fare_amount",
    flag: str = "is_bad_weather",
) -> DataFrame:
    """Good- versus bad-weather trips, mean fare and surge per borough, zone and hour.

    ``grain="calendar_hour"`` groups by the pickup hour timestamp. With one
    reading per hour, every such group holds a single flag, so the uplift is
    always NULL there; ``grain="hour_of_day"`` groups by the UTC hour 0-23 and
    compares good and bad hours of the same zone. Trips with a NULL flag count
    on neither side, yet their group still appears. ``fare_uplift_pct`` is a
    ratio, not a percentage times 100.

    One aggregation with conditional aggregates: a single shuffle, partially
    aggregated on the map side.
    """
    f = F.col(flag)
    good = f == F.lit(False)
    bad = f == F.lit(True)
    m = F.col(measure)
    s = F.col("surge_multiplier")
    agg = trips.groupBy("pickup_borough", "pickup_zone_name", _grain_column(grain)).agg(
        F.count_if(good).alias("trips_good"),
        F.count_if(bad).alias("trips_bad"),
        exact_mean(F.when(good, m)).alias("fare_good"),
        exact_mean(F.when(bad, m)).alias("fare_bad"),
        exact_mean(F.when(good, s)).alias("surge_good"),
        exact_mean(F.when(bad, s)).alias("surge_bad"),
    )
    uplift = F.when(F.col("fare_good") > 0, (F.col("fare_bad") - F.col("fare_good")) / F.col("fare_good"))
    key = "pickup_hour" if grain == CALENDAR_HOUR else HOUR_OF_DAY
    return agg.select(
        "pickup_borough",
        "pickup_zone_name",
        key,
        "trips_good",
        "trips_bad",
        "fare_good",
        "fare_bad",
        uplift.alias("fare_uplift_pct"),
        "surge_good",
        "surge_bad",
    )
