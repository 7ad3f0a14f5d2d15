"""Dashboard reports and zone analytics over the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormfare.functions.flags import DAYPART_NAMES
from stormfare.functions.measures import exact_mean, exact_sum
from stormfare.operators.marts import CALENDAR_HOUR, HOUR_OF_DAY


def uplift_by_borough(metrics: DataFrame) -> DataFrame:
    """Unweighted mean fare uplift per pickup borough, highest first, NULLs last."""
    return (
        metrics.groupBy("pickup_borough")
        .agg(F.avg("fare_uplift_pct").alias("avg_uplift"))
        .orderBy(F.col("avg_uplift").desc_nulls_last())
    )


def trips_per_hour(fct: DataFrame, grain: str = CALENDAR_HOUR) -> DataFrame:
    """Trip count per calendar pickup hour, or per UTC hour of day, ascending."""
    if grain == CALENDAR_HOUR:
        key = F.col("pickup_hour")
        name = "pickup_hour"
    elif grain == HOUR_OF_DAY:
        key = F.hour("pickup_ts").cast("int").alias(HOUR_OF_DAY)
        name = HOUR_OF_DAY
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return fct.groupBy(key).agg(F.count(F.lit(1)).alias("trips")).orderBy(F.col(name).asc_nulls_last())


def top_zones_by_revenue(fct: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue; ties by zone id.

    ``orderBy().limit()`` is planned as a ``TakeOrderedAndProject``: each task
    keeps its own top ``k`` and only those reach the final merge.
    """
    return (
        fct.groupBy("pickup_zone_id")
        .agg(exact_sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("pickup_zone_id").asc_nulls_last())
        .limit(k)
    )


def tip_rate_by_daypart(fct: DataFrame) -> DataFrame:
    """Mean of per-trip tip rates for each daypart (not total tips over total fares)."""
    return fct.groupBy("daypart").agg(F.avg("tip_rate").alias("avg_tip_rate"))


def bad_weather_share(fct: DataFrame) -> DataFrame:
    """Share of trips in bad weather per pickup date; NULL flags leave the denominator."""
    flagged = F.count("is_bad_weather")
    share = F.when(flagged > 0, F.count_if(F.col("is_bad_weather")).cast("double") / flagged.cast("double"))
    return fct.groupBy("pickup_date").agg(share.alias("bad_share")).orderBy(F.col("pickup_date").asc_nulls_last())


def zone_running_avg(fct: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per pickup zone and its mean over the trailing ``days`` dates.

    Revenue is aggregated per (zone, date) first, so the window only sees one
    row per zone and day however busy the zone is. Dates without trips are
    absent from the mean, not zero.
    """
    daily = (
        fct.filter(F.col("pickup_zone_id").isNotNull())
        .groupBy("pickup_zone_id", "pickup_date")
        .agg(exact_sum("total_amount").alias("daily_revenue"))
    )
    w = Window.partitionBy("pickup_zone_id").orderBy(F.unix_date("pickup_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "pickup_zone_id",
        "pickup_date",
        "daily_revenue",
        exact_mean("daily_revenue", window=w).alias("avg_revenue_7d"),
    )


def zone_rank(fct: DataFrame) -> DataFrame:
    """Rank pickup zones by revenue within their borough; ties share a rank, NULL last."""
    revenue = (
        fct.filter(F.col("pickup_borough").isNotNull() & F.col("pickup_zone_id").isNotNull())
        .groupBy("pickup_borough", "pickup_zone_id")
        .agg(exact_sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("pickup_borough").orderBy(F.col("revenue").desc_nulls_last())
    return revenue.withColumn("revenue_rank", F.rank().over(w))


def fare_heatmap(fct: DataFrame) -> DataFrame:
    """Mean fare per pickup zone, one column per daypart.

    Written as conditional aggregates over the fixed daypart list, which is
    what a pivot with known values compiles to, without a job to discover
    the values.
    """
    dp = F.col("daypart")
    return (
        fct.filter(F.col("pickup_zone_id").isNotNull())
        .groupBy("pickup_zone_id")
        .agg(*[exact_mean(F.when(dp == F.lit(name), F.col("fare_amount"))).alias(name) for name in DAYPART_NAMES])
    )


def surge_vs_precipitation(fct: DataFrame) -> DataFrame:
    """Trip count and mean surge per whole-millimetre precipitation bucket."""
    p = F.col("precipitation_mm")
    bucket = F.when(~F.isnan(p), F.floor(p).cast("int")).alias("precip_bucket")
    return fct.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("surge_multiplier").alias("avg_surge"),
    )
