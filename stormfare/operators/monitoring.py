"""Volume and distribution monitoring over bronze and silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormfare.functions.time import iso_instant


def layer_row_counts(bronze_trips: DataFrame, bronze_weather: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows per drain date of each bronze table and rows per pickup date of silver."""

    def per(df: DataFrame, layer: str, column: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("part_date")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), "part_date", "rows"
        )

    return (
        per(bronze_trips, "bronze_trips", "ingestion_date")
        .unionByName(per(bronze_weather, "bronze_weather", "ingestion_date"))
        .unionByName(per(silver, "silver_trips", "pickup_date"))
        .filter(F.col("part_date").isNotNull())
    )


def approx_daily_distinct_trips(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trip ids per pickup date (HyperLogLog++ sketch).

    The sketch is merged across tasks, so the cost is one small state per
    date and task instead of a shuffle of every id. With ``rsd=0.01`` an
    estimate rarely strays more than a few percent from the exact count.
    """
    day = F.to_date(iso_instant("pickup_datetime"))
    return (
        bronze.select(day.alias("pickup_date"), "trip_id")
        .filter(F.col("pickup_date").isNotNull() & F.col("trip_id").isNotNull())
        .groupBy("pickup_date")
        .agg(F.approx_count_distinct("trip_id", rsd).cast("double").alias("distinct_trips_est"))
    )


def volume_anomalies(messages: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days whose message volume leaves the trailing mean +- ``sigmas`` standard deviations.

    Counts are aggregated per day first; the day series is gap-filled from the
    first to the last day (days without messages count 0). The window runs
    over that one-row-per-day series, which stays small (a row per day) however
    large the topic grows.
    """
    daily = messages.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("messages"))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).filter(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    series = calendar.join(daily, on="day", how="left").select(
        "day", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )
    w = Window.orderBy("day").rowsBetween(-days, -1)
    mean = F.avg(F.col("messages").cast("double")).over(w)
    sd = F.stddev_samp(F.col("messages").cast("double")).over(w)
    out = series.select("day", "messages", mean.alias("trailing_mean"), sd.alias("trailing_stddev"))
    band = F.lit(sigmas) * F.col("trailing_stddev")
    outside = (F.col("messages") < F.col("trailing_mean") - band) | (F.col("messages") > F.col("trailing_mean") + band)
    return out.withColumn("is_anomaly", F.coalesce(F.when(F.col("trailing_stddev").isNotNull(), outside), F.lit(False)))


def missing_weather_hours(silver: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per pickup date: trips, trips whose hour has no kept reading, and such hours.

    A reading with NULL measures still counts as a reading.
    """
    readings = hourly.select(F.col("obs_hour").alias("pickup_hour"), F.lit(True).alias("_has_reading"))
    joined = silver.select("pickup_date", "pickup_hour").join(readings, on="pickup_hour", how="left")
    missing = F.col("_has_reading").isNull()
    return joined.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(missing).alias("trips_without_reading"),
        F.count_distinct(F.when(missing, F.col("pickup_hour"))).alias("hours_without_reading"),
    )


def fare_drift_by_day(trips: DataFrame, value: str = "fare_amount", buckets: int = 10, threshold: float = 0.2) -> DataFrame:
    """Daily drift of the fare distribution against the whole period as baseline.

    The baseline's deciles (``percentile_approx``, one small array) cut fares
    into ``buckets`` bins. Each day's bin counts are gathered by one
    aggregation (a column per bin), smoothed by half a trip per bin, and
    compared with the baseline's shares by the population stability index
    (PSI). A day drifts when its PSI exceeds ``threshold`` (0.1 is commonly
    read as a small shift, 0.2 as a material one). Days also report their
    mean fare next to the baseline mean. Only finite fares are compared.
    """
    fares = trips.select("pickup_date", F.col(value).alias("v")).filter(
        F.col("pickup_date").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf")))
    )
    probs = [i / buckets for i in range(1, buckets)]
    edges = fares.select(F.percentile_approx("v", probs, 10000).alias("edges")).scalar()
    # Bin number: how many baseline cut points lie at or below the fare.
    bin_number = sum(
        (F.when(F.col("v") >= F.element_at(edges, i), 1).otherwise(0) for i in range(1, buckets)), F.lit(0)
    )
    binned = fares.withColumn("bin", bin_number)
    counts = [F.count_if(F.col("bin") == i).alias(f"n{i}") for i in range(buckets)]
    smooth = F.lit(0.5)

    def shares(total: Column) -> list[Column]:
        return [(F.col(f"n{i}") + smooth) / (total + smooth * buckets) for i in range(buckets)]

    base = binned.agg(F.count(F.lit(1)).alias("n"), *counts)
    base_shares = base.select(F.array(*shares(F.col("n"))).alias("s")).scalar()
    days = binned.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"), F.avg("v").alias("mean_fare"), *counts)
    day_shares = shares(F.col("trips"))
    psi = sum(
        ((day_shares[i] - F.element_at(base_shares, i + 1)) * F.log(day_shares[i] / F.element_at(base_shares, i + 1)))
        for i in range(buckets)
    )
    baseline_mean = fares.select(F.avg("v")).scalar()
    return days.select(
        "pickup_date",
        F.col("trips").cast("long"),
        "mean_fare",
        baseline_mean.alias("baseline_mean_fare"),
        psi.alias("psi"),
    ).withColumn("is_drift", F.col("psi") > F.lit(threshold))
