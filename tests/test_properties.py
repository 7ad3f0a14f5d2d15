"""Laws the silver job keeps on real tables."""

from pyspark.sql import functions as F

from stormfare.operators.silver import silver_trips
from stormfare.plans.inputs import bronze_trips, bronze_weather
from stormfare.schemas import SILVER_TRIP_COLUMNS


def _rows(df):
    return df.select(*SILVER_TRIP_COLUMNS).withColumn("fare_amount", F.col("fare_amount").cast("string"))


def test_rebuilding_dates_equals_slicing_all_dates(spark, small_dir):
    bronze, weather = bronze_trips(spark, small_dir), bronze_weather(spark, small_dir)
    everything = silver_trips(bronze, weather)
    dates = sorted(r[0].isoformat() for r in everything.select("pickup_date").distinct().collect())
    some = dates[::3]
    rebuilt = silver_trips(bronze, weather, date=some)
    sliced = everything.filter(F.col("pickup_date").isin(some))
    assert _rows(rebuilt).exceptAll(_rows(sliced)).count() == 0
    assert _rows(sliced).exceptAll(_rows(rebuilt)).count() == 0
    one = silver_trips(bronze, weather, date=dates[0])
    assert one.count() == everything.filter(F.col("pickup_date") == F.to_date(F.lit(dates[0]))).count()


def test_replaying_a_drain_leaves_business_columns_unchanged(spark, small_dir):
    first = bronze_trips(spark, small_dir, "2026-04-01T06:00:00Z")
    again = bronze_trips(spark, small_dir, "2026-04-02T06:00:00Z")
    weather = bronze_weather(spark, small_dir)
    business = [c for c in SILVER_TRIP_COLUMNS if c not in ("ingestion_date", "ingestion_ts")]
    once = silver_trips(first, weather).select(*business)
    twice = silver_trips(first.unionByName(again), weather).select(*business)
    cast = [F.col(c).cast("string").alias(c) for c in business]
    assert once.select(*cast).exceptAll(twice.select(*cast)).count() == 0
    assert twice.count() == once.count()


def test_weather_join_keeps_every_trip_and_flags_partition_them(spark, small_dir):
    s = silver_trips(bronze_trips(spark, small_dir), bronze_weather(spark, small_dir))
    counts = s.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("is_bad_weather")).alias("bad"),
        F.count_if(~F.col("is_bad_weather")).alias("good"),
        F.count_if(F.col("is_bad_weather").isNull()).alias("unknown"),
        F.count_distinct("trip_id").alias("ids"),
    ).first()
    assert counts["bad"] + counts["good"] + counts["unknown"] == counts["all"]
    assert counts["ids"] == counts["all"]
