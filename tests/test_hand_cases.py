"""Small cases with results worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormfare.functions.measures import exact_mean, exact_sum
from stormfare.functions.time import iso_instant
from stormfare.operators import quality
from stormfare.operators.pricing import reprice_trips
from stormfare.plans import jobs
from stormfare.schemas import ENVELOPE, FCT_TRIP_COLUMNS
from stormfare.sources.layers import materialize
from stormfare.sources.messages import publish, weather_messages
from stormfare.sources.records import with_record_ids
from stormfare.streaming.jobs import read_bronze


@pytest.mark.parametrize(
    "values, total, mean",
    [
        ([0.1, 0.2, 0.3], 0.6, 0.2),
        ([0.00004], 0.00004, 0.00004),
        ([0.00004, 0.00002], 0.00006, 0.00003),
        ([1e12, 0.5], 1e12 + 0.5, 5e11 + 0.25),
        ([9e10] * 20_000, 1.8e15, 9e10),
        ([None, 2.0], 2.0, 2.0),
        ([None], None, None),
    ],
)
def test_sums_and_means_of_any_size(spark, values, total, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert tuple(df.agg(exact_sum("v"), exact_mean("v")).first()) == (pytest.approx(total), pytest.approx(mean))


def test_time_text_ends_where_the_text_ends(spark):
    df = spark.createDataFrame([("2026-03-04T10:15:00Z",), ("2026-03-04T10:15:00Z\n",), ("2026-03-04 10:15\n",)], "t string")
    assert [r[0] is None for r in df.select(iso_instant("t")).collect()] == [False, True, True]
    bronze = df.select(F.lit(0).alias("kafka_partition"), F.lit(0).alias("kafka_offset"), F.col("t").alias("pickup_datetime"))
    assert quality.check_pickup_time_format(bronze).count() == 2


def test_repricing_keeps_every_digit(spark):
    rows = [("a", 0.00181818, 0, 1.0, 0.0, 0.0, 2.5), ("b", 2.3, 10, 1.5, 1.0, None, 20.0), ("c", 1e13, 1, 1.0, 0.0, 0.0, 1.0), ("d", float("nan"), 1, 1.0, 0.0, 0.0, 1.0)]
    names = "trip_id string, trip_distance double, trip_duration_min int, surge_multiplier double, tip_amount double, tolls_amount double, total_amount double"
    got = {r[0]: tuple(r)[1:] for r in reprice_trips(spark.createDataFrame(rows, names)).collect()}
    # 2.50 + 2.75 x 0.00181818 = 2.504999995; 2.50 + 2.75 x 2.3 + 0.35 x 10 = 12.325, x 1.5 = 18.4875
    assert got["a"] == (Decimal("2.50"), Decimal("2.50"), Decimal("2.50"), True)
    assert got["b"] == (Decimal("12.33"), Decimal("18.49"), None, None)
    assert got["c"] == got["d"] == (None, None, None, None)


def test_record_ids_differ_between_files_and_stay_the_same(spark, folder):
    for part in "ab":
        spark.range(0, 50).coalesce(1).write.parquet(f"{folder}/{part}")
    ids = lambda part: {r[0] for r in with_record_ids(spark.read.parquet(f"{folder}/{part}")).select("record_id").collect()}
    assert len(ids("a") | ids("b")) == 100
    assert ids("a") == ids("a")


def test_empty_drains_add_nothing(spark, folder):
    assert jobs.ingest(spark.createDataFrame([], ENVELOPE), f"{folder}/trips", "trips", "2026-03-05T00:00:00Z") == 0
    assert read_bronze(spark, "trips", f"{folder}/trips").count() == read_bronze(spark, "weather", f"{folder}/none").count() == 0


def test_published_weather_reads_back(spark, folder):
    reading = ("2026-03-04T15:00", 40.7, -74.0, 3.5, None, 12.0, 61, "2026-03-04T15:05:00+00:00")
    names = "observation_time string, latitude double, longitude double, temperature_c double, precipitation_mm double, wind_speed_kmh double, weather_code int, ingested_at string"
    messages = weather_messages(spark.createDataFrame([reading], names))
    for _ in range(2):
        publish(messages, f"{folder}/topic", "parquet")
    topic = spark.read.parquet(f"{folder}/topic")
    assert topic.select("partition", "offset").distinct().count() == 2
    jobs.ingest(topic, f"{folder}/bronze", "weather", "2026-03-05T00:00:00Z")
    landed = read_bronze(spark, "weather", f"{folder}/bronze").first()
    assert landed.kafka_key == "2026-03-04T15:00"
    assert tuple(landed[c.split()[0]] for c in names.split(", ")) == reading


def test_gold_stays_as_it_was_when_silver_fails(spark, folder, small_dir):
    good = jobs.silver(spark, small_dir).where("dropoff_datetime > pickup_datetime and trip_id is not null").limit(20)
    good = materialize(good.withColumn("dropoff_datetime", F.lit("2099-01-01T00:00:00Z")), f"{folder}/good")
    assert jobs.rebuild_gold_if_sound(good, f"{folder}/gold").where("failures > 0").isEmpty()
    before = spark.read.parquet(f"{folder}/gold/fct_trips").select(*FCT_TRIP_COLUMNS).collect()
    bad = good.limit(5).withColumn("dropoff_datetime", F.lit("2000-01-01T00:00:00Z"))
    report = {r.expectation: r.failures for r in jobs.rebuild_gold_if_sound(bad, f"{folder}/gold").collect()}
    assert report["dropoff_after_pickup"] == 5
    assert sorted(spark.read.parquet(f"{folder}/gold/fct_trips").select(*FCT_TRIP_COLUMNS).collect()) == sorted(before)
    assert len(before) == 20
