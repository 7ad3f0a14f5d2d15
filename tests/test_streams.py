"""Streaming jobs: exactly-once landing across restarts, first-copy dedup, and
a stream-maintained silver table equal to batch silver."""

import datetime as dt
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stormfare.operators.decode import decode_trips, decode_weather
from stormfare.operators.silver import silver_trips
from stormfare.plans.streams import topic_stream
from stormfare.schemas import ENVELOPE, SILVER_TRIP_COLUMNS
from stormfare.sources.layers import read_layer
from stormfare.sources.topics import stream_topic
from stormfare.streaming.jobs import (
    correct_closed_hours,
    first_trip_copies,
    keep_silver_current,
    land_messages,
    run_to_completion,
    zone_hour_activity,
)


@pytest.fixture(scope="module")
def topic(small_dir):
    return pq.read_table(os.path.join(small_dir, "trip_messages.parquet"))


def _land(spark, folder):
    stream = stream_topic(spark, f"{folder}/in")
    return run_to_completion(land_messages(stream, "trips", f"{folder}/bronze", f"{folder}/checkpoint"))


def test_landing_survives_restart_without_copies(spark, folder, topic):
    os.makedirs(f"{folder}/in")
    times = topic.column("timestamp")
    cut = pc.quantile(pc.cast(times, "int64"), q=0.5)[0].as_py()
    early = topic.filter(pc.less(pc.cast(times, "int64"), cut))
    late = topic.filter(pc.greater_equal(pc.cast(times, "int64"), cut))
    pq.write_table(early, f"{folder}/in/part-1.parquet")
    _land(spark, folder)
    first = read_layer(spark, f"{folder}/bronze").count()
    _land(spark, folder)  # restart with nothing new
    assert read_layer(spark, f"{folder}/bronze").count() == first
    pq.write_table(late, f"{folder}/in/part-2.parquet")
    pq.write_table(early.slice(0, 5), f"{folder}/in/part-3.parquet")  # messages delivered again
    _land(spark, folder)
    landed = read_layer(spark, f"{folder}/bronze")
    positions = landed.select("kafka_partition", "kafka_offset")
    expected = spark.read.parquet(f"{folder}/in").select("partition", "offset").distinct().count()
    assert landed.count() == positions.distinct().count() == expected


def test_first_copy_per_trip(spark, folder, topic):
    os.makedirs(f"{folder}/in")
    pq.write_table(topic, f"{folder}/in/part-1.parquet")
    run_to_completion(first_trip_copies(stream_topic(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/cp"))
    out = read_layer(spark, f"{folder}/out")
    ids = spark.read.parquet(f"{folder}/in").transform(lambda df: decode_trips(df)).filter("trip_id is not null")
    assert out.count() == out.select("trip_id").distinct().count() == ids.select("trip_id").distinct().count()
    # Each kept row is one of its trip's messages.
    assert out.join(ids, ["trip_id", "kafka_partition", "kafka_offset"], "left_anti").count() == 0


def test_stream_maintained_silver_equals_batch(spark, folder, small_dir):
    os.makedirs(f"{folder}/trips")
    os.makedirs(f"{folder}/weather")
    trips = pq.read_table(os.path.join(small_dir, "trip_messages.parquet"))
    weather = pq.read_table(os.path.join(small_dir, "weather_messages.parquet"))
    half = trips.num_rows // 2
    pq.write_table(trips.slice(0, half), f"{folder}/trips/part-1.parquet")
    pq.write_table(weather, f"{folder}/weather/part-1.parquet")
    path = keep_silver_current(stream_topic(spark, f"{folder}/trips"), stream_topic(spark, f"{folder}/weather"), f"{folder}/state")
    pq.write_table(trips.slice(half), f"{folder}/trips/part-2.parquet")
    path = keep_silver_current(stream_topic(spark, f"{folder}/trips"), stream_topic(spark, f"{folder}/weather"), f"{folder}/state")
    streamed = read_layer(spark, path).select(*SILVER_TRIP_COLUMNS)
    envelope = spark.read.parquet(f"{folder}/trips").dropDuplicates(["partition", "offset"])
    batch = silver_trips(
        decode_trips(envelope, "2026-04-01T00:00:00Z"),
        decode_weather(spark.read.parquet(f"{folder}/weather"), "2026-04-01T00:00:00Z"),
        by_position=True,
    )
    cols = [c for c in SILVER_TRIP_COLUMNS if c not in ("ingestion_date", "ingestion_ts")]
    a = streamed.select(*cols).withColumn("fare_amount", F.col("fare_amount").cast("string"))
    b = batch.select(*cols).withColumn("fare_amount", F.col("fare_amount").cast("string"))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_zone_hour_counts_match_batch_for_closed_hours(spark, folder, topic):
    from stormfare.functions.time import iso_instant

    os.makedirs(f"{folder}/in")
    pq.write_table(topic, f"{folder}/in/part-1.parquet")
    run_to_completion(zone_hour_activity(stream_topic(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/cp"))
    streamed = {(r[0], r[1]): r[2] for r in read_layer(spark, f"{folder}/out").select("pickup_zone_id", "hour_start", "trips").collect()}
    trips = decode_trips(spark.read.parquet(f"{folder}/in")).withColumn("pickup_ts", iso_instant("pickup_datetime"))
    plausible = trips.filter(
        "pickup_ts is not null and pickup_zone_id is not null and pickup_ts <= kafka_ts + interval 1 hour"
    )
    batch = {
        (r[0], r[1]): r[2]
        for r in plausible.groupBy("pickup_zone_id", F.date_trunc("hour", "pickup_ts").alias("h"))
        .agg(F.size(F.collect_set(F.coalesce("trip_id", F.lit("none")))))
        .collect()
    }
    assert streamed, "closed hours are emitted"
    assert all(batch[key] == n for key, n in streamed.items())
    newest = max(h for _, h in batch)
    # Every hour that ended at least the watermark delay before the newest pickup is emitted.
    import datetime as dt

    closed = {k for k in batch if k[1] + dt.timedelta(hours=1) <= newest - dt.timedelta(hours=6)}
    assert closed <= set(streamed)


def _message(trip, partition, offset, published, pickup="2026-03-04T10:15:00Z"):
    value = json.dumps({"trip_id": trip, "pickup_datetime": pickup, "pickup_zone_id": 7})
    return (trip.encode(), value.encode(), partition, offset, dt.datetime.fromisoformat(published))


def _write(spark, rows, path):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def test_a_lagging_topic_partition_loses_nothing(spark, folder):
    _write(spark, [_message(f"a{i}", 0, i, "2026-03-04T12:00:00") for i in range(5)], f"{folder}/in")
    _land(spark, folder)
    lagging = [_message(f"b{i}", 1, i, "2026-03-04T09:00:00") for i in range(5)]
    _write(spark, [*lagging, lagging[0], _message("a0", 0, 0, "2026-03-04T12:00:00")], f"{folder}/in")
    _land(spark, folder)
    _land(spark, folder)
    landed = sorted((r.kafka_partition, r.kafka_offset, r.trip_id) for r in read_layer(spark, f"{folder}/bronze").collect())
    assert landed == [(0, i, f"a{i}") for i in range(5)] + [(1, i, f"b{i}") for i in range(5)]


def test_a_trip_counts_once_and_late_trips_are_reported(spark, folder):
    rows = [_message("hot", 0, i, "2026-03-04T10:20:00") for i in range(92)]
    rows.append(_message("next day", 0, 100, "2026-03-05T12:00:00", "2026-03-05T11:59:00Z"))
    _write(spark, rows, f"{folder}/trip_messages.parquet")
    start = lambda: run_to_completion(zone_hour_activity(topic_stream(spark, folder, "trip_messages"), f"{folder}/out", f"{folder}/cp"))
    start()
    _write(spark, [_message("late", 0, 101, "2026-03-05T13:00:00")], f"{folder}/trip_messages.parquet")
    start()
    closed = read_layer(spark, f"{folder}/out")
    assert [r.trips for r in closed.collect()] == [1]
    corrected = correct_closed_hours(closed, decode_trips(spark.read.parquet(f"{folder}/trip_messages.parquet")))
    assert [(r.trips, r.late_trips) for r in corrected.collect()] == [(2, 1)]


def test_a_topic_stored_as_one_file_streams_too(spark, small_dir):
    assert topic_stream(spark, small_dir, "weather_messages").isStreaming
