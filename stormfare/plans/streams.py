"""Streaming jobs run over the stored topics of a data folder.

Each job streams a topic table with an ``availableNow`` trigger, then runs
again from its checkpoint (a restart, which must add nothing), and returns
what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormfare.plans.inputs import bronze_trips
from stormfare.schemas import SILVER_TRIP_COLUMNS
from stormfare.session import new_run_folder, use_utc
from stormfare.sources.bronze import read_bronze
from stormfare.sources.layers import read_layer
from stormfare.sources.topics import stream_topic
from stormfare.streaming.jobs import (
    DEDUP_COLUMNS,
    correct_closed_hours,
    first_trip_copies,
    keep_silver_current,
    land_messages,
    run_to_completion,
    zone_hour_activity,
)


def topic_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored topic table, one file or a folder of them, read as a stream of envelopes."""
    # As a pattern, the path may name a single file.
    return stream_topic(use_utc(spark), f"{data_dir}/{table}.parque[t]")


def _twice(start) -> None:
    # First run, then a restart from the same checkpoint.
    run_to_completion(start())
    run_to_completion(start())


def streamed_trip_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trip topic once per message with a streaming job; return bronze."""
    root = new_run_folder(spark, "stream-trips")
    _twice(lambda: land_messages(topic_stream(spark, data_dir, "trip_messages"), "trips", f"{root}/bronze", f"{root}/checkpoint"))
    return read_bronze(spark, "trips", f"{root}/bronze")


def streamed_weather_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather topic once per message with a streaming job; return bronze."""
    root = new_run_folder(spark, "stream-weather")
    _twice(
        lambda: land_messages(
            topic_stream(spark, data_dir, "weather_messages"), "weather", f"{root}/bronze", f"{root}/checkpoint"
        )
    )
    return read_bronze(spark, "weather", f"{root}/bronze")


def streamed_first_trip_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of each trip id, deduplicated on a stream with bounded state."""
    root = new_run_folder(spark, "stream-dedup")
    _twice(lambda: first_trip_copies(topic_stream(spark, data_dir, "trip_messages"), f"{root}/out", f"{root}/checkpoint"))
    return read_layer(spark, f"{root}/out").select(*DEDUP_COLUMNS)


def streamed_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and event-time hour from a watermarked stream, with those that came late."""
    root = new_run_folder(spark, "stream-activity")
    _twice(lambda: zone_hour_activity(topic_stream(spark, data_dir, "trip_messages"), f"{root}/out", f"{root}/checkpoint"))
    return correct_closed_hours(read_layer(spark, f"{root}/out"), bronze_trips(spark, data_dir))


def streamed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by both streams, repairing touched dates per micro-batch."""
    root = new_run_folder(spark, "stream-silver")
    for _ in range(2):
        path = keep_silver_current(
            topic_stream(spark, data_dir, "trip_messages"), topic_stream(spark, data_dir, "weather_messages"), root
        )
    return read_layer(spark, path).select(*SILVER_TRIP_COLUMNS)
