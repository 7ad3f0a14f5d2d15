"""Publishing stored data on the topics again, and what silver makes of it.

Both jobs can be repeated: publishing the same responses or the same month of
records once more leaves silver as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.plans.inputs import DEFAULT_DRAIN_AT, trip_topic, weather_topic
from stormfare.plans.jobs import ingest
from stormfare.schemas import TRIP_FIELDS, WEATHER_MEASURES
from stormfare.session import new_run_folder, use_utc
from stormfare.sources.bronze import read_bronze
from stormfare.sources.messages import encode_messages, publish, weather_messages
from stormfare.sources.records import conform_trip_records, with_content_ids
from stormfare.sources.topics import read_table, read_topic
from stormfare.sources.weather_api import flatten_weather
from stormfare.streaming.upkeep import SilverUpkeep

# The borough whose stored responses are for the point that the city-wide readings describe.
CITY_POINT = "Manhattan"
DEFAULT_REPLAY_AT = "2026-04-02T06:00:00Z"
RECORD_TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_ts", "pickup_date", "pickup_hour", "passenger_count", "trip_distance", "trip_duration_min",
    "pickup_zone_id", "dropoff_zone_id", "pickup_zone_name", "pickup_borough", "dropoff_borough", "fare_amount", "total_amount",
    "tip_amount", "tolls_amount", "payment_type", *WEATHER_MEASURES, "is_bad_weather",
]


def replay_weather(upkeep: SilverUpkeep, responses: DataFrame, topic: str, at: str) -> list[str]:
    """Publish stored responses on the stored weather topic, drain it and repair silver; return the dates rewritten.

    Of readings fetched at the same time, the one with the higher response id is
    published later and so replaces the other.
    """
    readings = flatten_weather(responses.where(F.col("borough") == CITY_POINT))
    publish(weather_messages(readings.orderBy("response_id")), topic, "parquet")
    ingest(read_topic(upkeep.spark, topic), upkeep.bronze_weather, "weather", at)
    drained = read_bronze(upkeep.spark, "weather", upkeep.bronze_weather).where(F.col("ingestion_ts") == F.to_timestamp(F.lit(at)))
    return upkeep.take_weather(drained)


def trips_after_weather_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a weather outage: silver trips with the weather that stored API responses fill in or correct."""
    root = new_run_folder(use_utc(spark), "weather-replay")
    topic = f"{root}/weather_messages"
    weather_topic(spark, data_dir).write.parquet(topic)
    upkeep = SilverUpkeep(spark, f"{root}/bronze_trips", f"{root}/bronze_weather", f"{root}/silver_trips")
    ingest(trip_topic(spark, data_dir), upkeep.bronze_trips, "trips", DEFAULT_DRAIN_AT)
    ingest(read_topic(spark, topic), upkeep.bronze_weather, "weather", DEFAULT_DRAIN_AT)
    upkeep.rebuild()
    replay_weather(upkeep, read_table(spark, data_dir, "weather_responses"), topic, DEFAULT_REPLAY_AT)
    return upkeep.read().select("trip_id", "pickup_date", "pickup_hour", *WEATHER_MEASURES, "is_bad_weather")


def publish_months(records: DataFrame, zones: DataFrame, topic: str) -> list[str]:
    """Publish trip records on a stored trip topic, one load for each calendar month; return the months."""
    month = F.date_trunc("month", "tpep_pickup_datetime").cast("date")
    # At most one value for each calendar month.
    months = sorted(r["month"] for r in records.select(month.alias("month")).distinct().collect())
    for first in months:
        # A range of the column itself is pushed down to the scan.
        start = F.lit(first).cast(records.schema["tpep_pickup_datetime"].dataType)
        end = F.add_months(F.lit(first), 1).cast(records.schema["tpep_pickup_datetime"].dataType)
        load = records.where((F.col("tpep_pickup_datetime") >= start) & (F.col("tpep_pickup_datetime") < end))
        publish(encode_messages(conform_trip_records(with_content_ids(load), zones), "trip_id", TRIP_FIELDS), topic, "parquet")
    return [first.isoformat()[:7] for first in months]


def trips_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips of published trip records, sent month by month through the trip topic."""
    root = new_run_folder(use_utc(spark), "record-replay")
    publish_months(read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "zones"), f"{root}/trip_messages")
    upkeep = SilverUpkeep(spark, f"{root}/bronze_trips", f"{root}/bronze_weather", f"{root}/silver_trips")
    ingest(read_topic(spark, f"{root}/trip_messages"), upkeep.bronze_trips, "trips", DEFAULT_DRAIN_AT)
    ingest(weather_topic(spark, data_dir), upkeep.bronze_weather, "weather", DEFAULT_DRAIN_AT)
    upkeep.rebuild()
    return upkeep.read().select(*RECORD_TRIP_COLUMNS)
