"""Shared inputs of the jobs: the two drains and silver built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormfare.operators.decode import decode_trips, decode_weather
from stormfare.operators.silver import silver_trips
from stormfare.session import use_utc
from stormfare.sources.topics import read_topic, table_path

# Drain instant used when a job is run over stored topics without one.
DEFAULT_DRAIN_AT = "2026-04-01T06:00:00Z"


def trip_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(use_utc(spark), table_path(data_dir, "trip_messages"))


def weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(use_utc(spark), table_path(data_dir, "weather_messages"))


def bronze_trips(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """One drain of the trip topic, decoded and stamped with ``at``."""
    return decode_trips(trip_topic(spark, data_dir), at)


def bronze_weather(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """One drain of the weather topic, decoded and stamped with ``at``."""
    return decode_weather(weather_topic(spark, data_dir), at)


def silver(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """Silver trips over all dates from one drain of each topic."""
    return silver_trips(bronze_trips(spark, data_dir, at), bronze_weather(spark, data_dir, at))
