"""Stored hourly-forecast API responses to hourly weather readings.

Each response body holds parallel arrays with one position per hour. The
reshaping runs in Spark (``from_json``, ``posexplode``), so any number of
stored responses is flattened in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.functions.flags import bad_weather
from stormfare.functions.time import iso_instant, utc_text
from stormfare.operators.dedup import latest_by_key
from stormfare.schemas import WEATHER_MEASURES, WEATHER_RESPONSE_BODY

# API measure arrays and the reading fields they fill.
MEASURE_ARRAYS = [
    ("temperature_2m", "temperature_c"),
    ("precipitation", "precipitation_mm"),
    ("wind_speed_10m", "wind_speed_kmh"),
    ("weathercode", "weather_code"),
]

FLAT_COLUMNS = [
    "response_id",
    "borough",
    "observation_time",
    "latitude",
    "longitude",
    *WEATHER_MEASURES,
    "ingested_at",
]


def flatten_weather(responses: DataFrame, keep_fetch_time: bool = False) -> DataFrame:
    """One reading per response and position of ``hourly.time``.

    Bodies that are NULL, not JSON objects or lack ``hourly.time`` give no
    rows; the HTTP status is not consulted. A measure array that is shorter,
    absent or holds a null gives NULL at that position. Coordinates are the
    requested ones; ``ingested_at`` is the fetch time as UTC text.
    """
    body = F.from_json("body", WEATHER_RESPONSE_BODY)
    hourly = responses.withColumn("_hourly", body["hourly"]).filter(F.col("_hourly.time").isNotNull())
    exploded = hourly.select("*", F.posexplode("_hourly.time").alias("_pos", "observation_time"))
    measures = [
        F.try_element_at(F.col(f"_hourly.{src}"), F.col("_pos") + 1).alias(dst) for src, dst in MEASURE_ARRAYS
    ]
    out = exploded.select(
        "response_id",
        "borough",
        "observation_time",
        "latitude",
        "longitude",
        *measures,
        utc_text("fetched_at", fraction=True).alias("ingested_at"),
        "fetched_at",
    )
    return out if keep_fetch_time else out.select(*FLAT_COLUMNS)


def dim_weather(flat: DataFrame) -> DataFrame:
    """Weather keyed by (borough, hour): the reading of the latest fetch.

    Ties on fetch time go to the highest response id. A winning reading with
    NULL measures stays NULL; older fetches are not consulted.
    """
    readings = flat.withColumn("obs_hour", F.date_trunc("hour", iso_instant("observation_time"))).filter(
        F.col("borough").isNotNull() & F.col("obs_hour").isNotNull()
    )
    latest = latest_by_key(
        readings,
        ["borough", "obs_hour"],
        [F.col("fetched_at").desc_nulls_last(), F.col("response_id").desc_nulls_last()],
    )
    return latest.select("borough", "obs_hour", *WEATHER_MEASURES).withColumn("is_bad_weather", bad_weather())


def attach_borough_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Replace each trip's weather with that of its pickup borough and hour.

    Borough text must match exactly. Trips without a matching reading get
    NULL weather and a NULL flag.
    """
    dim = weather.select(
        F.col("borough").alias("pickup_borough"),
        F.col("obs_hour").alias("pickup_hour"),
        *WEATHER_MEASURES,
        "is_bad_weather",
    )
    base = trips.drop(*WEATHER_MEASURES, "is_bad_weather")
    return base.join(dim, on=["pickup_borough", "pickup_hour"], how="left")
