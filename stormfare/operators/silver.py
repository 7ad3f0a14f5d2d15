"""Bronze to silver: validate, deduplicate and attach the weather of each pickup hour."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.functions.flags import bad_weather, is_valid_trip
from stormfare.functions.time import iso_instant
from stormfare.operators.dedup import latest_by_key
from stormfare.schemas import SILVER_TRIP_COLUMNS, WEATHER_MEASURES


def add_pickup_time(trips: DataFrame) -> DataFrame:
    """Derive ``pickup_ts``, its UTC ``pickup_date`` and hour start ``pickup_hour``."""
    ts = iso_instant("pickup_datetime")
    return (
        trips.withColumn("pickup_ts", ts)
        .withColumn("pickup_date", F.to_date("pickup_ts"))
        .withColumn("pickup_hour", F.date_trunc("hour", "pickup_ts"))
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive fare, 1-6 passengers and a positive distance."""
    return trips.filter(is_valid_trip())


def latest_trips(trips: DataFrame, by_position: bool = False) -> DataFrame:
    """Keep the most recently ingested copy of each trip id.

    Copies landed by the same drain share ``ingestion_ts``; the later topic
    position (offset, then partition) wins among them. With ``by_position``
    the topic position alone decides, which suits bronze landed by a stream
    (each micro-batch has its own ingestion time).
    """
    order = [F.col("kafka_offset").desc(), F.col("kafka_partition").desc()]
    if not by_position:
        order = [F.col("ingestion_ts").desc(), *order]
    return latest_by_key(trips, ["trip_id"], order)


def _on_dates(df: DataFrame, dates: Sequence[str | dt.date]) -> DataFrame:
    return df.filter(F.col("pickup_date").isin([F.to_date(F.lit(str(d))) for d in dates]))


POSITION = ["kafka_partition", "kafka_offset", "ingestion_ts"]


def latest_trips_on_dates(valid: DataFrame, dates: Sequence[str | dt.date], by_position: bool = False) -> DataFrame:
    """The latest valid copy of each trip, where that copy lies on one of ``dates``.

    All of bronze decides which copy is the latest, but only by a few numbers a
    row. Full rows are read for the wanted dates alone and matched by their topic
    position and ingestion time; copies of one landed message count once.
    """
    latest = latest_trips(valid.select("trip_id", *POSITION, "pickup_date"), by_position)
    wanted = _on_dates(latest, dates).select(*(F.col(c).alias(f"_{c}") for c in POSITION))
    same = [F.col(c) == F.col(f"_{c}") for c in POSITION]
    return latest_by_key(_on_dates(valid, dates).join(wanted, same, "left_semi"), POSITION, [F.col("trip_id")])


def hourly_weather(bronze_weather: DataFrame) -> DataFrame:
    """One city-wide reading per hour: the latest fetch of each observation hour.

    ``ingested_at`` is compared as an instant, not as text, so ``Z`` and
    ``+00:00`` forms order correctly; an unparseable one ranks lowest. Later
    fetches therefore replace earlier forecasts. Location is ignored.
    """
    obs = bronze_weather.withColumn(
        "obs_hour", F.date_trunc("hour", iso_instant("observation_time"))
    ).filter(F.col("obs_hour").isNotNull())
    latest = latest_by_key(
        obs,
        ["obs_hour"],
        [
            iso_instant("ingested_at").desc_nulls_last(),
            F.col("kafka_offset").desc(),
            F.col("kafka_partition").desc(),
        ],
    )
    return latest.select("obs_hour", *WEATHER_MEASURES)


def attach_weather(trips: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left-join each trip to the reading of its pickup hour and flag bad weather.

    A trip in an hour without a reading keeps NULL weather; nothing is carried
    forward from earlier hours. Spark chooses the join by the size of the hourly
    series in bytes.
    """
    readings = hourly.withColumnRenamed("obs_hour", "pickup_hour")
    return trips.join(readings, on="pickup_hour", how="left").withColumn("is_bad_weather", bad_weather())


def silver_trips(
    bronze_trips: DataFrame,
    bronze_weather: DataFrame,
    date: str | dt.date | Sequence[str | dt.date] | None = None,
    by_position: bool = False,
) -> DataFrame:
    """Silver trips: validate, then deduplicate, then keep one date (or all dates).

    The order matters: an invalid newer copy of a trip leaves its older valid
    copy standing, and a trip whose latest copy moved to another date is absent
    from the old date. With ``date=None`` every date is kept except a NULL
    pickup date; ``date`` may also be a list of dates.
    """
    valid = valid_trips(add_pickup_time(bronze_trips))
    if date is None:
        trips = latest_trips(valid, by_position).filter(F.col("pickup_date").isNotNull())
    else:
        dates = [date] if isinstance(date, (str, dt.date)) else list(date)
        trips = latest_trips_on_dates(valid, dates, by_position)
    joined = attach_weather(trips, hourly_weather(bronze_weather))
    return joined.select(*SILVER_TRIP_COLUMNS)
