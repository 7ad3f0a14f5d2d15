"""Building small envelope tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from stormfare.schemas import ENVELOPE, TRIP_FIELDS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def trip(trip_id, pickup, fare, passengers, miles, **extra) -> dict:
    row = {f: None for f in TRIP_FIELDS}
    row.update(
        trip_id=trip_id,
        vendor_id=1,
        pickup_datetime=pickup,
        dropoff_datetime=pickup,
        passenger_count=passengers,
        trip_distance=miles,
        trip_duration_min=10,
        pickup_zone_id=1,
        dropoff_zone_id=2,
        pickup_zone_name="Harbor Point",
        pickup_borough="Manhattan",
        dropoff_borough="Queens",
        fare_amount=fare,
        surge_multiplier=1.0,
        total_amount=fare,
        tip_amount=0.0,
        tolls_amount=0.0,
        payment_type=1,
    )
    row.update(extra)
    return row


def envelope(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (key, value text or dict, partition, offset, publish time text)."""
    data = []
    for key, value, partition, offset, published in rows:
        if isinstance(value, dict):
            value = json.dumps(value)
        data.append(
            (
                None if key is None else key.encode(),
                None if value is None else value.encode(),
                partition,
                offset,
                ts(published),
            )
        )
    return spark.createDataFrame(data, ENVELOPE)
