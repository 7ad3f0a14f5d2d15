"""Business rules expressed as columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bad-weather thresholds: rain in millimetres per hour, wind in km/h.
RAIN_MM = 1.0
WIND_KMH = 30.0

# Dayparts by UTC hour of pickup; every other hour is late_night.
DAYPARTS = [
    ("morning_rush", 6, 9),
    ("midday", 10, 15),
    ("evening_rush", 16, 19),
    ("night", 20, 23),
]
LATE_NIGHT = "late_night"
DAYPART_NAMES = [name for name, _, _ in DAYPARTS] + [LATE_NIGHT]

# Trip validity: passengers allowed per trip.
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6


def bad_weather(
    precipitation_mm: Column | str = "precipitation_mm",
    wind_speed_kmh: Column | str = "wind_speed_kmh",
    rain_mm: float = RAIN_MM,
    wind_kmh: float = WIND_KMH,
) -> Column:
    """Rain at or above ``rain_mm`` or wind at or above ``wind_kmh``.

    Three-valued: NULL rain with strong wind is true, NULL rain with light
    wind is NULL. No ``coalesce``: an unknown reading stays unknown.
    """
    p = F.col(precipitation_mm) if isinstance(precipitation_mm, str) else precipitation_mm
    w = F.col(wind_speed_kmh) if isinstance(wind_speed_kmh, str) else wind_speed_kmh
    return (p >= F.lit(rain_mm)) | (w >= F.lit(wind_kmh))


def daypart(ts: Column | str = "pickup_ts") -> Column:
    """Daypart name from the hour of a timestamp; NULL times are late_night."""
    h = F.hour(F.col(ts) if isinstance(ts, str) else ts)
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LATE_NIGHT))


def is_valid_trip(
    fare: Column | str = "fare_amount",
    passengers: Column | str = "passenger_count",
    distance: Column | str = "trip_distance",
) -> Column:
    """Positive fare, 1-6 passengers and positive distance.

    NULL in any of the three yields NULL, which a ``filter`` drops. NaN
    compares above every number, as Spark orders it.
    """
    f = F.col(fare) if isinstance(fare, str) else fare
    p = F.col(passengers) if isinstance(passengers, str) else passengers
    d = F.col(distance) if isinstance(distance, str) else distance
    return (f > 0) & p.between(MIN_PASSENGERS, MAX_PASSENGERS) & (d > 0)
