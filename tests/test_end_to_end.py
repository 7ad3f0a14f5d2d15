"""A hand-sized case through silver, the marts and the dashboards, with exact results."""

import pytest

from helpers import envelope, trip
from stormfare.operators import marts, reports
from stormfare.operators.decode import decode_trips, decode_weather
from stormfare.operators.silver import silver_trips

DRAIN_1 = "2026-04-25T12:00:00Z"
DRAIN_2 = "2026-04-26T12:00:00Z"


def reading(hour, rain, wind, ingested):
    return {
        "observation_time": hour,
        "latitude": 40.71,
        "longitude": -74.0,
        "temperature_c": 12.0,
        "precipitation_mm": rain,
        "wind_speed_kmh": wind,
        "weather_code": 0,
        "ingested_at": ingested,
    }


@pytest.fixture(scope="module")
def layers(spark):
    # Made-up trips and readings: two drains, a replaced forecast, a tie on
    # ingestion time, an invalid newer copy and a trip moved across midnight.
    weather = envelope(
        spark,
        [
            ("w1", reading("2026-04-24T08:00", 0.0, 10.0, "2026-04-24T07:05:00Z"), 0, 0, "2026-04-24T07:05:00Z"),
            ("w2", reading("2026-04-24T08:00", 1.0, 10.0, "2026-04-24T09:05:00Z"), 0, 1, "2026-04-24T09:05:00Z"),
            ("w3", reading("2026-04-25T08:00", 0.2, 15.0, "2026-04-25T11:05:00Z"), 0, 2, "2026-04-25T11:05:00Z"),
            ("w4", reading("2026-04-25T09:00", None, 30.0, "2026-04-25T11:05:00Z"), 0, 3, "2026-04-25T11:05:00Z"),
            ("w5", reading("2026-04-25T10:00", None, 5.0, "2026-04-25T11:05:00Z"), 0, 4, "2026-04-25T11:05:00Z"),
        ],
    )
    first = [
        ("a", trip("a", "2026-04-24T08:10:00Z", 10.0, 1, 2.0), 0, 0, "2026-04-24T08:30:00Z"),
        ("b", trip("b", "2026-04-25T08:20:00Z", 10.0, 2, 2.0), 0, 1, "2026-04-25T08:40:00Z"),
        ("c", trip("c", "2026-04-25T09:00:00Z", 20.0, 6, 4.0), 0, 2, "2026-04-25T09:20:00Z"),
        ("c", trip("c", "2026-04-25T09:00:00Z", 22.0, 6, 4.0), 0, 3, "2026-04-25T09:21:00Z"),
        ("d", trip("d", "2026-04-25T10:30:00Z", 8.0, 1, 1.0), 0, 4, "2026-04-25T10:50:00Z"),
        ("e", trip("e", "2026-04-24T23:50:00Z", 9.0, 1, 1.0), 0, 5, "2026-04-25T00:10:00Z"),
        ("f", trip("f", "2026-04-25T08:00:00Z", 10.0, 7, 1.0), 0, 6, "2026-04-25T08:20:00Z"),
        ("g", trip("g", "2026-04-25T08:00:00Z", 10.0, 1, 0.0), 0, 7, "2026-04-25T08:20:00Z"),
    ]
    second = [
        ("a", trip("a", "2026-04-24T08:10:00Z", 12.0, 1, 2.0), 0, 8, "2026-04-26T08:00:00Z"),
        ("b", trip("b", "2026-04-25T08:20:00Z", 0.0, 2, 2.0), 0, 9, "2026-04-26T08:00:00Z"),
        ("e", trip("e", "2026-04-25T00:05:00Z", 9.0, 1, 1.0), 0, 10, "2026-04-26T08:00:00Z"),
    ]
    bronze = decode_trips(envelope(spark, first), DRAIN_1).unionByName(decode_trips(envelope(spark, second), DRAIN_2))
    bronze_weather = decode_weather(weather, DRAIN_1)
    return bronze, bronze_weather


def test_silver_rows(layers):
    bronze, weather = layers
    rows = {r["trip_id"]: r for r in silver_trips(bronze, weather).collect()}
    assert set(rows) == {"a", "b", "c", "d", "e"}
    assert rows["a"]["fare_amount"] == 12.0 and rows["a"]["is_bad_weather"] is True
    assert rows["b"]["fare_amount"] == 10.0 and rows["b"]["is_bad_weather"] is False
    assert rows["c"]["fare_amount"] == 22.0 and rows["c"]["is_bad_weather"] is True
    assert rows["d"]["is_bad_weather"] is None and rows["d"]["wind_speed_kmh"] == 5.0
    assert rows["e"]["temperature_c"] is None and str(rows["e"]["pickup_date"]) == "2026-04-25"
    assert str(rows["a"]["pickup_date"]) == "2026-04-24"


def test_silver_for_one_date(layers):
    bronze, weather = layers
    assert [r["trip_id"] for r in silver_trips(bronze, weather, date="2026-04-24").collect()] == ["a"]


def test_bad_weather_share(layers):
    bronze, weather = layers
    fct = marts.fct_trips(silver_trips(bronze, weather))
    got = [(str(r[0]), r[1]) for r in reports.bad_weather_share(fct).collect()]
    assert got == [("2026-04-24", 1.0), ("2026-04-25", 0.5)]


def test_calendar_hour_uplift_is_always_null(layers):
    bronze, weather = layers
    enriched = marts.enriched_trips(marts.stg_trips(silver_trips(bronze, weather)))
    rows = marts.surge_metrics(enriched).collect()
    assert len(rows) == 5
    assert all(r["fare_uplift_pct"] is None for r in rows)


def test_hour_of_day_uplift(layers):
    bronze, weather = layers
    enriched = marts.enriched_trips(marts.stg_trips(silver_trips(bronze, weather)))
    got = sorted(
        (r["hour_of_day"], r["trips_good"], r["trips_bad"], r["fare_good"], r["fare_bad"], r["fare_uplift_pct"])
        for r in marts.surge_metrics(enriched, grain="hour_of_day").collect()
    )
    assert got == [
        (0, 0, 0, None, None, None),
        (8, 1, 1, 10.0, 12.0, pytest.approx(0.2)),
        (9, 0, 1, None, 22.0, None),
        (10, 0, 0, None, None, None),
    ]
