"""Row-level rules: validity, weather flag, dayparts, time parsing and decoding."""

import pytest
from pyspark.sql import functions as F

from helpers import envelope, trip
from stormfare.functions.flags import bad_weather, daypart, is_valid_trip
from stormfare.functions.time import iso_instant
from stormfare.operators.decode import decode_trips, decode_weather

VALIDITY = [
    (10.0, 2, 3.0, True),
    (0.0, 1, 1.0, False),
    (10.0, 7, 1.0, False),
    (10.0, 1, 0.0, False),
    (0.01, 6, 0.1, True),
    (10.0, 0, 1.0, False),
    (None, 1, 1.0, False),
    (float("nan"), 1, 1.0, True),
    (10.0, None, 1.0, False),
    (10.0, 1, -2.0, False),
]


def test_validity(spark):
    df = spark.createDataFrame(
        [(i, f, p, d) for i, (f, p, d, _) in enumerate(VALIDITY)],
        "i int, fare_amount double, passenger_count int, trip_distance double",
    )
    kept = {r["i"] for r in df.filter(is_valid_trip()).collect()}
    assert kept == {i for i, case in enumerate(VALIDITY) if case[3]}


FLAGS = [
    (1.5, 10.0, True),
    (0.0, 35.0, True),
    (0.2, 15.0, False),
    (1.0, 0.0, True),
    (0.0, 30.0, True),
    (None, 35.0, True),
    (None, 5.0, None),
    (0.99, 29.9, False),
]


def test_bad_weather_is_three_valued(spark):
    df = spark.createDataFrame([(p, w) for p, w, _ in FLAGS], "precipitation_mm double, wind_speed_kmh double")
    got = [r[0] for r in df.select(bad_weather()).collect()]
    assert got == [flag for _, _, flag in FLAGS]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-04T05:59:59Z", "late_night"),
        ("2026-03-04T06:00:00Z", "morning_rush"),
        ("2026-03-04T09:59:00Z", "morning_rush"),
        ("2026-03-04T10:00:00Z", "midday"),
        ("2026-03-04T15:30:00Z", "midday"),
        ("2026-03-04T16:00:00Z", "evening_rush"),
        ("2026-03-04T19:59:00Z", "evening_rush"),
        ("2026-03-04T20:00:00Z", "night"),
        ("2026-03-04T23:59:00Z", "night"),
        ("2026-03-04T00:00:00Z", "late_night"),
        (None, "late_night"),
    ],
)
def test_daypart_edges(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(daypart(iso_instant("t"))).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-04T15:01:23.052894+00:00", "2026-03-04 15:01:23.052894"),
        ("2026-03-04T15:01:23Z", "2026-03-04 15:01:23"),
        ("2026-03-04 15:01:23", "2026-03-04 15:01:23"),
        ("2026-03-04T15:00", "2026-03-04 15:00:00"),
        ("2026-03-04T15:00Z", "2026-03-04 15:00:00"),
        ("2026-03-04T10:00-05:00", "2026-03-04 15:00:00"),
        ("2026-03-05T00:30:00+09:30", "2026-03-04 15:00:00"),
        ("2026-02-30T10:00:00Z", None),
        ("2026-03-14T25:61:00+00:00", None),
        ("03/14/2026 08:15", None),
        ("2026-03-04", None),
        ("2026-03-04T15", None),
        (" 2026-03-04T15:00:00", None),
        ("not a time", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.date_format(iso_instant("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("x")).first()["x"]
    if expected is None:
        assert got is None
    else:
        want = expected if "." in expected else expected + ".000000"
        assert got == want


def test_decode_is_permissive(spark):
    good = trip("a", "2026-03-04T15:00:00Z", 10.0, 1, 2.0)
    # Made-up messages covering malformed payloads.
    rows = [
        ("a", good, 0, 1, "2026-03-04T15:00:01Z"),
        ("b", '{"trip_id": "b", "passenger_count": 1.5, "fare_amount": NaN, "vendor_id": "two"}', 0, 2, "2026-03-04T15:00:02Z"),
        ("c", '{"trip_id": "c", "store_and_fwd_flag": "Y", "driver_note": "' + "x" * 5000 + '"}', 0, 3, "2026-03-04T15:00:03Z"),
        ("d", '{"trip_id": "d", "fare_amount": 1', 0, 4, "2026-03-04T15:00:04Z"),
        ("e", "[]", 0, 5, "2026-03-04T15:00:05Z"),
        ("f", '"hello"', 0, 6, "2026-03-04T15:00:06Z"),
        ("g", "", 0, 7, "2026-03-04T15:00:07Z"),
        (None, None, 0, 8, "2026-03-04T15:00:08Z"),
        ("h", '{"trip_id": "  Padded ", "pickup_borough": "queens"}', 0, 9, "2026-03-04T15:00:09Z"),
    ]
    out = {r["kafka_offset"]: r for r in decode_trips(envelope(spark, rows), "2026-04-01T06:00:00Z").collect()}
    assert len(out) == len(rows)
    assert out[1]["fare_amount"] == 10.0 and out[1]["passenger_count"] == 1
    assert out[2]["trip_id"] == "b" and out[2]["passenger_count"] is None and out[2]["vendor_id"] is None
    assert out[2]["fare_amount"] != out[2]["fare_amount"]  # NaN stays NaN
    assert out[3]["trip_id"] == "c"
    for offset in (4, 5, 6, 7, 8):
        assert all(out[offset][f] is None for f in ("trip_id", "fare_amount", "pickup_datetime"))
    assert out[8]["kafka_key"] is None
    assert out[9]["trip_id"] == "  Padded " and out[9]["pickup_borough"] == "queens"
    assert {str(r["ingestion_date"]) for r in out.values()} == {"2026-04-01"}


def test_decode_weather_keeps_text(spark):
    value = {
        "observation_time": "2026-03-04T15:00",
        "latitude": 40.7,
        "longitude": -73.9,
        "temperature_c": 5.5,
        "precipitation_mm": None,
        "wind_speed_kmh": 31.0,
        "ingested_at": "2026-03-04T16:05:00Z",
    }
    row = decode_weather(envelope(spark, [("2026-03-04T15:00", value, 0, 1, "2026-03-04T16:05:00Z")])).first()
    assert row["observation_time"] == "2026-03-04T15:00"
    assert row["precipitation_mm"] is None and row["weather_code"] is None
    assert row["ingested_at"] == "2026-03-04T16:05:00Z"
