"""Jobs whose exact output is open, checked against brute force, round trips and laws."""

import datetime as dt
import decimal
import json
import math

from pyspark.sql import functions as F

from helpers import envelope, trip
from stormfare.operators import pricing
from stormfare.operators.decode import decode_messages
from stormfare.operators.monitoring import approx_daily_distinct_trips, fare_drift_by_day
from stormfare.plans import jobs, reports
from stormfare.functions.time import iso_instant
from stormfare.plans.inputs import bronze_trips
from stormfare.schemas import TRIP_FIELDS, TRIP_PAYLOAD
from stormfare.sources.topics import read_table


def test_distinct_estimate_within_five_percent(spark, small_dir):
    bronze = bronze_trips(spark, small_dir)
    est = {r[0]: r[1] for r in approx_daily_distinct_trips(bronze).collect()}
    exact = {
        r[0]: r[1]
        for r in bronze.select(F.to_date(iso_instant("pickup_datetime")).alias("d"), "trip_id")
        .filter("d is not null and trip_id is not null")
        .groupBy("d")
        .agg(F.count_distinct("trip_id"))
        .collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_encoded_messages_round_trip(spark, small_dir):
    conformed = reports.conformed_trip_records(spark, small_dir)
    messages = jobs.published_trip_records(spark, small_dir)
    n = read_table(spark, small_dir, "trip_records").count()
    assert messages.count() == n
    rows = messages.collect()
    assert all(json.loads(r["value"])["trip_id"] == r["key"] for r in rows)
    assert all(set(json.loads(r["value"])) == set(TRIP_FIELDS) for r in rows)
    envelope_df = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    decoded = decode_messages(envelope_df, TRIP_PAYLOAD).select(*TRIP_FIELDS)
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, conformed.collect()), key=repr)


def test_conformed_records_brute_force(spark, small_dir):
    from zoneinfo import ZoneInfo

    records = read_table(spark, small_dir, "trip_records").collect()
    zones = {r["zone_id"]: r for r in read_table(spark, small_dir, "zones").collect()}
    ny = ZoneInfo("America/New_York")

    def utc_text(t):
        return t.replace(tzinfo=ny).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")

    def expected(r):
        pu = r["tpep_pickup_datetime"].replace(tzinfo=ny).astimezone(dt.timezone.utc)
        do = r["tpep_dropoff_datetime"].replace(tzinfo=ny).astimezone(dt.timezone.utc)
        z = zones.get(r["pulocationid"])
        d = zones.get(r["dolocationid"])
        passengers = r["passenger_count"]
        return (
            utc_text(r["tpep_pickup_datetime"]),
            math.floor((do - pu).total_seconds() / 60),
            None if passengers is None or math.isnan(passengers) else int(passengers),
            z["zone_name"] if z else None,
            z["borough"] if z else None,
            d["borough"] if d else None,
            r["total_amount"],
        )

    got = reports.conformed_trip_records(spark, small_dir).collect()
    assert len({r["trip_id"] for r in got}) == len(got) == len(records)
    key = ["pickup_datetime", "trip_duration_min", "passenger_count", "pickup_zone_name", "pickup_borough", "dropoff_borough", "total_amount"]
    mine = sorted((tuple(r[k] for k in key) for r in got), key=repr)
    want = sorted((expected(r) for r in records), key=repr)
    mismatched = [(a, b) for a, b in zip(mine, want) if a != b]
    # Wall-clock times repeated by the autumn clock change may read either way.
    assert len(mismatched) <= 2, mismatched[:3]


def test_reprice_matches_python_decimals(spark):
    rows = [
        ("t1", 2.3, 10, 1.25, 2.0, 0.0, 16.64),
        ("t2", 1.0, 1, 1.0, 0.0, 0.0, 5.6),
        ("t3", 0.5, 3, 1.5, 1.1, 6.55, 13.0),
        ("t4", None, 3, 1.0, 0.0, 0.0, 5.0),
        ("t5", float("nan"), 3, 1.0, 0.0, 0.0, 5.0),
    ]
    df = spark.createDataFrame(
        rows,
        "trip_id string, trip_distance double, trip_duration_min int, surge_multiplier double, "
        "tip_amount double, tolls_amount double, total_amount double",
    )
    got = {r["trip_id"]: r for r in pricing.reprice_trips(df).collect()}
    cents = decimal.Decimal("0.01")
    for trip_id, miles, minutes, surge, tip, tolls, stored in rows:
        if miles is None or math.isnan(miles):
            assert got[trip_id]["repriced_fare"] is None and got[trip_id]["total_matches"] is None
            continue
        base = decimal.Decimal("2.50") + decimal.Decimal("2.75") * decimal.Decimal(repr(miles)) + decimal.Decimal("0.35") * minutes
        surged = (base * decimal.Decimal(repr(surge))).quantize(cents, decimal.ROUND_HALF_UP)
        total = (surged + decimal.Decimal(repr(tip)) + decimal.Decimal(repr(tolls))).quantize(cents, decimal.ROUND_HALF_UP)
        assert got[trip_id]["repriced_fare"] == base.quantize(cents, decimal.ROUND_HALF_UP)
        assert got[trip_id]["repriced_surged"] == surged
        assert got[trip_id]["repriced_total"] == total
        assert got[trip_id]["total_matches"] == (abs(decimal.Decimal(repr(stored)) - total) <= cents)


def test_fare_drift_flags_a_shifted_day(spark):
    normal = [(dt.date(2026, 3, d), 10.0 + (i % 20)) for d in range(1, 30) for i in range(200)]
    shifted = [(dt.date(2026, 3, 30), 60.0 + (i % 20)) for i in range(200)]
    df = spark.createDataFrame(normal + shifted, "pickup_date date, fare_amount double")
    out = {str(r["pickup_date"]): r for r in fare_drift_by_day(df).collect()}
    assert out["2026-03-30"]["is_drift"] is True
    assert not any(out[str(dt.date(2026, 3, d))]["is_drift"] for d in range(1, 30))


def test_odd_trip_text_kept(spark):
    # Made-up message with padded, odd-case and accented text.
    row = trip("x", "2026-03-04T10:00:00Z", 5.0, 1, 1.0, pickup_zone_name=" Peñasco Square ", pickup_borough="QUEENS")
    from stormfare.operators.decode import decode_trips

    got = decode_trips(envelope(spark, [("x", row, 0, 1, "2026-03-04T10:00:01Z")])).first()
    assert got["pickup_zone_name"] == " Peñasco Square " and got["pickup_borough"] == "QUEENS"
