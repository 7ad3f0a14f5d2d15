"""What becomes of messages, when days are final, and how weather changes demand: hand-made cases."""

import json

from pyspark.sql import functions as F

from helpers import envelope, trip
from stormfare.__main__ import main
from stormfare.operators.decode import decode_messages, decode_trips, stamp_ingestion
from stormfare.operators.demand import hourly_zone_trips, zone_demand_by_weather
from stormfare.operators.reconciliation import reconcile_messages
from stormfare.operators.settlement import revenue_settlement
from stormfare.plans import jobs
from stormfare.plans.inputs import silver, trip_topic
from stormfare.schemas import TRIP_PAYLOAD

DRAIN = "2026-03-20T00:00:00Z"


def test_each_message_is_accounted_for(spark):
    good = trip("a", "2026-03-02T10:00:00Z", 10.0, 1, 2.0)
    rows = [
        ("a", good, 0, 1, "2026-03-02T10:20:00Z"),
        ("a", {**good, "fare_amount": 12.0}, 0, 2, "2026-03-02T11:00:00Z"),
        ("a", {**good, "fare_amount": 12.0}, 0, 2, "2026-03-02T11:00:00Z"),  # drained twice
        ("a", {**good, "fare_amount": 0.0}, 0, 3, "2026-03-02T12:00:00Z"),
        ("b", trip("b", "soon", 9.0, 2, 1.0), 1, 1, "2026-03-02T10:00:00Z"),
        ("b", trip("b", "2026-03-02T10:00:00Z", 9.0, 2, 1.0), 0, 0, "2026-03-02T09:00:00Z"),
        (None, None, 1, 2, "2026-03-02T10:00:00Z"),
    ]
    landed = stamp_ingestion(decode_messages(envelope(spark, rows), TRIP_PAYLOAD, keep=["value"]), DRAIN)
    got = {(r.kafka_partition, r.kafka_offset): r for r in reconcile_messages(landed).collect()}
    assert {k: (r.outcome, r.kept_partition, r.kept_offset) for k, r in got.items()} == {
        (0, 1): ("superseded", 0, 2), (0, 2): ("silver", None, None), (0, 3): ("rejected", None, None),
        (1, 1): ("undated", None, None), (0, 0): ("superseded", 1, 1), (1, 2): ("rejected", None, None),
    }
    assert json.loads(got[0, 3].value)["fare_amount"] == 0.0 and json.loads(got[1, 1].value)["trip_id"] == "b"
    assert got[0, 1].value is None and (got[0, 3].bad_fare, got[0, 3].bad_distance) == (True, False)


def test_laws_of_reconciliation(spark, small_dir):
    found = jobs.reconciled_messages(spark, small_dir).cache()
    assert found.where("outcome = 'silver'").count() == silver(spark, small_dir).count()
    kept = found.where("outcome in ('silver', 'undated')")
    assert kept.groupBy("trip_id").count().where("count > 1").isEmpty()
    assert found.count() == trip_topic(spark, small_dir).select("partition", "offset").distinct().count()


def test_a_day_settles_as_its_trips_arrive(spark):
    one = trip("one", "2026-03-02T10:00:00Z", 10.0, 1, 2.0)
    rows = [
        ("one", one, 0, 1, "2026-03-02T11:00:00Z"),
        ("one", {**one, "total_amount": 30.0}, 0, 5, "2026-03-04T11:00:00Z"),
        # Published later, but on an earlier position: it never counts.
        ("one", {**one, "total_amount": 99.0}, 0, 3, "2026-03-05T11:00:00Z"),
        ("two", trip("two", "2026-03-02T23:00:00Z", 10.0, 1, 2.0), 0, 2, "2026-03-03T00:00:00Z"),
        # Corrected to another day after three days.
        ("two", trip("two", "2026-03-03T00:10:00Z", 10.0, 1, 2.0), 0, 6, "2026-03-05T12:00:00Z"),
    ]
    got = revenue_settlement(decode_trips(envelope(spark, rows), DRAIN)).collect()
    by_day = lambda day: {r.days_after: (r.trips, r.revenue, r.settled) for r in got if str(r.pickup_date) == day}
    second = by_day("2026-03-02")
    assert (second[0], second[1], second[2]) == ((1, 10.0, 10 / 30), (2, 20.0, 20 / 30), (2, 40.0, 40 / 30))
    assert all(second[k] == (1, 30.0, 1.0) for k in range(3, 15)) and len(second) == 15
    assert by_day("2026-03-03") == {k: (1, 10.0, 1.0) for k in range(2, 15)}


def test_quiet_hours_count(spark):
    """Zone 2 has no trips in the one bad hour, so its rate there is 0."""
    trips = [(1, "2026-03-02 10:05", False), (1, "2026-03-03 10:05", True), (1, "2026-03-03 10:50", True), (2, "2026-03-02 10:30", False), (2, "2026-03-04 10:00", None)]
    df = spark.createDataFrame(trips, "pickup_zone_id int, at string, is_bad_weather boolean")
    rows = zone_demand_by_weather(hourly_zone_trips(df.withColumn("pickup_hour", F.date_trunc("hour", F.to_timestamp("at"))))).collect()
    assert {r.pickup_zone_id: tuple(r)[1:] for r in rows} == {1: (10, 1, 1, 1, 2, 1.0, 2.0, 1.0), 2: (10, 1, 1, 1, 0, 1.0, 0.0, -1.0)}


def test_a_failed_refresh_ends_the_program_with_an_error(spark, small_dir, folder):
    # Made up for the test: a trip that cost less than nothing.
    row = ("x", trip("x", "2026-03-14T10:00:00Z", 10.0, 1, 2.0, total_amount=-5.0), 0, 1, "2026-03-14T10:20:00Z")
    envelope(spark, [row]).write.parquet(f"{folder}/trip_messages.parquet")
    envelope(spark, []).write.parquet(f"{folder}/weather_messages.parquet")
    run = lambda data_dir, out: main(["run", "daily_refresh_report", "--data-dir", data_dir, "--out", f"{folder}/{out}"])
    assert (run(folder, "failed"), run(small_dir, "passed")) == (1, 0)
    assert [spark.read.parquet(f"{folder}/{out}").count() for out in ("failed", "passed")] == [17, 17]
