"""Silver kept current from new rows only, the ledger of landed offsets, and replays."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import envelope, trip
from stormfare.plans import replays
from stormfare.plans.inputs import weather_topic
from stormfare.plans.jobs import ingest
from stormfare.sources.topics import read_table, read_topic
from stormfare.streaming import jobs as streaming
from stormfare.streaming.ledger import OffsetLedger, Span, common_spans, merge_spans
from stormfare.streaming.upkeep import SilverUpkeep

SPANS = st.lists(st.builds(lambda p, low, n: Span(p, low, low + n), st.integers(0, 2), st.integers(0, 30), st.integers(0, 9)))


def offsets(spans):
    return {(s.partition, o) for s in spans for o in range(s.low, s.high + 1)}


@given(SPANS, SPANS)
def test_spans_hold_the_same_offsets_when_merged(some, others):
    merged = merge_spans(some)
    assert offsets(merged) == offsets(some)
    assert all(a.partition < b.partition or a.high + 1 < b.low for a, b in zip(merged, merged[1:]))
    assert offsets(common_spans(some, others)) == offsets(some) & offsets(others)


def test_bronze_is_read_only_where_offsets_may_have_landed(spark, folder, monkeypatch):
    bronze = f"{folder}/bronze"
    reads = []
    read = streaming.read_bronze
    monkeypatch.setattr(streaming, "read_bronze", lambda *a: reads.append(a) or read(*a))
    batch = lambda first, last: envelope(spark, [("k", trip(str(i), "2026-03-02T10:00:00Z", 9.0, 1, 1.0), 0, i, "2026-03-02T10:00:00Z") for i in range(first, last)])
    streaming.land_batch(batch(0, 5), "trips", bronze)
    streaming.land_batch(batch(5, 9), "trips", bronze)
    assert reads == []
    # A stop between the ledger and bronze: entered, but not landed.
    OffsetLedger(spark, bronze).enter([Span(0, 9, 11)])
    streaming.land_batch(batch(7, 12), "trips", bronze)
    assert len(reads) == 1
    assert sorted(r.kafka_offset for r in spark.read.parquet(bronze).collect()) == list(range(12))
    assert OffsetLedger(spark, bronze).spans() == [Span(0, 0, 11)]


@pytest.fixture
def upkeep(spark, folder):
    return SilverUpkeep(spark, f"{folder}/trips", f"{folder}/weather", f"{folder}/silver", by_position=True)


def take(upkeep, rows):
    messages = envelope(upkeep.spark, [("k", trip(i, at, fare, 1, 1.0), 0, o, "2026-03-09T00:00:00Z") for i, at, fare, o in rows])
    return upkeep.take_trips(streaming.land_batch(messages, "trips", upkeep.bronze_trips))


def fares(upkeep):
    return {(r.trip_id, r.pickup_date.day, r.fare_amount) for r in upkeep.read().collect()}


def test_new_rows_rewrite_only_the_dates_they_change(upkeep):
    take(upkeep, [("a", "2026-03-02T10:00:00Z", 5.0, 0), ("b", "2026-03-02T10:00:00Z", 6.0, 1), ("c", "2026-03-04T10:00:00Z", 7.0, 2), (None, "2026-03-04T10:00:00Z", 8.0, 3)])
    files = lambda day: sorted(os.listdir(f"{upkeep.silver}/pickup_date=2026-03-0{day}"))
    before = files(4)
    assert take(upkeep, [("a", "2026-03-03T10:00:00Z", 5.5, 4), ("b", "2026-03-05T10:00:00Z", 0.0, 5)]) == ["2026-03-02", "2026-03-03"]
    assert files(4) == before
    assert fares(upkeep) == {("a", 3, 5.5), ("b", 2, 6.0), ("c", 4, 7.0), (None, 4, 8.0)}
    # An older copy changes nothing; a copy without a date takes its trip out; a missing id is one trip.
    assert take(upkeep, [("a", "2026-03-02T10:00:00Z", 5.0, 0)]) == []
    assert take(upkeep, [("c", "soon", 7.0, 6), (None, "2026-03-02T10:00:00Z", 9.0, 7)]) == ["2026-03-02", "2026-03-04"]
    assert take(upkeep, [("c", "2026-03-04T10:00:00Z", 7.0, 2)]) == []
    assert fares(upkeep) == {("a", 3, 5.5), ("b", 2, 6.0), (None, 2, 9.0)}


def test_a_date_lost_halfway_is_built_again_from_bronze(upkeep, monkeypatch):
    take(upkeep, [("a", "2026-03-02T10:00:00Z", 5.0, 0), ("b", "2026-03-02T10:00:00Z", 6.0, 1)])
    from stormfare.streaming import upkeep as module

    replace = module.replace_dates

    def stop(df, path, column, dates):
        replace(df.limit(0), path, column, dates)
        raise KeyboardInterrupt

    monkeypatch.setattr(module, "replace_dates", stop)
    with pytest.raises(KeyboardInterrupt):
        take(upkeep, [("b", "2026-03-02T11:00:00Z", 6.5, 2)])
    assert fares(upkeep) == set()
    monkeypatch.setattr(module, "replace_dates", replace)
    take(upkeep, [("b", "2026-03-02T11:00:00Z", 6.5, 2)])
    assert fares(upkeep) == {("a", 2, 5.0), ("b", 2, 6.5)}


def test_replaying_weather_again_changes_nothing(spark, folder, small_dir, upkeep):
    topic = f"{folder}/topic"
    weather_topic(spark, small_dir).where("offset % 2 = 0").write.parquet(topic)
    ingest(read_topic(spark, f"{small_dir}/trip_messages.parquet"), upkeep.bronze_trips, "trips", "2026-04-01T00:00:00Z")
    ingest(read_topic(spark, topic), upkeep.bronze_weather, "weather", "2026-04-01T00:00:00Z")
    upkeep.rebuild()
    responses = read_table(spark, small_dir, "weather_responses")
    assert replays.replay_weather(upkeep, responses, topic, "2026-04-02T00:00:00Z")
    assert replays.replay_weather(upkeep, responses, topic, "2026-04-03T00:00:00Z") == []


def test_a_month_published_twice_adds_no_trips(spark, folder, small_dir, upkeep):
    records = read_table(spark, small_dir, "trip_records")
    records = records.union(records.limit(20))  # equal rows are different trips
    zones = read_table(spark, small_dir, "zones")
    count = records.count()
    assert replays.publish_months(records, zones, f"{folder}/topic")
    ingest(read_topic(spark, f"{folder}/topic"), upkeep.bronze_trips, "trips", "2026-04-01T00:00:00Z")
    ids = spark.read.parquet(upkeep.bronze_trips).select("trip_id")
    assert ids.count() == ids.distinct().count() == count
    upkeep.rebuild()
    first = upkeep.read().count()
    valid = records.where("fare_amount > 0 and passenger_count between 1 and 6 and trip_distance > 0").count()
    assert first == valid
    replays.publish_months(records.repartition(3), zones, f"{folder}/topic")
    ingest(read_topic(spark, f"{folder}/topic"), upkeep.bronze_trips, "trips", "2026-04-02T00:00:00Z")
    upkeep.take_trips(spark.read.parquet(upkeep.bronze_trips).where(F.col("ingestion_ts") == F.to_timestamp(F.lit("2026-04-02T00:00:00Z"))))
    assert upkeep.read().count() == first
