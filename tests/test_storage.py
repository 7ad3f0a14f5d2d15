"""Appends, date replacement and schema evolution on layer tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import envelope, trip
from stormfare.operators.decode import decode_trips, with_extra_fields
from stormfare.plans.jobs import CONGESTION_FIELD
from stormfare.schemas import TRIP_PAYLOAD
from stormfare.sources.layers import append_table, read_layer, replace_dates


def _days(spark, rows):
    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(d)) for i, d in rows], "id int, pickup_date date"
    )


def _content(spark, path):
    return sorted((r["id"], str(r["pickup_date"])) for r in read_layer(spark, path).collect())


def test_replace_dates_only_touches_its_dates(spark, folder):
    path = f"{folder}/t"
    replace_dates(_days(spark, [(1, "2026-03-01"), (2, "2026-03-02")]), path, "pickup_date", ["2026-03-01", "2026-03-02"])
    replace_dates(_days(spark, [(3, "2026-03-02")]), path, "pickup_date", ["2026-03-02"])
    assert _content(spark, path) == [(1, "2026-03-01"), (3, "2026-03-02")]
    # Rerunning with the same input changes nothing.
    replace_dates(_days(spark, [(3, "2026-03-02")]), path, "pickup_date", ["2026-03-02"])
    assert _content(spark, path) == [(1, "2026-03-01"), (3, "2026-03-02")]
    # An empty result clears the date.
    replace_dates(_days(spark, []), path, "pickup_date", ["2026-03-01"])
    assert _content(spark, path) == [(3, "2026-03-02")]


def test_replace_dates_refuses_other_dates(spark, folder):
    path = f"{folder}/t"
    replace_dates(_days(spark, [(1, "2026-03-01")]), path, "pickup_date", ["2026-03-01"])
    with pytest.raises(Exception):
        replace_dates(_days(spark, [(2, "2026-03-05")]), path, "pickup_date", ["2026-03-02"])


def test_append_counts_rows_and_skips_empty(spark, folder):
    path = f"{folder}/bronze"
    rows = [("a", trip("a", "2026-03-04T10:00:00Z", 5.0, 1, 1.0), 0, i, "2026-03-04T10:01:00Z") for i in range(3)]
    df = decode_trips(envelope(spark, rows), "2026-03-05T00:00:00Z")
    assert append_table(df, path, "ingestion_date") == 3
    assert append_table(df.limit(0), path, "ingestion_date") == 0
    assert append_table(df, path, "ingestion_date") == 3
    assert read_layer(spark, path).count() == 6


def test_widened_append_reads_old_rows_as_null(spark, folder):
    path = f"{folder}/bronze"
    old = trip("a", "2026-03-04T10:00:00Z", 5.0, 1, 1.0)
    new = dict(trip("b", "2026-03-20T10:00:00Z", 5.0, 1, 1.0), congestion_surcharge=2.5)
    append_table(decode_trips(envelope(spark, [("a", old, 0, 1, "2026-03-04T10:01:00Z")]), "2026-03-05T00:00:00Z"), path, "ingestion_date")
    widened = with_extra_fields(TRIP_PAYLOAD, CONGESTION_FIELD)
    batch = decode_trips(envelope(spark, [("b", new, 0, 2, "2026-03-20T10:01:00Z")]), "2026-03-21T00:00:00Z", widened)
    append_table(batch, path, "ingestion_date")
    got = {r["trip_id"]: r["congestion_surcharge"] for r in read_layer(spark, path, merge_schema=True).collect()}
    assert got == {"a": None, "b": 2.5}
