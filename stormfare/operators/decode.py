"""Decoding keyed JSON messages into bronze rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormfare.schemas import (
    BRONZE_TRIP_COLUMNS,
    BRONZE_WEATHER_COLUMNS,
    KAFKA_COLUMNS,
    TRIP_PAYLOAD,
    WEATHER_PAYLOAD,
)


def decode_messages(envelope: DataFrame, payload: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message value against a fixed schema and keep its topic position.

    Parsing is permissive: unknown fields are ignored; a missing field, a JSON
    null or a value of the wrong JSON type is NULL in that field alone; a NULL,
    empty, truncated or non-object value gives an all-NULL payload, and the row
    stays. Text is kept as sent.

    The decoded row is emitted through ``inline`` (a generator producing exactly
    one row per message). Catalyst does not push later filters on payload
    fields below a generator, so a validity filter downstream reuses this one
    parse instead of being rewritten into a separate ``from_json`` per field.
    Columns of the envelope named in ``keep`` are carried along.
    """
    parsed = F.from_json(F.col("value").cast("string"), payload)
    row = F.struct(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        parsed.alias("_payload"),
        *keep,
    )
    return envelope.select(F.inline(F.array(row))).select(
        *KAFKA_COLUMNS, *[F.col("_payload")[f.name].alias(f.name) for f in payload.fields], *keep
    )


def _instant(at: str | dt.datetime | Column | None) -> Column:
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    if isinstance(at, dt.datetime):
        at = at.isoformat()
    return F.to_timestamp(F.lit(str(at)))


def stamp_ingestion(df: DataFrame, at: str | dt.datetime | Column | None = None) -> DataFrame:
    """Add ``ingestion_ts`` (one instant per drain) and its UTC ``ingestion_date``."""
    ts = _instant(at)
    return df.withColumn("ingestion_ts", ts).withColumn("ingestion_date", F.to_date("ingestion_ts"))


def decode_trips(
    envelope: DataFrame,
    at: str | dt.datetime | Column | None = None,
    payload: T.StructType = TRIP_PAYLOAD,
) -> DataFrame:
    """Bronze trip rows: topic position, the trip fields and the drain stamp."""
    decoded = stamp_ingestion(decode_messages(envelope, payload), at)
    extra = [f.name for f in payload.fields if f.name not in BRONZE_TRIP_COLUMNS]
    return decoded.select(*BRONZE_TRIP_COLUMNS, *extra)


def decode_weather(envelope: DataFrame, at: str | dt.datetime | Column | None = None) -> DataFrame:
    """Bronze weather rows: topic position, the 8 weather fields and the drain stamp."""
    return stamp_ingestion(decode_messages(envelope, WEATHER_PAYLOAD), at).select(*BRONZE_WEATHER_COLUMNS)


def with_extra_fields(payload: T.StructType, *fields: T.StructField) -> T.StructType:
    """A payload schema widened by extra fields (additive schema evolution)."""
    return T.StructType(list(payload.fields) + list(fields))
