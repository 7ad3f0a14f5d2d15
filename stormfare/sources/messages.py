"""Encoding rows as keyed JSON messages ready to publish on a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.schemas import ENVELOPE, WEATHER_FIELDS
from stormfare.sources.layers import read_if_there


def encode_messages(df: DataFrame, key_col: str, fields: Sequence[str] | None = None) -> DataFrame:
    """``key`` is ``key_col`` as text; ``value`` a JSON object of ``fields``.

    NULL fields are written as ``null`` rather than left out, so a reader with
    the fixed schema gets every field back.
    """
    cols = list(fields) if fields is not None else df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def weather_messages(readings: DataFrame) -> DataFrame:
    """Weather readings as JSON messages keyed by their observation time."""
    return encode_messages(readings, "observation_time", WEATHER_FIELDS)


def publish(messages: DataFrame, topic: str, fmt: str = "kafka", options: dict[str, str] | None = None) -> None:
    """Append keyed messages to a topic.

    With ``fmt="kafka"`` (needs the connector) ``options`` hold the broker's
    settings. Otherwise ``topic`` is the path of a stored topic table: messages get
    offsets of its partition 0 above all that the topic has, and the time of writing.
    """
    binary = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if fmt == "kafka":
        binary.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    spark = messages.sparkSession
    last = read_if_there(spark, topic, ENVELOPE, fmt).agg(F.max("offset")).first()[0]
    first = 0 if last is None else last + 1
    # Offsets only have to grow; gaps between tasks do no harm.
    offset = F.monotonically_increasing_id() + F.lit(first)
    binary.select(
        "key", "value", F.lit(0).alias("partition"), offset.alias("offset"), F.current_timestamp().alias("timestamp")
    ).write.mode("append").format(fmt).save(topic)
