"""Streaming jobs over topic streams.

Each job is a Structured Streaming query with its own checkpoint, so a stop
and restart resumes where it left off. ``run_to_completion`` drives a query
with an ``availableNow`` trigger: it processes everything available, then
stops, which is how a scheduled streaming job catches up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormfare.functions.time import iso_instant
from stormfare.operators.decode import decode_trips
from stormfare.sources.bronze import DECODERS, read_bronze
from stormfare.sources.layers import append_table
from stormfare.streaming.ledger import OffsetLedger, spans_of
from stormfare.streaming.upkeep import SilverUpkeep


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def land_batch(batch: DataFrame, kind: str, path: str) -> DataFrame:
    """Append the messages of a micro-batch that haven't landed yet; return all of it, decoded.

    A message is its topic position (partition, offset). The ledger tells which of
    the batch's offsets may have landed; bronze is read only for those, and for new
    offsets not at all. No message is too old to land, and a batch that runs again
    adds nothing.
    """
    spark = batch.sparkSession
    position = ["kafka_partition", "kafka_offset"]
    decoded = DECODERS[kind](batch, dt.datetime.now(dt.timezone.utc).isoformat()).dropDuplicates(position)
    seen = OffsetLedger(spark, path).enter(spans_of(batch))
    new = decoded
    if seen:
        within = F.lit(False)
        for span in seen:
            within |= (F.col("kafka_partition") == span.partition) & F.col("kafka_offset").between(span.low, span.high)
        landed = read_bronze(spark, kind, path).where(within).select(*position)
        new = decoded.join(landed, position, "left_anti").select(*decoded.columns)
    append_table(new, path, partition_by="ingestion_date")
    return decoded


def land_messages(envelopes: DataFrame, kind: str, sink: str, checkpoint: str) -> StreamingQuery:
    """Land each message of a topic stream once in its own bronze folder, by ingestion date.

    Each row is stamped with the time of the micro-batch that landed it. The
    checkpoint keeps the progress; see ``land_batch`` for copies and restarts.
    """
    return (
        envelopes.writeStream.foreachBatch(lambda batch, _: land_batch(batch, kind, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


DEDUP_COLUMNS = ["trip_id", "kafka_partition", "kafka_offset", "kafka_ts", "pickup_datetime", "fare_amount"]


def first_trip_copies(
    envelopes: DataFrame, sink: str, checkpoint: str, delay: str = "10 minutes"
) -> StreamingQuery:
    """Keep the first copy seen of each trip id, with state bounded by a watermark.

    Event time is the publish time. A trip id's state lives until the
    watermark passes its first copy's time plus ``delay``; copies within that
    span are dropped, and rows later than the watermark are dropped as late.
    Rows without a trip id are dropped.
    """
    trips = decode_trips(envelopes).filter(F.col("trip_id").isNotNull())
    first = trips.withWatermark("kafka_ts", delay).dropDuplicatesWithinWatermark(["trip_id"]).select(*DEDUP_COLUMNS)
    return (
        first.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def plausible_pickups(trips: DataFrame, max_clock_skew: str = "1 hour") -> DataFrame:
    """Trips with a zone and a ``pickup_ts`` that isn't long after their message was published."""
    timed = trips.withColumn("pickup_ts", iso_instant("pickup_datetime"))
    latest = F.col("kafka_ts") + F.expr(f"interval {max_clock_skew}")
    return timed.filter(F.col("pickup_zone_id").isNotNull() & (F.col("pickup_ts") <= latest))


def zone_hour_activity(
    envelopes: DataFrame,
    sink: str,
    checkpoint: str,
    delay: str = "6 hours",
    max_clock_skew: str = "1 hour",
) -> StreamingQuery:
    """Live trip counts per pickup zone and event-time (pickup) hour.

    A trip counts once in its hour, however many copies of its message arrive:
    copies are first gathered by trip, which also splits an id that is sent over
    and over between the tasks that read it.

    The watermark on pickup time bounds the state: an hour is emitted once
    the watermark passes its end, and trips arriving later than ``delay``
    after the newest pickup seen are dropped as late. Pickups more than
    ``max_clock_skew`` after their message's publish time are impossible
    (a clock far in the future) and are left out, so they cannot drag the
    watermark forward.
    """
    trips = plausible_pickups(decode_trips(envelopes), max_clock_skew)
    hour = F.window("pickup_ts", "1 hour").alias("w")
    once = trips.withWatermark("pickup_ts", delay).groupBy(hour, "pickup_zone_id", "trip_id").agg(F.count(F.lit(1)).alias("copies"))
    counts = once.groupBy("w", "pickup_zone_id").agg(F.count(F.lit(1)).alias("trips")).select(
        "pickup_zone_id", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "trips"
    )
    return (
        counts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def correct_closed_hours(closed: DataFrame, bronze_trips: DataFrame) -> DataFrame:
    """Zone hours that a stream has closed, with the trips that arrived after it did.

    ``trips`` counts every trip of the hour that has landed by now, ``late_trips``
    those that the live count missed. Hours of which all trips came late appear too,
    up to the last closed hour.
    """
    hour = F.date_trunc("hour", "pickup_ts")
    landed = plausible_pickups(bronze_trips).select("pickup_zone_id", hour.alias("hour_start"), "trip_id")
    last = closed.agg(F.max("hour_start").alias("last"))
    counts = (
        landed.join(last, F.col("hour_start") <= F.col("last"))
        .groupBy("pickup_zone_id", "hour_start", "trip_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("pickup_zone_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    live = closed.select("pickup_zone_id", "hour_start", "trips")
    return counts.join(live, ["pickup_zone_id", "hour_start"], "left").select(
        "pickup_zone_id",
        "hour_start",
        (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_end"),
        F.col("landed").alias("trips"),
        (F.col("landed") - F.coalesce("trips", F.lit(0))).alias("late_trips"),
    )


def keep_silver_current(
    trip_stream: DataFrame,
    weather_stream: DataFrame,
    root: str,
) -> str:
    """Land both streams and keep silver current after each micro-batch, weather first; return the silver path.

    Copies of a trip rank by topic position, since each micro-batch has its own
    ingestion time.

    Each stream has its own checkpoint under ``root``; running again after a
    stop resumes from them and leaves the same final table.
    """
    bronze = {kind: f"{root}/bronze/{kind}" for kind in ("trips", "weather")}
    upkeep = SilverUpkeep(trip_stream.sparkSession, bronze["trips"], bronze["weather"], f"{root}/silver/trips", by_position=True)
    for stream, kind, take in (
        (weather_stream, "weather", upkeep.take_weather),
        (trip_stream, "trips", upkeep.take_trips),
    ):
        query = (
            # All of the batch is taken in, not only what was new, so that a batch that runs again repairs its dates.
            stream.writeStream.foreachBatch(lambda batch, _, kind=kind, take=take: take(land_batch(batch, kind, bronze[kind])) and None)
            .option("checkpointLocation", f"{root}/checkpoints/{kind}")
            .trigger(availableNow=True)
            .start()
        )
        run_to_completion(query)
    return upkeep.silver
