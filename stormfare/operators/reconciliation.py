"""What became of each landed trip message, and which one replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.functions.flags import MAX_PASSENGERS, MIN_PASSENGERS
from stormfare.operators.dedup import latest_by_key
from stormfare.operators.silver import POSITION, add_pickup_time, latest_trips

# Outcomes of messages that silver lacks and that nothing replaced.
DROPPED = ["rejected", "undated"]
RECONCILED_COLUMNS = [
    "kafka_partition", "kafka_offset", "trip_id", "outcome", "bad_fare", "bad_passengers", "bad_distance", "kept_partition", "kept_offset",
]


def reconcile_messages(bronze: DataFrame) -> DataFrame:
    """One row per landed message with its ``outcome``: silver, superseded, rejected or undated.

    A message is ``rejected`` if it breaks a validity rule, else ``superseded`` if a newer
    valid copy of its trip is kept (``kept_partition``, ``kept_offset``), else ``undated``
    without a pickup time. Copies of one landed message count once. If ``bronze`` has
    the ``value`` of the messages, it is kept for those that are dropped.
    """
    fails = lambda holds: ~F.coalesce(holds, F.lit(False))
    flagged = add_pickup_time(bronze).select(
        *POSITION,
        "trip_id",
        "pickup_ts",
        fails(F.col("fare_amount") > 0).alias("bad_fare"),
        fails(F.col("passenger_count").between(MIN_PASSENGERS, MAX_PASSENGERS)).alias("bad_passengers"),
        fails(F.col("trip_distance") > 0).alias("bad_distance"),
        *[c for c in ("kafka_key", "kafka_ts", "value") if c in bronze.columns],
    )
    rejected = F.col("bad_fare") | F.col("bad_passengers") | F.col("bad_distance")
    if "value" in bronze.columns:
        # Only payloads that can end up set aside are shuffled.
        flagged = flagged.withColumn("value", F.when(rejected | F.col("pickup_ts").isNull(), F.col("value")))
    messages = latest_by_key(flagged, ["kafka_partition", "kafka_offset"], [F.col("ingestion_ts").desc()])
    kept = latest_trips(flagged.where(~rejected).select("trip_id", *POSITION)).select(
        F.col("trip_id").alias("kept_id"), F.col("kafka_partition").alias("at_partition"), F.col("kafka_offset").alias("at_offset")
    )
    is_kept = (F.col("kafka_partition") == F.col("at_partition")) & (F.col("kafka_offset") == F.col("at_offset"))
    outcome = (
        F.when(rejected, "rejected").when(~is_kept, "superseded").when(F.col("pickup_ts").isNull(), "undated").otherwise("silver")
    )
    replaced = F.col("outcome") == "superseded"
    return (
        messages.join(kept, F.col("trip_id").eqNullSafe(F.col("kept_id")), "left")
        .withColumn("outcome", outcome)
        .withColumn("kept_partition", F.when(replaced, F.col("at_partition")))
        .withColumn("kept_offset", F.when(replaced, F.col("at_offset")))
        .select(*RECONCILED_COLUMNS, *[c for c in ("kafka_key", "kafka_ts", "value") if c in bronze.columns])
    )
