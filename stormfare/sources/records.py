"""Published trip record files, conformed to the trip message schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.functions.time import utc_text
from stormfare.schemas import TRIP_FIELDS

# Wall-clock zone of the published record times.
RECORDS_TIME_ZONE = "America/New_York"


def _utc_instant(local):
    # The session is UTC, so casting the zone-less time gives an instant with
    # the same wall clock; to_utc_timestamp then reads it as New York time.
    return F.to_utc_timestamp(F.col(local).cast("timestamp"), RECORDS_TIME_ZONE)


def with_record_ids(records: DataFrame) -> DataFrame:
    """Rows read from files with ``record_id``: their file and their place in it.

    The id stays the same when a file is read again, and no two files share one.
    """
    source = F.hex(F.xxhash64("_metadata.file_path"))
    return records.select("*", F.concat(F.lit("rec-"), source, F.lit("-"), F.col("_metadata.row_index")).alias("record_id"))


def with_content_ids(records: DataFrame) -> DataFrame:
    """Rows with ``record_id``: a digest of what they say, and a number that tells equal rows apart.

    A load that is published again, from whatever file, gets the same ids. Equal rows
    are counted before they are numbered, so that many of them don't meet in one task.
    """
    counted = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_copies"))
    content = F.md5(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy")
    return counted.select(*records.columns, content.alias("_content"), copy).select(
        *records.columns, F.concat_ws("-", F.lit("rec"), "_content", F.col("_copy")).alias("record_id")
    )


def conform_trip_records(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Map record rows onto the 18 trip fields.

    Times are read as New York wall clock and written as UTC text; the
    duration is whole minutes, rounded down. Surge is unknown (NULL). Zone
    name and boroughs come from the lookup by exact id; ids missing there give
    NULL. ``trip_id`` is the row's ``record_id`` (see ``with_record_ids`` and
    ``with_content_ids``).
    """
    lookup = zones.select("zone_id", "zone_name", "borough")
    pu = lookup.select(
        F.col("zone_id").alias("pulocationid"),
        F.col("zone_name").alias("pickup_zone_name"),
        F.col("borough").alias("pickup_borough"),
    )
    do = lookup.select(F.col("zone_id").alias("dolocationid"), F.col("borough").alias("dropoff_borough"))
    pickup = _utc_instant("tpep_pickup_datetime")
    dropoff = _utc_instant("tpep_dropoff_datetime")
    seconds = F.unix_seconds(dropoff) - F.unix_seconds(pickup)
    conformed = records.select(
        "*",
        F.col("record_id").alias("trip_id"),
        F.col("vendorid").cast("int").alias("vendor_id"),
        utc_text(pickup).alias("pickup_datetime"),
        utc_text(dropoff).alias("dropoff_datetime"),
        F.col("passenger_count").try_cast("int").alias("_passengers"),
        F.floor(seconds / F.lit(60)).cast("int").alias("trip_duration_min"),
        F.col("pulocationid").cast("int").alias("pickup_zone_id"),
        F.col("dolocationid").cast("int").alias("dropoff_zone_id"),
        F.lit(None).cast("double").alias("surge_multiplier"),
        F.col("payment_type").try_cast("int").alias("_payment"),
    )
    joined = conformed.join(pu, on="pulocationid", how="left").join(do, on="dolocationid", how="left")
    return joined.select(
        *[
            F.col("_passengers").alias(name)
            if name == "passenger_count"
            else F.col("_payment").alias(name)
            if name == "payment_type"
            else F.col(name)
            for name in TRIP_FIELDS
        ]
    )
