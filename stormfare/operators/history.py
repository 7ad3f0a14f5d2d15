"""Type 2 zone dimension from periodic snapshots of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zone_history(snapshots: DataFrame) -> DataFrame:
    """One row per version of a zone: a new version whenever name or borough changes.

    Snapshot rows are deduplicated, then compared with the zone's previous
    present snapshot exactly and NULL-safely (case and trailing spaces count).
    Absence from a snapshot neither ends nor starts a version. ``valid_to`` is
    the next version's start, NULL for the current one.

    The windows are partitioned by zone id; a zone has one row per snapshot,
    so each window partition stays small however many zones there are.
    """
    rows = snapshots.select("zone_id", "snapshot_date", "zone_name", "borough").distinct()
    by_zone = Window.partitionBy("zone_id").orderBy("snapshot_date")
    prev_name = F.lag("zone_name").over(by_zone)
    prev_borough = F.lag("borough").over(by_zone)
    first = F.row_number().over(by_zone) == 1
    changed = first | ~prev_name.eqNullSafe(F.col("zone_name")) | ~prev_borough.eqNullSafe(F.col("borough"))
    starts = rows.withColumn("_starts", changed).filter(F.col("_starts"))
    valid_to = F.lead("snapshot_date").over(Window.partitionBy("zone_id").orderBy("snapshot_date"))
    return starts.select(
        "zone_id",
        "zone_name",
        "borough",
        F.col("snapshot_date").alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
