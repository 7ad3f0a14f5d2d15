"""Keep a silver table current from newly landed rows, without reading all of bronze.

A locator table beside silver knows where the latest valid copy of each trip is:
its topic position, ingestion time and pickup date. It is split into buckets by
trip id. New rows are compared with their own buckets only; those that are newer
replace their trips in silver, also on an older pickup date that a correction moved
them from. Only those dates are read and rewritten.

Rewriting a date isn't atomic, and its other trips come from silver itself. So the
dates are noted before they are rewritten. If a run stops in between, the next one
finds the note and builds these dates from bronze, which always holds everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.functions.time import iso_instant
from stormfare.operators.silver import add_pickup_time, attach_weather, hourly_weather, latest_trips, silver_trips, valid_trips
from stormfare.schemas import SILVER_TRIP_COLUMNS, WEATHER_MEASURES
from stormfare.sources.bronze import read_bronze
from stormfare.sources.layers import append_table, overwrite_table, read_if_there, read_layer, replace_dates

LOCATED = "trip_id string, ingestion_ts timestamp, kafka_offset long, kafka_partition int, pickup_date date"
LOCATED_COLUMNS = [field.split()[0] for field in LOCATED.split(", ")]
UNFINISHED = "day string"
EVERY_DATE = "all"


def write_silver(df: DataFrame, path: str) -> None:
    """Write silver trips in full, partitioned by pickup date."""
    # Rebalancing by date gives each date few files, and large dates several.
    overwrite_table(df.hint("rebalance", "pickup_date"), path, partition_by="pickup_date")


def _days(df: DataFrame, *columns: str) -> list[str]:
    """The dates in the columns: at most one for each calendar day."""
    days = df.select(F.explode(F.array(*columns)).alias("day")).where("day is not null").distinct()
    return sorted(r["day"].isoformat() for r in days.collect())


class TripLocator:
    """The latest valid copy of each trip, as a table in buckets by trip id.

    Entries are only ever added, and the newest one of a trip counts. Adding the
    same ones again changes nothing.
    """

    def __init__(self, path: str, by_position: bool, buckets: int):
        self.path = path
        self.buckets = buckets
        self.rank = ["kafka_offset", "kafka_partition"] if by_position else ["ingestion_ts", "kafka_offset", "kafka_partition"]

    def _entries(self, trips: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("trip_id"), F.lit(self.buckets)).cast("int")
        return trips.withColumn("bucket", bucket).select(*LOCATED_COLUMNS, "bucket").repartition("bucket")

    def rebuild(self, latest: DataFrame) -> None:
        """Begin anew with the latest valid copy of every trip; this also merges the files."""
        overwrite_table(self._entries(latest), self.path, partition_by="bucket")

    def add(self, trips: DataFrame) -> None:
        append_table(self._entries(trips), self.path, partition_by="bucket")

    def newer(self, trips: DataFrame) -> DataFrame:
        """Those of ``trips`` (one row each) that no newer copy precedes, with the date their trip had as ``old_date``."""
        touched = [r["bucket"] for r in self._entries(trips).select("bucket").distinct().collect()]
        entries = read_if_there(trips.sparkSession, self.path, f"{LOCATED}, bucket int").where(F.col("bucket").isin(touched))
        position = F.struct(*self.rank)
        known = entries.groupBy(F.col("trip_id").alias("known_id")).agg(
            F.max(position).alias("known"), F.max_by("pickup_date", position).alias("old_date")
        )
        return (
            trips.join(known, F.col("trip_id").eqNullSafe(F.col("known_id")), "left")
            .where(F.col("known").isNull() | (position >= F.col("known")))
            .drop("known_id", "known")
        )


class SilverUpkeep:
    """A silver table over two bronze tables, kept current by what lands in them.

    With ``by_position`` the topic position alone ranks the copies of a trip, as
    suits bronze landed by a stream (see ``latest_trips``). ``buckets`` splits the
    locator; a bucket should stay small enough to be read for each batch.
    """

    def __init__(
        self, spark: SparkSession, bronze_trips: str, bronze_weather: str, silver: str, by_position: bool = False, buckets: int = 16
    ):
        self.spark = spark
        self.bronze_trips = bronze_trips
        self.bronze_weather = bronze_weather
        self.silver = silver
        self.by_position = by_position
        self.locator = TripLocator(f"{silver}_locator", by_position, buckets)

    def _note(self, days: Sequence[str]) -> None:
        overwrite_table(self.spark.createDataFrame([(d,) for d in days], UNFINISHED).coalesce(1), f"{self.silver}_unfinished")

    def _built(self, days: Sequence[str] | None = None) -> DataFrame:
        trips, weather = (
            read_bronze(self.spark, kind, path) for kind, path in (("trips", self.bronze_trips), ("weather", self.bronze_weather))
        )
        return silver_trips(trips, weather, date=days, by_position=self.by_position)

    def rebuild(self) -> None:
        """Build silver and the locator in full from bronze."""
        self._note([EVERY_DATE])
        write_silver(self._built(), self.silver)
        valid = valid_trips(add_pickup_time(read_bronze(self.spark, "trips", self.bronze_trips)))
        self.locator.rebuild(latest_trips(valid.select(*LOCATED_COLUMNS), self.by_position))
        self._note([])

    def _ready(self) -> bool:
        """Finish what an earlier run left; false if that, or a first build, has taken in all of bronze."""
        try:
            days = [r["day"] for r in read_layer(self.spark, f"{self.silver}_unfinished", schema=UNFINISHED).collect()]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            days = [EVERY_DATE]
        if EVERY_DATE in days:
            self.rebuild()
            return False
        if days:
            replace_dates(self._built(days), self.silver, "pickup_date", days)
        return True

    def read(self) -> DataFrame:
        """The silver table; no rows if no trip has landed."""
        return read_if_there(self.spark, self.silver, self._built().schema).select(*SILVER_TRIP_COLUMNS)

    def _current(self, days: Sequence[str]) -> DataFrame:
        return self.read().where(F.col("pickup_date").isin([F.to_date(F.lit(d)) for d in days]))

    def _with_weather(self, trips: DataFrame) -> DataFrame:
        hourly = hourly_weather(read_bronze(self.spark, "weather", self.bronze_weather))
        return attach_weather(trips, hourly).select(*SILVER_TRIP_COLUMNS)

    def take_trips(self, new_rows: DataFrame) -> list[str]:
        """Let trip rows that have landed in bronze update silver; return the dates rewritten.

        Rows taken in before do no harm.
        """
        if not self._ready():
            return _days(self.read(), "pickup_date")
        newest = latest_trips(valid_trips(add_pickup_time(new_rows)), self.by_position)
        changes = self.locator.newer(newest).persist()
        try:
            days = _days(changes, "pickup_date", "old_date")
            if days:
                same: Column = F.col("trip_id").eqNullSafe(F.col("new_id"))
                others = self._current(days).join(changes.select(F.col("trip_id").alias("new_id")), same, "left_anti")
                dated = self._with_weather(changes.where("pickup_date is not null"))
                self._note(days)
                replace_dates(others.unionByName(dated), self.silver, "pickup_date", days)
            self.locator.add(changes)
            if days:
                self._note([])
        finally:
            changes.unpersist()
        return days

    def take_weather(self, new_readings: DataFrame) -> list[str]:
        """Let readings that have landed in bronze update silver; return the dates rewritten.

        These are the dates of trips whose weather differs from before. A reading that
        repeats the known weather, or an hour without trips, rewrites nothing.
        """
        if not self._ready():
            return _days(self.read(), "pickup_date")
        hours = new_readings.select(F.to_date(iso_instant("observation_time")).alias("day"))
        read = self._current(_days(hours, "day"))
        before = read.select("pickup_date", "pickup_hour", *(F.col(c).alias(f"old_{c}") for c in WEATHER_MEASURES)).distinct()
        hourly = hourly_weather(read_bronze(self.spark, "weather", self.bronze_weather))
        differs = F.lit(False)
        for measure in WEATHER_MEASURES:
            differs |= ~F.col(measure).eqNullSafe(F.col(f"old_{measure}"))
        days = _days(attach_weather(before, hourly).where(differs), "pickup_date")
        if days:
            trips = self._current(days).drop(*WEATHER_MEASURES, "is_bad_weather")
            self._note(days)
            replace_dates(self._with_weather(trips), self.silver, "pickup_date", days)
            self._note([])
        return days
