"""Jobs that write tables: bronze drains, silver, the marts, dimensions and
the daily refresh. Each writes under a fresh run folder (see
``stormfare.session.new_run_folder``) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormfare.operators import marts, quality
from stormfare.operators.decode import decode_messages, decode_trips, decode_weather, stamp_ingestion, with_extra_fields
from stormfare.operators.history import zone_history
from stormfare.operators.reconciliation import DROPPED, RECONCILED_COLUMNS, reconcile_messages
from stormfare.operators.silver import silver_trips
from stormfare.plans.inputs import DEFAULT_DRAIN_AT, bronze_trips, bronze_weather, silver, trip_topic, weather_topic
from stormfare.plans.reports import conformed_trip_records
from stormfare.schemas import FCT_TRIP_COLUMNS, SILVER_TRIP_COLUMNS, TRIP_FIELDS, TRIP_PAYLOAD
from stormfare.session import new_run_folder, use_utc
from stormfare.sources.bronze import read_bronze
from stormfare.sources.layers import append_table, materialize, overwrite_table, read_layer, replace_dates
from stormfare.sources.messages import encode_messages, publish, weather_messages
from stormfare.sources.topics import read_table
from stormfare.sources.weather_api import dim_weather, flatten_weather
from stormfare.streaming.upkeep import SilverUpkeep, write_silver

# Pickup date rebuilt by the daily jobs when none is given.
DEFAULT_DATE = "2026-03-14"
# Drains used by the late-data repair when none are given: messages published
# before the cut land in the first drain, the rest in the second.
DEFAULT_REPAIR_CUT = "2026-03-20T00:00:00Z"
DEFAULT_FIRST_DRAIN_AT = "2026-03-20T00:30:00Z"
DEFAULT_SECOND_DRAIN_AT = "2026-04-01T06:00:00Z"
# Widening of the trip payload that appeared mid-March.
CONGESTION_FIELD = T.StructField("congestion_surcharge", T.DoubleType())
DEFAULT_EVOLUTION_CUT = "2026-03-16T00:00:00Z"


def _read_back(spark: SparkSession, path: str, columns: list[str], merge_schema: bool = False) -> DataFrame:
    return read_layer(spark, path, merge_schema=merge_schema).select(*columns)


# --- bronze -------------------------------------------------------------------


def ingest(envelope: DataFrame, path: str, kind: str, at: str | None = None) -> int:
    """Bronze job: decode one drain of a topic and append it by ingestion date.

    Returns the number of rows appended; an empty drain writes nothing.
    """
    decoded = decode_trips(envelope, at) if kind == "trips" else decode_weather(envelope, at)
    return append_table(decoded, path, partition_by="ingestion_date")


def ingest_trip_drain(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """Append one drain of the trip topic to a new bronze table; return the table."""
    path = new_run_folder(spark, "bronze-trips") + "/bronze_trips"
    ingest(trip_topic(spark, data_dir), path, "trips", at)
    return read_bronze(spark, "trips", path)


def ingest_weather_drain(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """Append one drain of the weather topic to a new bronze table; return the table."""
    path = new_run_folder(spark, "bronze-weather") + "/bronze_weather"
    ingest(weather_topic(spark, data_dir), path, "weather", at)
    return read_bronze(spark, "weather", path)


def evolving_bronze(
    spark: SparkSession,
    data_dir: str,
    cut: str = DEFAULT_EVOLUTION_CUT,
    first_at: str = "2026-03-16T00:30:00Z",
    second_at: str = DEFAULT_DRAIN_AT,
) -> DataFrame:
    """Two drains into one bronze table, the second with a widened payload.

    The second append adds ``congestion_surcharge``; files of the first drain
    are not rewritten and read the new column as NULL.
    """
    topic = trip_topic(spark, data_dir)
    before = F.col("timestamp") < F.to_timestamp(F.lit(cut))
    path = new_run_folder(spark, "bronze-evolution") + "/bronze_trips"
    append_table(decode_trips(topic.filter(before), first_at), path, "ingestion_date")
    widened = with_extra_fields(TRIP_PAYLOAD, CONGESTION_FIELD)
    append_table(decode_trips(topic.filter(~before), second_at, payload=widened), path, "ingestion_date")
    return _read_back(
        spark,
        path,
        ["kafka_partition", "kafka_offset", "trip_id", "congestion_surcharge", "ingestion_ts"],
        merge_schema=True,
    )


def reconciled_messages(spark: SparkSession, data_dir: str, at: str = DEFAULT_DRAIN_AT) -> DataFrame:
    """Account for every landed trip message and set the dropped ones aside.

    The quarantine table beside the result holds rejected and undated messages with
    their payload as sent, ready to be repaired and published again.
    """
    root = new_run_folder(use_utc(spark), "reconcile")
    landed = stamp_ingestion(decode_messages(trip_topic(spark, data_dir), TRIP_PAYLOAD, keep=["value"]), at)
    reconciled = materialize(reconcile_messages(landed), f"{root}/messages")
    overwrite_table(reconciled.where(F.col("outcome").isin(DROPPED)), f"{root}/quarantine", partition_by="outcome")
    return reconciled.select(*RECONCILED_COLUMNS)


# --- publishing ---------------------------------------------------------------


def published_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish conformed trip records on a new stored topic, keyed by trip id; return its messages."""
    topic = new_run_folder(use_utc(spark), "trip-topic") + "/trip_messages"
    publish(encode_messages(conformed_trip_records(spark, data_dir), "trip_id", TRIP_FIELDS), topic, "parquet")
    return read_layer(spark, topic).select(F.col("key").cast("string"), F.col("value").cast("string"))


def conformed_and_published_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish conformed trip records on a new stored topic; return the rows that its messages hold."""
    messages = published_trip_records(spark, data_dir)
    return messages.select(F.inline(F.array(F.from_json("value", TRIP_PAYLOAD)))).select(*TRIP_FIELDS)


def published_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings of stored API responses on a new stored topic; return the readings."""
    topic = new_run_folder(use_utc(spark), "weather-topic")
    publish_weather(spark, data_dir, f"{topic}/weather_messages", "parquet")
    return flatten_weather(read_table(spark, data_dir, "weather_responses"))


# --- silver -------------------------------------------------------------------


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return _read_back(spark, path, SILVER_TRIP_COLUMNS)


def silver_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips over all dates, written partitioned by pickup date."""
    path = new_run_folder(spark, "silver") + "/silver_trips"
    write_silver(silver(spark, data_dir), path)
    return read_silver(spark, path)


def rebuild_silver_date(
    bronze_trips_df: DataFrame, bronze_weather_df: DataFrame, path: str, date: str | dt.date
) -> int:
    """Daily silver job: rebuild one pickup date and replace exactly that partition.

    Deduplication runs over all of bronze before the date filter. The table
    is created if absent; other dates are untouched; an empty result clears
    the date; reruns with the same input change nothing.
    """
    day = silver_trips(bronze_trips_df, bronze_weather_df, date=date)
    return replace_dates(day, path, "pickup_date", [date])


def silver_for_date(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Rebuild one pickup date into a new silver table; return that date's rows."""
    path = new_run_folder(spark, "silver-date") + "/silver_trips"
    rebuild_silver_date(bronze_trips(spark, data_dir), bronze_weather(spark, data_dir), path, date)
    return read_silver(spark, path).filter(F.col("pickup_date") == F.to_date(F.lit(date)))


@dataclass
class Landed:
    """Silver after a first drain, and the second drain to come."""

    upkeep: SilverUpkeep
    later: DataFrame


def _first_drain(spark: SparkSession, data_dir: str, root: str, cut: str, first_at: str) -> Landed:
    """Build silver from the messages published before ``cut``."""
    upkeep = SilverUpkeep(spark, f"{root}/bronze_trips", f"{root}/bronze_weather", f"{root}/silver_trips")
    topic = trip_topic(spark, data_dir)
    before = F.col("timestamp") < F.to_timestamp(F.lit(cut))
    ingest(topic.filter(before), upkeep.bronze_trips, "trips", first_at)
    ingest(weather_topic(spark, data_dir), upkeep.bronze_weather, "weather", first_at)
    upkeep.rebuild()
    return Landed(upkeep, topic.filter(~before))


def _second_drain(spark: SparkSession, landed: Landed, at: str) -> None:
    """Land the later messages and repair the silver dates they touch."""
    bronze = landed.upkeep.bronze_trips
    ingest(landed.later, bronze, "trips", at)
    landed.upkeep.take_trips(read_bronze(spark, "trips", bronze).filter(F.col("ingestion_ts") == F.to_timestamp(F.lit(at))))


def late_data_repair(
    spark: SparkSession,
    data_dir: str,
    cut: str = DEFAULT_REPAIR_CUT,
    first_at: str = DEFAULT_FIRST_DRAIN_AT,
    second_at: str = DEFAULT_SECOND_DRAIN_AT,
) -> DataFrame:
    """Build silver from a first drain, land a second drain and repair the dates it touches."""
    landed = _first_drain(use_utc(spark), data_dir, new_run_folder(spark, "repair"), cut, first_at)
    _second_drain(spark, landed, second_at)
    return read_silver(spark, landed.upkeep.silver)


# --- gold ---------------------------------------------------------------------


def build_marts(silver_table: DataFrame, root: str) -> dict[str, str]:
    """Rebuild ``fct_trips``, ``dim_zones`` and ``surge_metrics`` in full; return their paths."""
    enriched = marts.enriched_trips(marts.stg_trips(silver_table))
    paths = {name: f"{root}/{name}" for name in ("fct_trips", "dim_zones", "surge_metrics")}
    overwrite_table(marts.fct_trips(silver_table), paths["fct_trips"])
    overwrite_table(marts.dim_zones(silver_table), paths["dim_zones"])
    overwrite_table(marts.surge_metrics(enriched), paths["surge_metrics"])
    return paths


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trip fact table from silver over all dates; return it."""
    path = new_run_folder(spark, "fct") + "/fct_trips"
    df = marts.fct_trips(silver(spark, data_dir))
    overwrite_table(df, path)
    return read_layer(spark, path).select(*df.columns)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the observed pickup zone dimension; return it."""
    path = new_run_folder(spark, "dim-zones") + "/dim_zones"
    overwrite_table(marts.dim_zones(silver(spark, data_dir)), path)
    return read_layer(spark, path).select("zone_id", "zone_name", "borough")


def surge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the calendar-hour surge mart; return it."""
    path = new_run_folder(spark, "surge") + "/surge_metrics"
    df = marts.surge_metrics(marts.enriched_trips(marts.stg_trips(silver(spark, data_dir))))
    overwrite_table(df, path)
    return read_layer(spark, path).select(*df.columns)


def zone_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the type 2 zone history from the monthly lookup snapshots; return it."""
    path = new_run_folder(spark, "zone-history") + "/zone_history"
    df = zone_history(read_table(use_utc(spark), data_dir, "zone_snapshots"))
    overwrite_table(df, path)
    return read_layer(spark, path).select(*df.columns)


def borough_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather dimension keyed by borough and hour; return it."""
    path = new_run_folder(spark, "dim-weather") + "/dim_weather"
    flat = flatten_weather(read_table(use_utc(spark), data_dir, "weather_responses"), keep_fetch_time=True)
    df = dim_weather(flat)
    overwrite_table(df, path)
    return read_layer(spark, path).select(*df.columns)


# --- refreshes ------------------------------------------------------------------


class FailedRun(UserWarning):
    """A refresh ended with failed checks; what it returns is no success."""


def rebuild_gold_if_sound(silver_table: DataFrame, root: str) -> DataFrame:
    """Rebuild the gold tables only if the silver suite passes; return the suite's report.

    When an expectation fails, the gold tables keep exactly the rows they had.
    """
    report = materialize(quality.silver_suite(silver_table), f"{root}/quality/silver_suite")
    if report.filter(F.col("failures") > 0).isEmpty():
        build_marts(silver_table, root)
    return report


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    cut: str = DEFAULT_REPAIR_CUT,
    first_at: str = DEFAULT_FIRST_DRAIN_AT,
    second_at: str = DEFAULT_SECOND_DRAIN_AT,
) -> RefreshResult:
    """Let new messages update silver, and gold only if silver then meets its expectations.

    Silver keeps its new rows either way. ``passed`` tells whether gold was rebuilt.
    """
    root = new_run_folder(use_utc(spark), "gated-refresh")
    landed = _first_drain(spark, data_dir, root, cut, first_at)
    build_marts(read_silver(spark, landed.upkeep.silver), f"{root}/gold")
    _second_drain(spark, landed, second_at)
    report = rebuild_gold_if_sound(read_silver(spark, landed.upkeep.silver), f"{root}/gold")
    return RefreshResult(report, report.filter(F.col("failures") > 0).isEmpty(), root)


def fact_table_after_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact table as a gated refresh leaves it, with a warning if the gate stayed shut."""
    result = gated_refresh(spark, data_dir)
    if not result.passed:
        warnings.warn("silver failed its expectations: the gold tables were left as they were", FailedRun, stacklevel=2)
    return read_layer(spark, f"{result.root}/gold/fct_trips").select(*FCT_TRIP_COLUMNS)


def publish_weather(spark: SparkSession, data_dir: str, topic: str, fmt: str = "kafka", **options: str) -> None:
    """Publish the readings of all stored API responses on a weather topic."""
    readings = flatten_weather(read_table(use_utc(spark), data_dir, "weather_responses"))
    publish(weather_messages(readings), topic, fmt, options)


@dataclass
class RefreshResult:
    report: DataFrame
    passed: bool
    root: str


def daily_refresh(
    spark: SparkSession,
    trip_source: DataFrame,
    weather_source: DataFrame,
    root: str,
    date: str,
    at: str | None = None,
    raise_on_failure: bool = True,
) -> RefreshResult:
    """One application run: drain both topics, replace one silver date,
    rebuild the marts from the silver table, then run the 17 data checks.

    The checks run after the tables are written; any failure fails the run
    (``DataQualityError``) unless ``raise_on_failure`` is false, in which
    case the result says whether it passed.
    """
    use_utc(spark)
    bronze_trips_path, bronze_weather_path = f"{root}/bronze/trips", f"{root}/bronze/weather"
    silver_path = f"{root}/silver/trips"
    ingest(trip_source, bronze_trips_path, "trips", at)
    ingest(weather_source, bronze_weather_path, "weather", at)
    rebuild_silver_date(
        read_bronze(spark, "trips", bronze_trips_path),
        read_bronze(spark, "weather", bronze_weather_path),
        silver_path,
        date,
    )
    silver_table = read_silver(spark, silver_path)
    paths = build_marts(silver_table, f"{root}/gold")
    tables = {"silver_trips": silver_table, **{name: read_layer(spark, p) for name, p in paths.items()}}
    report = materialize(quality.run_suite(tables), f"{root}/quality/report")
    passed = report.filter(F.col("failures") > 0).isEmpty()
    if not passed and raise_on_failure:
        quality.assert_passed(report, f"daily refresh of {date}")
    return RefreshResult(report, passed, root)


def daily_refresh_report(spark: SparkSession, data_dir: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Run the daily refresh into new storage and return its check report, with a warning if a check failed."""
    result = daily_refresh(
        spark,
        trip_topic(spark, data_dir),
        weather_topic(spark, data_dir),
        new_run_folder(spark, "daily-refresh"),
        date,
        DEFAULT_DRAIN_AT,
        raise_on_failure=False,
    )
    if not result.passed:
        warnings.warn(f"the daily refresh of {date} failed its checks", FailedRun, stacklevel=2)
    return result.report
