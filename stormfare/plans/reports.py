"""Read-only jobs: marts, dashboards, analytics and checks computed from the
stored topics and lookups of a data folder (no tables written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.operators import demand, marts, monitoring, pricing, quality, reports, settlement
from stormfare.operators.silver import hourly_weather
from stormfare.plans.inputs import bronze_trips, bronze_weather, silver, trip_topic
from stormfare.schemas import TRIP_FIELDS
from stormfare.session import new_run_folder, use_utc
from stormfare.sources.layers import materialize
from stormfare.sources.records import conform_trip_records, with_record_ids
from stormfare.sources.topics import read_table
from stormfare.sources.weather_api import attach_borough_weather, dim_weather, flatten_weather


def _fct(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_trips(silver(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.enriched_trips(marts.stg_trips(silver(spark, data_dir)))


def zone_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, zone, calendar hour and weather flag: trips and mean measures."""
    return marts.zone_hour_stats(_enriched(spark, data_dir))


def surge_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare uplift in bad weather per borough, zone and UTC hour of day."""
    return marts.surge_metrics(_enriched(spark, data_dir), grain=marts.HOUR_OF_DAY)


def surge_by_hour_of_day_on_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``surge_by_hour_of_day``, measured on the total (surge, tip and tolls included)."""
    return marts.surge_metrics(_enriched(spark, data_dir), grain=marts.HOUR_OF_DAY, measure="total_amount")


def borough_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: mean hour-of-day uplift per pickup borough, highest first."""
    return reports.uplift_by_borough(surge_by_hour_of_day(spark, data_dir))


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: trips per calendar pickup hour."""
    return reports.trips_per_hour(_fct(spark, data_dir))


def hour_of_day_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: trips per UTC hour of day."""
    return reports.trips_per_hour(_fct(spark, data_dir), grain=marts.HOUR_OF_DAY)


def top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: the ten pickup zones with the highest revenue."""
    return reports.top_zones_by_revenue(_fct(spark, data_dir))


def daypart_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: mean per-trip tip rate per daypart."""
    return reports.tip_rate_by_daypart(_fct(spark, data_dir))


def daily_bad_weather_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard: share of trips in bad weather per pickup date."""
    return reports.bad_weather_share(_fct(spark, data_dir))


def zone_revenue_running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per pickup zone with its trailing seven-day mean."""
    return reports.zone_running_avg(_fct(spark, data_dir))


def zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked by revenue within their borough."""
    return reports.zone_rank(_fct(spark, data_dir))


def zone_daypart_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per pickup zone, one column per daypart."""
    return reports.fare_heatmap(_fct(spark, data_dir))


def surge_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean surge and trips per whole-millimetre precipitation bucket."""
    return reports.surge_vs_precipitation(_fct(spark, data_dir))


def hours_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, trips and hours that found no weather reading."""
    return monitoring.missing_weather_hours(silver(spark, data_dir), hourly_weather(bronze_weather(spark, data_dir)))


def repriced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips repriced from the tariff in exact decimals."""
    return pricing.reprice_trips(silver(spark, data_dir))


def daily_distinct_trip_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trip ids per pickup date in bronze."""
    return monitoring.approx_daily_distinct_trips(bronze_trips(spark, data_dir))


def message_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose trip message volume leaves the trailing 7-day band."""
    return monitoring.volume_anomalies(trip_topic(spark, data_dir))


def daily_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fare distribution drift of silver trips against the whole period.

    The fares feed several aggregations (cut points, baseline shares, daily
    shares), so they are stored once and scanned from there.
    """
    fares = materialize(
        silver(spark, data_dir).select("pickup_date", "fare_amount"), new_run_folder(spark, "fare-drift") + "/fares"
    )
    return monitoring.fare_drift_by_day(fares)


def drain_and_silver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per drain of each bronze table and per pickup date of silver."""
    return monitoring.layer_row_counts(
        bronze_trips(spark, data_dir), bronze_weather(spark, data_dir), silver(spark, data_dir)
    )


# --- checks -------------------------------------------------------------------


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 declared data tests on silver and the three marts."""
    s = materialize(silver(spark, data_dir), new_run_folder(spark, "quality") + "/silver_trips")
    enriched = marts.enriched_trips(marts.stg_trips(s))
    tables = {
        "silver_trips": s,
        "fct_trips": marts.fct_trips(s),
        "dim_zones": marts.dim_zones(s),
        "surge_metrics": marts.surge_metrics(enriched),
    }
    return quality.run_suite(tables)


def fact_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips whose pickup or dropoff zone is missing from the zone lookup."""
    return quality.check_zone_relationships(_fct(spark, data_dir), read_table(use_utc(spark), data_dir, "zones"))


def bronze_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip generator's rules checked on landed bronze trips."""
    return quality.trip_contract_violations(bronze_trips(spark, data_dir), read_table(spark, data_dir, "zones"))


def bronze_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned bronze expectation suite."""
    return quality.bronze_suite(bronze_trips(spark, data_dir))


def bronze_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of landed trip rows that validation drops, per reason."""
    return quality.reject_rate(bronze_trips(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip payload fields missing from messages, and unknown fields."""
    return quality.check_schema_drift(trip_topic(spark, data_dir), TRIP_FIELDS)


def repeated_topic_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze topic positions (partition, offset) landed more than once."""
    positions = trip_topic(spark, data_dir).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset")
    )
    return quality.check_unique(positions, ["kafka_partition", "kafka_offset"])


def malformed_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip rows whose pickup time text is not agreed ISO-8601."""
    return quality.check_pickup_time_format(bronze_trips(spark, data_dir))


def dropoff_not_after_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips whose dropoff is not after their pickup."""
    return quality.check_dropoff_after_pickup(silver(spark, data_dir))


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned silver expectation suite."""
    return quality.silver_suite(silver(spark, data_dir))


# --- weather by borough and published trip records ---------------------------


def revenue_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon the trips and revenue of a pickup date are final."""
    return settlement.revenue_settlement(bronze_trips(spark, data_dir))


def zone_demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour in good and bad weather per zone and hour of day, quiet hours included."""
    path = new_run_folder(spark, "zone-demand") + "/hourly_zone_trips"
    return demand.zone_demand_by_weather(materialize(demand.hourly_zone_trips(silver(spark, data_dir)), path))


def zone_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare uplift in bad weather per zone with its confidence interval."""
    return demand.zone_weather_sensitivity(silver(spark, data_dir))


def _borough_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = flatten_weather(read_table(use_utc(spark), data_dir, "weather_responses"), keep_fetch_time=True)
    return dim_weather(flat)


def trips_with_borough_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver trips with the weather of their pickup borough and hour."""
    joined = attach_borough_weather(silver(spark, data_dir), _borough_weather(spark, data_dir))
    return joined.select(
        "trip_id",
        "pickup_borough",
        "pickup_hour",
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "weather_code",
        "is_bad_weather",
    )


def surge_by_hour_of_day_borough_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day surge mart with each trip flagged by its borough's weather."""
    joined = attach_borough_weather(silver(spark, data_dir), _borough_weather(spark, data_dir))
    return marts.surge_metrics(joined, grain=marts.HOUR_OF_DAY)


def conformed_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published trip record files mapped onto the trip message fields."""
    spark = use_utc(spark)
    records = with_record_ids(read_table(spark, data_dir, "trip_records"))
    return conform_trip_records(records, read_table(spark, data_dir, "zones"))


def trip_records_surge_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline question on published trip records: uplift per borough, zone, hour of day.

    Every valid record counts (records carry no id to deduplicate on); each
    takes the city-wide reading of its pickup hour.
    """
    from stormfare.operators.silver import add_pickup_time, attach_weather, valid_trips

    trips = valid_trips(add_pickup_time(conformed_trip_records(spark, data_dir)))
    joined = attach_weather(trips, hourly_weather(bronze_weather(spark, data_dir)))
    return marts.surge_metrics(joined, grain=marts.HOUR_OF_DAY)
