"""Every job with reference SQL returns the same rows as DuckDB on the small tables."""

import pytest

from comparison import compare, duckdb_connection
from stormfare.plans import duckdb_sql, jobs, replays, reports

JOBS = {
    "ingest_trip_messages": jobs.ingest_trip_drain,
    "ingest_weather_messages": jobs.ingest_weather_drain,
    "silver_trips": jobs.silver_all_dates,
    "silver_trips_for_date": jobs.silver_for_date,
    "fct_trips": jobs.fact_table,
    "dim_zones": jobs.zone_dimension,
    "zone_hour_stats": reports.zone_hour_stats,
    "surge_metrics": jobs.surge_table,
    "surge_metrics_hour_of_day": reports.surge_by_hour_of_day,
    "surge_metrics_total_amount": reports.surge_by_hour_of_day_on_total,
    "uplift_by_borough": reports.borough_uplift,
    "trips_per_hour": reports.hourly_trip_counts,
    "trips_per_hour_of_day": reports.hour_of_day_trip_counts,
    "top_zones_by_revenue": reports.top_revenue_zones,
    "tip_rate_by_daypart": reports.daypart_tip_rates,
    "bad_weather_share": reports.daily_bad_weather_share,
    "zone_running_avg": reports.zone_revenue_running_avg,
    "zone_rank": reports.zone_revenue_rank,
    "fare_heatmap": reports.zone_daypart_fares,
    "surge_vs_precipitation": reports.surge_by_precipitation,
    "quality_report": reports.gold_quality_report,
    "daily_refresh": jobs.daily_refresh_report,
    "check_zone_relationships": reports.fact_zone_relationships,
    "trip_contract_violations": reports.bronze_contract_violations,
    "bronze_suite": reports.bronze_expectations,
    "reject_rate": reports.bronze_reject_rate,
    "volume_anomalies": reports.message_volume_anomalies,
    "check_compound_unique": reports.repeated_topic_positions,
    "check_pickup_time_format": reports.malformed_pickup_times,
    "check_dropoff_after_pickup": reports.dropoff_not_after_pickup,
    "silver_suite": reports.silver_expectations,
    "zone_history": jobs.zone_history_table,
    "missing_weather_hours": reports.hours_without_weather,
    "layer_row_counts": reports.drain_and_silver_counts,
    "flatten_weather_responses": jobs.published_weather_readings,
    "revenue_settlement": reports.revenue_settlement,
    "replay_weather_responses": replays.trips_after_weather_replay,
    "reconcile_trip_messages": jobs.reconciled_messages,
    "zone_demand_by_weather": reports.zone_demand_by_weather,
    "zone_weather_sensitivity": reports.zone_weather_sensitivity,
    "dim_weather": jobs.borough_weather_table,
    "attach_borough_weather": reports.trips_with_borough_weather,
    "surge_metrics_borough_weather": reports.surge_by_hour_of_day_borough_weather,
    "bronze_schema_evolution": jobs.evolving_bronze,
    "repair_late_dates": jobs.late_data_repair,
}
# Results that end in a sort keep their order.
ORDERED = {"trips_per_hour", "trips_per_hour_of_day", "bad_weather_share", "top_zones_by_revenue"}
# Means of arbitrary doubles (ratios) are plain averages, equal up to rounding.
PLAIN_AVERAGES = {"uplift_by_borough", "tip_rate_by_daypart", "volume_anomalies", "zone_weather_sensitivity"}


def test_every_reference_query_has_a_job():
    assert set(duckdb_sql.queries()) == set(JOBS)


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_connection(small_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, con, name):
    expected = con.execute(duckdb_sql.queries()[name]).fetchall()
    got = JOBS[name](spark, small_dir).collect()
    rel = 1e-12 if name in PLAIN_AVERAGES else 0.0
    assert compare(got, expected, rel=rel, ordered=name in ORDERED) == []
    if name not in {"trip_contract_violations", "bronze_suite", "reject_rate", "silver_suite"}:
        assert len(got) > 0 or name in {"check_compound_unique"}
