"""Reference SQL for DuckDB stating what the jobs return.

Each query runs over the input tables registered as views under their own
names (``trip_messages``, ``weather_messages``, ``weather_responses``,
``trip_records``, ``zones``, ``zone_snapshots``) and restates a job's result
in plain SQL, independent of the Spark code. Tests run both and compare.
Timestamps come out as UTC wall-clock ``TIMESTAMP`` values, matching Spark's
UTC session. Drain instants and dates are those the jobs use by default.
"""

from __future__ import annotations

from stormfare.plans.inputs import DEFAULT_DRAIN_AT
from stormfare.plans.jobs import (
    DEFAULT_DATE,
    DEFAULT_EVOLUTION_CUT,
    DEFAULT_FIRST_DRAIN_AT,
    DEFAULT_REPAIR_CUT,
    DEFAULT_SECOND_DRAIN_AT,
)

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _ts(text: str) -> str:
    """A UTC instant literal as a DuckDB TIMESTAMP."""
    return f"timezone('UTC', TIMESTAMPTZ '{text.replace('Z', '+00:00')}')"


def iso(col: str) -> str:
    """ISO-8601 text to a UTC TIMESTAMP; other text is NULL."""
    secs = rf"regexp_replace({col}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}})(Z|[+-].*)?$', '\1:00\2')"
    zoned = f"case when regexp_matches({secs}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') then {secs} else {secs} || '+00:00' end"
    return f"(case when regexp_full_match({col}, '{_ISO}') then timezone('UTC', try_cast({zoned} as timestamptz)) end)"


def mean(x: str) -> str:
    """Mean summed as scaled integers, as the jobs compute it."""
    return (
        f"(case when count({x}) = 0 then null "
        f"when count(*) filter (where ({x}) is not null and not (abs({x}) < 1e11)) > 0 then avg({x}) "
        f"else cast(sum(case when abs({x}) < 1e11 then cast(round(({x}) * 10000.0) as bigint) end) as double) "
        f"/ cast(count({x}) as double) / 10000.0 end)"
    )


def total(x: str) -> str:
    """Sum summed as scaled integers, as the jobs compute it."""
    return (
        f"(case when count({x}) = 0 then null "
        f"when count(*) filter (where ({x}) is not null and not (abs({x}) < 1e11)) > 0 then sum({x}) "
        f"else cast(sum(case when abs({x}) < 1e11 then cast(round(({x}) * 10000.0) as bigint) end) as double) "
        f"/ 10000.0 end)"
    )


def _field(kind: str, name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    if kind == "string":
        return f"(case when {t} = 'VARCHAR' then json_extract_string(j, '$.{name}') end) as {name}"
    if kind == "int":
        return f"(case when {t} in ('UBIGINT', 'BIGINT') then try_cast(json_extract_string(j, '$.{name}') as integer) end) as {name}"
    return f"(case when {t} in ('UBIGINT', 'BIGINT', 'DOUBLE') then cast(json_extract(j, '$.{name}') as double) end) as {name}"


TRIP_FIELD_KINDS = [
    ("trip_id", "string"),
    ("vendor_id", "int"),
    ("pickup_datetime", "string"),
    ("dropoff_datetime", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("trip_duration_min", "int"),
    ("pickup_zone_id", "int"),
    ("dropoff_zone_id", "int"),
    ("pickup_zone_name", "string"),
    ("pickup_borough", "string"),
    ("dropoff_borough", "string"),
    ("fare_amount", "double"),
    ("surge_multiplier", "double"),
    ("total_amount", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("payment_type", "int"),
]
WEATHER_FIELD_KINDS = [
    ("observation_time", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("temperature_c", "double"),
    ("precipitation_mm", "double"),
    ("wind_speed_kmh", "double"),
    ("weather_code", "int"),
    ("ingested_at", "string"),
]
TRIP_NAMES = [n for n, _ in TRIP_FIELD_KINDS]
KAFKA = ["kafka_key", "kafka_partition", "kafka_offset", "kafka_ts"]
BRONZE_TRIPS = KAFKA + TRIP_NAMES + ["ingestion_date", "ingestion_ts"]
BRONZE_WEATHER = KAFKA + [n for n, _ in WEATHER_FIELD_KINDS] + ["ingestion_date", "ingestion_ts"]
SILVER = BRONZE_TRIPS + [
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "weather_code",
    "is_bad_weather",
]


def decoded(table: str, kinds, at: str, where: str = "true", extra=()) -> str:
    """Bronze rows of one drain of a topic table."""
    fields = ",\n    ".join(_field(k, n) for n, k in list(kinds) + list(extra))
    return f"""(select kafka_key, kafka_partition, kafka_offset, kafka_ts,
    {fields},
    cast({_ts(at)} as date) as ingestion_date, {_ts(at)} as ingestion_ts
  from (select try(decode(key)) as kafka_key, "partition" as kafka_partition, "offset" as kafka_offset,
          timezone('UTC', "timestamp") as kafka_ts,
          case when json_valid(try(decode(value))) and json_type(try(decode(value))) = 'OBJECT'
               then try(decode(value))::json end as j
        from {table} where {where}))"""


def bronze_trips(at: str = DEFAULT_DRAIN_AT, where: str = "true") -> str:
    return decoded("trip_messages", TRIP_FIELD_KINDS, at, where)


def bronze_weather(at: str = DEFAULT_DRAIN_AT) -> str:
    return decoded("weather_messages", WEATHER_FIELD_KINDS, at)


def hourly(bw: str) -> str:
    """The latest reading per observation hour."""
    return f"""(select obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code from (
    select *, row_number() over (partition by obs_hour
             order by ing desc nulls last, kafka_offset desc, kafka_partition desc) as rn
    from (select *, date_trunc('hour', {iso('observation_time')}) as obs_hour, {iso('ingested_at')} as ing
          from {bw}) where obs_hour is not null) where rn = 1)"""


def silver(bt: str, bw: str, date: str | None = None, order: str = "ingestion_ts desc, ") -> str:
    """Silver trips over the given bronze tables (all dates, or one)."""
    date_filter = "pickup_date is not null" if date is None else f"pickup_date = DATE '{date}'"
    cols = ", ".join(f"t.{c}" for c in BRONZE_TRIPS)
    return f"""(select {cols}, t.pickup_ts, t.pickup_date, t.pickup_hour,
    h.temperature_c, h.precipitation_mm, h.wind_speed_kmh, h.weather_code,
    (h.precipitation_mm >= 1.0 or h.wind_speed_kmh >= 30) as is_bad_weather
  from (select * from (
      select *, row_number() over (partition by trip_id
               order by {order}kafka_offset desc, kafka_partition desc) as rn
      from (select *, cast(pickup_ts as date) as pickup_date, date_trunc('hour', pickup_ts) as pickup_hour
            from (select *, {iso('pickup_datetime')} as pickup_ts from {bt})
            where fare_amount > 0 and passenger_count between 1 and 6 and trip_distance > 0))
    where rn = 1 and {date_filter}) t
  left join {hourly(bw)} h on t.pickup_hour = h.obs_hour)"""


SILVER_ALL = silver(bronze_trips(), bronze_weather())

DAYPART = """(case when hour(pickup_ts) between 6 and 9 then 'morning_rush'
  when hour(pickup_ts) between 10 and 15 then 'midday'
  when hour(pickup_ts) between 16 and 19 then 'evening_rush'
  when hour(pickup_ts) between 20 and 23 then 'night' else 'late_night' end)"""


def fct(s: str) -> str:
    return f"""(select trip_id, pickup_ts, pickup_date, pickup_hour, pickup_zone_id, dropoff_zone_id,
    pickup_borough, dropoff_borough, {DAYPART} as daypart, passenger_count, trip_distance,
    trip_duration_min, fare_amount, tip_amount, tolls_amount, total_amount, surge_multiplier,
    case when fare_amount > 0 then tip_amount / fare_amount end as tip_rate,
    case when trip_distance > 0 then total_amount / trip_distance end as revenue_per_mile,
    payment_type, temperature_c, precipitation_mm, wind_speed_kmh, is_bad_weather from {s})"""


FCT = fct(SILVER_ALL)


def dim_zones(s: str) -> str:
    return f"""(select distinct pickup_zone_id as zone_id, pickup_zone_name as zone_name, pickup_borough as borough
  from {s} where pickup_zone_id is not null)"""


def surge(src: str, key: str = "pickup_hour", measure: str = "fare_amount", flag: str = "is_bad_weather") -> str:
    keyexpr = "pickup_hour" if key == "pickup_hour" else "cast(hour(pickup_ts) as integer) as hour_of_day"
    keyname = "pickup_hour" if key == "pickup_hour" else "hour_of_day"
    good = f"case when {flag} = false then {{}} end"
    bad = f"case when {flag} = true then {{}} end"
    return f"""(select pickup_borough, pickup_zone_name, {keyname}, trips_good, trips_bad, fare_good, fare_bad,
    case when fare_good > 0 then (fare_bad - fare_good) / fare_good end as fare_uplift_pct, surge_good, surge_bad
  from (select pickup_borough, pickup_zone_name, {keyexpr},
      count(*) filter (where {flag} = false) as trips_good,
      count(*) filter (where {flag} = true) as trips_bad,
      {mean(good.format(measure))} as fare_good,
      {mean(bad.format(measure))} as fare_bad,
      {mean(good.format('surge_multiplier'))} as surge_good,
      {mean(bad.format('surge_multiplier'))} as surge_bad
    from {src} group by all))"""


def quality(s: str) -> str:
    f = fct(s)
    dz = dim_zones(s)
    sm = surge(s)
    return f"""
select 'silver_trips' as "table", 'trip_id' as "column", 'not_null' as "check", (select count(*) from {s} where trip_id is null) as failures
union all select 'silver_trips', 'trip_id', 'unique', (select count(*) from (select trip_id from {s} where trip_id is not null group by 1 having count(*) > 1))
union all select 'silver_trips', 'pickup_date', 'not_null', (select count(*) from {s} where pickup_date is null)
union all select 'silver_trips', 'fare_amount', 'not_null', (select count(*) from {s} where fare_amount is null)
union all select 'silver_trips', 'fare_amount', 'accepted_range', (select count(*) from {s} where fare_amount < 0)
union all select 'fct_trips', 'trip_id', 'not_null', (select count(*) from {f} where trip_id is null)
union all select 'fct_trips', 'trip_id', 'unique', (select count(*) from (select trip_id from {f} where trip_id is not null group by 1 having count(*) > 1))
union all select 'fct_trips', 'pickup_zone_id', 'not_null', (select count(*) from {f} where pickup_zone_id is null)
union all select 'fct_trips', 'pickup_zone_id', 'relationships', (select count(*) from {f} c where pickup_zone_id is not null and not exists (select 1 from {dz} p where p.zone_id = c.pickup_zone_id))
union all select 'fct_trips', 'total_amount', 'not_null', (select count(*) from {f} where total_amount is null)
union all select 'fct_trips', 'total_amount', 'accepted_range', (select count(*) from {f} where total_amount < 0)
union all select 'fct_trips', 'passenger_count', 'accepted_range', (select count(*) from {f} where passenger_count < 1 or passenger_count > 6)
union all select 'fct_trips', 'payment_type', 'accepted_values', (select count(distinct payment_type) from {f} where payment_type not in (1, 2, 3, 4))
union all select 'dim_zones', 'zone_id', 'not_null', (select count(*) from {dz} where zone_id is null)
union all select 'dim_zones', 'zone_id', 'unique', (select count(*) from (select zone_id from {dz} where zone_id is not null group by 1 having count(*) > 1))
union all select 'dim_zones', 'borough', 'accepted_values', (select count(distinct borough) from {dz} where borough not in ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'EWR'))
union all select 'surge_metrics', 'pickup_zone_name', 'not_null', (select count(*) from {sm} where pickup_zone_name is null)
"""


BT = bronze_trips()


def _flat(keep_fetch: bool = False) -> str:
    extra = ", fetched_at" if keep_fetch else ""
    return f"""(select response_id, borough, t as observation_time, latitude, longitude,
    try_cast(json_extract(j, '$.hourly.temperature_2m[' || (i - 1) || ']') as double) as temperature_c,
    try_cast(json_extract(j, '$.hourly.precipitation[' || (i - 1) || ']') as double) as precipitation_mm,
    try_cast(json_extract(j, '$.hourly.wind_speed_10m[' || (i - 1) || ']') as double) as wind_speed_kmh,
    try_cast(json_extract(j, '$.hourly.weathercode[' || (i - 1) || ']') as integer) as weather_code,
    strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' as ingested_at{extra}
  from (select *, unnest(ts) as t, generate_subscripts(ts, 1) as i from (
      select *, json_extract_string(j, '$.hourly.time[*]') as ts from (
        select *, case when json_valid(body) and json_type(body) = 'OBJECT' then body::json end as j
        from weather_responses)
      where json_type(j, '$.hourly.time') = 'ARRAY')))"""


def _dim_weather() -> str:
    return f"""(select borough, obs_hour, temperature_c, precipitation_mm, wind_speed_kmh, weather_code,
    (precipitation_mm >= 1.0 or wind_speed_kmh >= 30) as is_bad_weather from (
    select *, row_number() over (partition by borough, obs_hour
              order by fetched_at desc nulls last, response_id desc nulls last) as rn
    from (select *, date_trunc('hour', {iso('observation_time')}) as obs_hour from {_flat(True)})
    where borough is not null and obs_hour is not null) where rn = 1)"""


def _borough_silver() -> str:
    cols = ", ".join(f"s.{c}" for c in SILVER if c not in ("temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_code", "is_bad_weather"))
    return f"""(select {cols}, d.temperature_c, d.precipitation_mm, d.wind_speed_kmh, d.weather_code, d.is_bad_weather
  from {SILVER_ALL} s left join {_dim_weather()} d
  on s.pickup_borough = d.borough and s.pickup_hour = d.obs_hour)"""


_VALID = "coalesce(fare_amount > 0, false) and coalesce(passenger_count between 1 and 6, false) and coalesce(trip_distance > 0, false)"

# Silver is built anew from the messages known at each midnight.
REVENUE_SETTLEMENT = f"""with valid as (select *, cast({iso('pickup_datetime')} as date) as pickup_date from {BT} where {_VALID}),
    midnights as (select distinct cast(d.pickup_date + cast(k.k + 1 as integer) as date) as midnight
      from (select distinct pickup_date from valid where pickup_date is not null) d, (select unnest(range(15)) as k) k
      union select DATE '9999-01-01'),
    state as (select midnight, pickup_date, total_amount from (
        select midnight, v.*, row_number() over (partition by midnight, trip_id order by kafka_offset desc, kafka_partition desc) as rn
        from midnights join valid v on v.kafka_ts < midnight) where rn = 1 and pickup_date is not null),
    days as (select midnight, pickup_date, count(*) as trips, {total('total_amount')} as revenue from state group by 1, 2),
    final as (select pickup_date, revenue as final_revenue from days where midnight = DATE '9999-01-01')
  select pickup_date, cast(midnight - pickup_date - 1 as integer) as days_after, trips, revenue, final_revenue,
    case when final_revenue <> 0 then revenue / final_revenue end as settled
  from days left join final using (pickup_date) where midnight - pickup_date between 1 and 15"""

RECONCILED_MESSAGES = f"""with messages as (select distinct kafka_partition, kafka_offset, trip_id, {iso('pickup_datetime')} as pickup_ts,
      not coalesce(fare_amount > 0, false) as bad_fare, not coalesce(passenger_count between 1 and 6, false) as bad_passengers,
      not coalesce(trip_distance > 0, false) as bad_distance from {BT}),
    kept as (select trip_id as kept_id, kafka_partition as at_partition, kafka_offset as at_offset from (
        select *, row_number() over (partition by trip_id order by kafka_offset desc, kafka_partition desc) as rn
        from messages where not (bad_fare or bad_passengers or bad_distance)) where rn = 1),
    judged as (select *, case when bad_fare or bad_passengers or bad_distance then 'rejected'
        when kafka_partition <> at_partition or kafka_offset <> at_offset then 'superseded'
        when pickup_ts is null then 'undated' else 'silver' end as outcome
      from messages left join kept on trip_id is not distinct from kept_id)
  select kafka_partition, kafka_offset, trip_id, outcome, bad_fare, bad_passengers, bad_distance,
    case when outcome = 'superseded' then at_partition end as kept_partition,
    case when outcome = 'superseded' then at_offset end as kept_offset from judged"""


# Trips with the latest reading of their hour, where readings of stored responses count as published after all messages.
REPLAYED_WEATHER = f"""with readings as (
    select observation_time, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, ingested_at,
      0 as published, 0 as response_id, kafka_offset, kafka_partition from {bronze_weather()}
    union all select observation_time, temperature_c, precipitation_mm, wind_speed_kmh, weather_code, ingested_at,
      1, response_id, 0, 0 from {_flat()} where borough = 'Manhattan'),
  ranked as (select *, date_trunc('hour', {iso('observation_time')}) as obs_hour, row_number() over (
      partition by date_trunc('hour', {iso('observation_time')})
      order by {iso('ingested_at')} desc nulls last, published desc, response_id desc, kafka_offset desc, kafka_partition desc) as rn
    from readings)
  select s.trip_id, s.pickup_date, s.pickup_hour, r.temperature_c, r.precipitation_mm, r.wind_speed_kmh, r.weather_code,
    (r.precipitation_mm >= 1.0 or r.wind_speed_kmh >= 30) as is_bad_weather
  from {SILVER_ALL} s left join ranked r on s.pickup_hour = r.obs_hour and r.rn = 1"""


def queries() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result is fully stated."""
    s = SILVER_ALL
    f = FCT
    en = f"(select *, {DAYPART} as daypart from {s})"
    repair_bronze = (
        f"(select * from {bronze_trips(DEFAULT_FIRST_DRAIN_AT, _before(DEFAULT_REPAIR_CUT))} union all "
        f"select * from {bronze_trips(DEFAULT_SECOND_DRAIN_AT, 'not ' + _before(DEFAULT_REPAIR_CUT))})"
    )
    out = {
        "ingest_trip_messages": f"select * from {BT}",
        "ingest_weather_messages": f"select * from {bronze_weather()}",
        "silver_trips": f"select * from {s}",
        "silver_trips_for_date": f"select * from {silver(BT, bronze_weather(), DEFAULT_DATE)}",
        "fct_trips": f"select * from {f}",
        "dim_zones": f"select * from {dim_zones(s)}",
        "zone_hour_stats": f"""select pickup_borough, pickup_zone_name, pickup_hour, is_bad_weather, count(*) as trips,
    {mean('fare_amount')} as avg_fare, {mean('surge_multiplier')} as avg_surge,
    {mean('precipitation_mm')} as avg_precip_mm, {mean('wind_speed_kmh')} as avg_wind_kmh
  from {s} group by all""",
        "surge_metrics": f"select * from {surge(s)}",
        "surge_metrics_hour_of_day": f"select * from {surge(s, 'hour_of_day')}",
        "surge_metrics_total_amount": f"select * from {surge(s, 'hour_of_day', 'total_amount')}",
        "uplift_by_borough": f"select pickup_borough, avg(fare_uplift_pct) as avg_uplift from {surge(s, 'hour_of_day')} group by 1 order by 2 desc nulls last",
        "trips_per_hour": f"select pickup_hour, count(*) as trips from {f} group by 1 order by 1",
        "trips_per_hour_of_day": f"select cast(hour(pickup_ts) as integer) as hour_of_day, count(*) as trips from {f} group by 1 order by 1",
        "top_zones_by_revenue": f"select pickup_zone_id, {total('total_amount')} as revenue from {f} group by 1 order by 2 desc nulls last, 1 asc nulls last limit 10",
        "tip_rate_by_daypart": f"select daypart, avg(tip_rate) as avg_tip_rate from {f} group by 1",
        "bad_weather_share": f"""select pickup_date, case when count(is_bad_weather) > 0 then
      cast(count(*) filter (where is_bad_weather) as double) / cast(count(is_bad_weather) as double) end as bad_share
  from {f} group by 1 order by 1""",
        "zone_running_avg": f"""select pickup_zone_id, pickup_date, daily_revenue, avg_revenue_7d from (
    select d.pickup_zone_id, d.pickup_date, d.daily_revenue,
      (select {mean('p.daily_revenue')} from daily p where p.pickup_zone_id = d.pickup_zone_id
         and p.pickup_date between d.pickup_date - 6 and d.pickup_date) as avg_revenue_7d
    from daily d)""",
        "zone_rank": f"""select pickup_borough, pickup_zone_id, revenue,
    cast(rank() over (partition by pickup_borough order by revenue desc nulls last) as integer) as revenue_rank
  from (select pickup_borough, pickup_zone_id, {total('total_amount')} as revenue from {f}
        where pickup_borough is not null and pickup_zone_id is not null group by all)""",
        "fare_heatmap": "select pickup_zone_id, "
        + ", ".join(
            f"{mean(f'case when daypart = {chr(39)}{d}{chr(39)} then fare_amount end')} as {d}"
            for d in ("morning_rush", "midday", "evening_rush", "night", "late_night")
        )
        + f" from {f} where pickup_zone_id is not null group by 1",
        "surge_vs_precipitation": f"""select case when not isnan(precipitation_mm) then cast(floor(precipitation_mm) as integer) end as precip_bucket,
    count(*) as trips, {mean('surge_multiplier')} as avg_surge from {f} group by 1""",
        "quality_report": quality(s),
        "daily_refresh": quality(silver(BT, bronze_weather(), DEFAULT_DATE)),
        "check_zone_relationships": f"""select trip_id, side, zone_id from (
    select trip_id, 'pickup' as side, pickup_zone_id as zone_id from {f}
    union all select trip_id, 'dropoff', dropoff_zone_id from {f}) x
  where zone_id is not null and zone_id not in (select zone_id from zones where zone_id is not null)""",
        "trip_contract_violations": f"""select * from (select
    count(*) filter (where trip_id is null or pickup_datetime is null or dropoff_datetime is null
      or pickup_zone_id is null or dropoff_zone_id is null or fare_amount is null or total_amount is null
      or passenger_count is null or trip_distance is null) as required_fields,
    count(*) filter (where not (fare_amount > 0)) as fare_positive,
    count(*) filter (where total_amount < fare_amount) as total_covers_fare,
    count(*) filter (where pickup_zone_id is not null and pickup_zone_id not in (select zone_id from zones where zone_id is not null)) as pickup_zone_known,
    count(*) filter (where dropoff_zone_id is not null and dropoff_zone_id not in (select zone_id from zones where zone_id is not null)) as dropoff_zone_known,
    count(*) filter (where passenger_count < 1 or passenger_count > 6) as passengers_in_range,
    count(*) filter (where surge_multiplier not in (1.0, 1.25, 1.5, 2.0)) as surge_valid
  from {BT}) unpivot (violations for rule in (required_fields, fare_positive, total_covers_fare,
    pickup_zone_known, dropoff_zone_known, passengers_in_range, surge_valid))""",
        "bronze_suite": f"""select 'trip_id' as "column", 'not_null' as "check", count(*) filter (where trip_id is null) as failures from {BT}
  union all select 'pickup_datetime', 'not_null', count(*) filter (where pickup_datetime is null) from {BT}
  union all select 'fare_amount', 'not_null', count(*) filter (where fare_amount is null) from {BT}
  union all select 'passenger_count', 'between_1_6', count(*) filter (where passenger_count < 1 or passenger_count > 6) from {BT}
  union all select 'fare_amount', 'between_0_1000', count(*) filter (where fare_amount < 0 or fare_amount > 1000) from {BT}""",
        "reject_rate": f"""select reason, rejected, total, cast(rejected as double) / cast(total as double) as rate,
    cast(rejected as double) / cast(total as double) > 0.01 as alert
  from (select count(*) as total,
      count(*) filter (where not coalesce(fare_amount > 0, false)) as fare,
      count(*) filter (where not coalesce(passenger_count between 1 and 6, false)) as passengers,
      count(*) filter (where not coalesce(trip_distance > 0, false)) as distance,
      count(*) filter (where not coalesce(fare_amount > 0, false) or not coalesce(passenger_count between 1 and 6, false)
        or not coalesce(trip_distance > 0, false)) as "any"
    from {BT}) unpivot (rejected for reason in (fare, passengers, distance, "any"))""",
        "volume_anomalies": """select day, messages, trailing_mean, trailing_stddev,
    coalesce(case when trailing_stddev is not null then
      messages < trailing_mean - 3 * trailing_stddev or messages > trailing_mean + 3 * trailing_stddev end, false) as is_anomaly
  from (select day, messages,
      avg(cast(messages as double)) over w as trailing_mean,
      stddev_samp(cast(messages as double)) over w as trailing_stddev
    from (select cast(d as date) as day, coalesce(n, 0) as messages
      from (select unnest(generate_series(min(day), max(day), interval 1 day)) as d
            from (select cast(timezone('UTC', "timestamp") as date) as day from trip_messages)) g
      left join (select cast(timezone('UTC', "timestamp") as date) as day, count(*) as n from trip_messages group by 1) c
        on cast(g.d as date) = c.day)
    window w as (order by day rows between 7 preceding and 1 preceding))""",
        "check_compound_unique": f"""select kafka_partition, kafka_offset, count(*) as copies from {BT}
  where kafka_partition is not null and kafka_offset is not null group by 1, 2 having count(*) > 1""",
        "check_pickup_time_format": f"""select kafka_partition, kafka_offset, pickup_datetime from {BT}
  where pickup_datetime is not null and not regexp_full_match(pickup_datetime,
    '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')""",
        "check_dropoff_after_pickup": f"""select trip_id, pickup_ts, dropoff_ts from (select trip_id, pickup_ts, {iso('dropoff_datetime')} as dropoff_ts from {s})
  where pickup_ts is not null and dropoff_ts is not null and dropoff_ts <= pickup_ts""",
        "silver_suite": f"""select 'compound_unique_trip_id' as expectation, (select count(*) from {s} where trip_id in
      (select trip_id from {s} where trip_id is not null group by 1 having count(*) > 1)) as failures
  union all select 'pickup_date_format', (select count(*) from {s} where pickup_date is not null
      and not regexp_full_match(strftime(pickup_date, '%Y-%m-%d'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'))
  union all select 'dropoff_after_pickup', (select count(*) from (select pickup_ts, {iso('dropoff_datetime')} as d from {s})
      where pickup_ts is not null and d is not null and d <= pickup_ts)""",
        "zone_history": """select zone_id, zone_name, borough, snapshot_date as valid_from,
    lead(snapshot_date) over (partition by zone_id order by snapshot_date) as valid_to,
    lead(snapshot_date) over (partition by zone_id order by snapshot_date) is null as is_current
  from (select *, row_number() over (partition by zone_id order by snapshot_date) as rn,
      lag(zone_name) over (partition by zone_id order by snapshot_date) as pn,
      lag(borough) over (partition by zone_id order by snapshot_date) as pb
    from (select distinct zone_id, snapshot_date, zone_name, borough from zone_snapshots))
  where rn = 1 or pn is distinct from zone_name or pb is distinct from borough""",
        "missing_weather_hours": f"""select pickup_date, count(*) as trips, count(*) filter (where h.obs_hour is null) as trips_without_reading,
    count(distinct case when h.obs_hour is null then s.pickup_hour end) as hours_without_reading
  from {s} s left join {hourly(bronze_weather())} h on s.pickup_hour = h.obs_hour group by 1""",
        "layer_row_counts": f"""select 'bronze_trips' as layer, ingestion_date as part_date, count(*) as rows from {BT} group by 2
  union all select 'bronze_weather', ingestion_date, count(*) from {bronze_weather()} group by 2
  union all select 'silver_trips', pickup_date, count(*) from {s} group by 2""",
        "flatten_weather_responses": f"select * from {_flat()}",
        "dim_weather": f"select * from {_dim_weather()}",
        "attach_borough_weather": f"""select trip_id, pickup_borough, pickup_hour, temperature_c, precipitation_mm,
    wind_speed_kmh, weather_code, is_bad_weather from {_borough_silver()}""",
        "surge_metrics_borough_weather": f"select * from {surge(_borough_silver(), 'hour_of_day')}",
        "bronze_schema_evolution": f"""select kafka_partition, kafka_offset, trip_id, null::double as congestion_surcharge, ingestion_ts
    from {bronze_trips('2026-03-16T00:30:00Z', _before(DEFAULT_EVOLUTION_CUT))}
  union all select kafka_partition, kafka_offset, trip_id, congestion_surcharge, ingestion_ts
    from {decoded('trip_messages', TRIP_FIELD_KINDS, DEFAULT_DRAIN_AT, 'not ' + _before(DEFAULT_EVOLUTION_CUT), [('congestion_surcharge', 'double')])}""",
        "revenue_settlement": REVENUE_SETTLEMENT,
        "replay_weather_responses": REPLAYED_WEATHER,
        "reconcile_trip_messages": RECONCILED_MESSAGES,
        "zone_demand_by_weather": f"""with trips as (select *, cast(hour(pickup_ts) as integer) as hour_of_day from {s} where is_bad_weather is not null),
    hours as (select hour_of_day, count(distinct pickup_hour) filter (where not is_bad_weather) as hours_good,
      count(distinct pickup_hour) filter (where is_bad_weather) as hours_bad from trips group by 1),
    zones as (select pickup_zone_id, hour_of_day, count(*) filter (where not is_bad_weather) as trips_good,
      count(*) filter (where is_bad_weather) as trips_bad from trips group by 1, 2),
    rates as (select pickup_zone_id, hour_of_day, hours_good, hours_bad, trips_good, trips_bad,
      trips_good / nullif(hours_good, 0) as rate_good, trips_bad / nullif(hours_bad, 0) as rate_bad from zones join hours using (hour_of_day))
  select *, case when rate_good > 0 then (rate_bad - rate_good) / rate_good end as demand_change from rates""",
        "zone_weather_sensitivity": f"""select *, fare_uplift - margin as uplift_low, fare_uplift + margin as uplift_high from (
    select * exclude (v_good, v_bad), fare_bad - fare_good as fare_uplift, (fare_bad - fare_good) / fare_good as fare_uplift_pct,
      case when trips_good > 1 and trips_bad > 1 then 1.96 * sqrt(v_good / trips_good + v_bad / trips_bad) end as margin
    from (select pickup_zone_id, count(*) filter (where not is_bad_weather) as trips_good, count(*) filter (where is_bad_weather) as trips_bad,
        {mean('case when not is_bad_weather then fare_amount end')} as fare_good, {mean('case when is_bad_weather then fare_amount end')} as fare_bad,
        var_samp(fare_amount) filter (where not is_bad_weather) as v_good, var_samp(fare_amount) filter (where is_bad_weather) as v_bad
      from {s} where not isnan(fare_amount) group by 1))""".replace("select *, fare_uplift - margin", "select * exclude (margin), fare_uplift - margin"),
        "repair_late_dates": f"select * from {silver(repair_bronze, bronze_weather(DEFAULT_FIRST_DRAIN_AT))}",
    }
    out["zone_running_avg"] = (
        f"with daily as (select pickup_zone_id, pickup_date, {total('total_amount')} as daily_revenue "
        f"from {f} where pickup_zone_id is not null group by all) " + out["zone_running_avg"]
    )
    return out


def _before(cut: str) -> str:
    return f"\"timestamp\" < TIMESTAMPTZ '{cut.replace('Z', '+00:00')}'"
