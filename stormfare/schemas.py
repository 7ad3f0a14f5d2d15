"""Message and layer schemas.

The trip and weather payload schemas are fixed: unknown JSON fields are
ignored when decoding, and every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka-style message envelope, as read from a topic or stored as a table.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The 18 fields of a trip message, in message order.
TRIP_PAYLOAD = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("trip_duration_min", T.IntegerType()),
        T.StructField("pickup_zone_id", T.IntegerType()),
        T.StructField("dropoff_zone_id", T.IntegerType()),
        T.StructField("pickup_zone_name", T.StringType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("surge_multiplier", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
)
TRIP_FIELDS = [f.name for f in TRIP_PAYLOAD.fields]

# The 8 fields of a weather message, in message order.
WEATHER_PAYLOAD = T.StructType(
    [
        T.StructField("observation_time", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)
WEATHER_FIELDS = [f.name for f in WEATHER_PAYLOAD.fields]

# Hourly section of a stored forecast API response: parallel arrays, one
# position per hour.
WEATHER_RESPONSE_BODY = T.StructType(
    [
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("time", T.ArrayType(T.StringType())),
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
                    T.StructField("wind_speed_10m", T.ArrayType(T.DoubleType())),
                    T.StructField("weathercode", T.ArrayType(T.IntegerType())),
                ]
            ),
        )
    ]
)

KAFKA_COLUMNS = ["kafka_key", "kafka_partition", "kafka_offset", "kafka_ts"]
INGESTION_COLUMNS = ["ingestion_date", "ingestion_ts"]

BRONZE_TRIP_COLUMNS = KAFKA_COLUMNS + TRIP_FIELDS + INGESTION_COLUMNS
BRONZE_WEATHER_COLUMNS = KAFKA_COLUMNS + WEATHER_FIELDS + INGESTION_COLUMNS

WEATHER_MEASURES = ["temperature_c", "precipitation_mm", "wind_speed_kmh", "weather_code"]

SILVER_TRIP_COLUMNS = BRONZE_TRIP_COLUMNS + [
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    *WEATHER_MEASURES,
    "is_bad_weather",
]

STAGING_TRIP_COLUMNS = [
    "trip_id",
    "vendor_id",
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "pickup_zone_id",
    "dropoff_zone_id",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_borough",
    "fare_amount",
    "surge_multiplier",
    "total_amount",
    "tip_amount",
    "tolls_amount",
    "payment_type",
    *WEATHER_MEASURES,
    "is_bad_weather",
]

FCT_TRIP_COLUMNS = [
    "trip_id",
    "pickup_ts",
    "pickup_date",
    "pickup_hour",
    "pickup_zone_id",
    "dropoff_zone_id",
    "pickup_borough",
    "dropoff_borough",
    "daypart",
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "surge_multiplier",
    "tip_rate",
    "revenue_per_mile",
    "payment_type",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "is_bad_weather",
]
