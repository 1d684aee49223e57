"""Declared schemas of the raw sources and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

ARCHIVE_COLUMNS = [
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecode_id", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]
ARCHIVE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ARCHIVE_COLUMNS])

# The five archive columns the marts need, with the type families they may have.
ARCHIVE_REQUIRED = {
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "integer",
    "trip_distance": "number",
    "total_amount": "number",
}

OPS_COLUMNS = [
    ("trip_id", T.LongType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("pickup_location_id", T.LongType()),
    ("dropoff_location_id", T.LongType()),
    ("created_at", T.TimestampNTZType()),
]
OPS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OPS_COLUMNS])
OPS_NAMES = [n for n, _ in OPS_COLUMNS]

WEATHER_COLUMNS = [
    ("date", T.StringType()),
    ("timestamp", T.StringType()),
    ("city", T.StringType()),
    ("temperature_f", T.DoubleType()),
    ("feels_like_f", T.DoubleType()),
    ("humidity_pct", T.IntegerType()),
    ("weather_condition", T.StringType()),
    ("weather_description", T.StringType()),
    ("wind_speed_mph", T.DoubleType()),
    ("visibility_meters", T.IntegerType()),
    ("rain_1h_mm", T.DoubleType()),
    ("snow_1h_mm", T.DoubleType()),
]
WEATHER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WEATHER_COLUMNS])
WEATHER_NAMES = [n for n, _ in WEATHER_COLUMNS]

# Weather measures carried into the joined mart, in mart column order.
WEATHER_MEASURES = [
    "temperature_f", "feels_like_f", "humidity_pct", "weather_condition",
    "weather_description", "wind_speed_mph", "rain_1h_mm", "snow_1h_mm",
]

DAILY_MART_COLUMNS = ["pickup_date", "pickup_month", "total_trips", "avg_distance_miles",
                      "avg_fare", "total_revenue", "avg_duration_mins"]
HOURLY_MART_COLUMNS = ["pickup_date", "pickup_hour", "total_trips", "avg_fare", "total_revenue"]
OPS_DAILY_COLUMNS = ["pickup_date", "total_trips", "avg_distance_miles", "avg_fare", "avg_tip",
                     "total_revenue", "avg_duration_mins"]
JOINED_MART_COLUMNS = OPS_DAILY_COLUMNS + WEATHER_MEASURES

DAILY_MART_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()), T.StructField("pickup_month", T.IntegerType()),
    T.StructField("total_trips", T.LongType()), T.StructField("avg_distance_miles", T.DoubleType()),
    T.StructField("avg_fare", T.DoubleType()), T.StructField("total_revenue", T.DoubleType()),
    T.StructField("avg_duration_mins", T.DoubleType()),
])
HOURLY_MART_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()), T.StructField("pickup_hour", T.IntegerType()),
    T.StructField("total_trips", T.LongType()), T.StructField("avg_fare", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
])
