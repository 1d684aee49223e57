"""Hand-made rows covering each cleaning rule, each rollup, the weather
flattening and join, and the three reports, with their expected results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import reports
from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.rollups import daily_rollup, hourly_rollup, ops_daily_rollup
from farebox.operators.weather import clean_weather, flatten_weather, join_weather
from farebox.schemas import WEATHER_MEASURES

ARCHIVE_ROWS = [
    # vendor, pickup, dropoff, passengers, distance, total
    (1, "2025-01-15 08:00:00", "2025-01-15 08:10:00", 1, 2.0, 10.0),    # kept
    (1, "2025-01-15 08:00:00", "2025-01-15 08:10:00", 1, 2.0, 10.0),    # exact repeat
    (2, "2025-01-15 08:00:00", "2025-01-15 08:10:00", 1, 2.0, 10.0),    # differs in vendor only
    (1, "2025-01-15 08:30:00", "2025-01-15 09:00:30", 2, 5.5, 25.5),    # fractional minutes
    (1, "2025-01-15 23:50:00", "2025-01-16 00:20:00", 1, 8.0, 40.0),    # crosses midnight
    (1, "2025-01-16 08:00:00", "2025-01-16 08:20:00", 3, 4.0, 60.0),
    (1, "2025-07-04 17:00:00.9", "2025-07-04 17:00:01.1", 1, 0.1, 10.07),  # one whole second
    (1, "2025-07-04 17:05:00", "2025-07-04 17:20:00", 1, 3.0, 10.08),   # half-cent tie
    (1, "2024-01-31 12:00:00", "2024-01-31 12:06:00", 1, 1.0, 8.0),     # January of another year
    (1, "2025-01-15 10:00:00", "2025-01-15 10:10:00", 0, 1.0, 9.0),     # no passengers
    (1, "2025-01-15 10:00:00", "2025-01-15 10:10:00", None, 1.0, 9.0),  # null passengers
    (1, "2025-01-15 10:00:00", "2025-01-15 10:10:00", 1, 0.0, 9.0),     # zero distance
    (1, "2025-01-15 10:00:00", "2025-01-15 10:10:00", 1, 1.0, -9.0),    # negative total
    (1, None, "2025-01-15 10:10:00", 1, 1.0, 9.0),                      # null pickup
    (1, "2025-01-15 10:00:00", None, 1, 1.0, 9.0),                      # null dropoff
    (1, "2025-01-15 10:00:00", "2025-01-15 10:00:00", 1, 1.0, 9.0),     # zero duration
    (1, "2025-01-15 10:10:00", "2025-01-15 10:00:00", 1, 1.0, 9.0),     # negative duration
    (1, "2025-01-15 11:00:00", "2025-01-15 11:10:00", 1, 1.0, float("nan")),  # NaN total
]


@pytest.fixture(scope="module")
def archive(spark):
    df = spark.createDataFrame(
        ARCHIVE_ROWS, "vendor_id int, p string, d string, passenger_count bigint, trip_distance double, "
                      "total_amount double")
    return df.select("vendor_id", F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
                     F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
                     "passenger_count", "trip_distance", "total_amount")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_archive_cleaning_keeps_eight(archive):
    assert clean_archive_trips(archive).count() == 8


def test_cleaning_is_idempotent(archive):
    once = clean_archive_trips(archive)
    twice = clean_archive_trips(once.select(*archive.columns))
    assert once.count() == twice.count()


def test_daily_rollup(archive):
    got = rows(daily_rollup(clean_archive_trips(archive)), "pickup_date", "pickup_month", "total_trips",
               "avg_distance_miles", "avg_fare", "total_revenue", "avg_duration_mins")
    assert got == [
        (dt.date(2024, 1, 31), 1, 1, 1.0, 8.0, 8.0, 6.0),
        (dt.date(2025, 1, 15), 1, 4, 4.38, 21.38, 85.5, 20.13),
        (dt.date(2025, 1, 16), 1, 1, 4.0, 60.0, 60.0, 20.0),
        (dt.date(2025, 7, 4), 7, 2, 1.55, 10.08, 20.15, 7.51),
    ]


def test_hourly_rollup(archive):
    got = rows(hourly_rollup(clean_archive_trips(archive)), "pickup_date", "pickup_hour", "total_trips",
               "avg_fare", "total_revenue")
    assert got == [
        (dt.date(2024, 1, 31), 12, 1, 8.0, 8.0),
        (dt.date(2025, 1, 15), 8, 3, 15.17, 45.5),
        (dt.date(2025, 1, 15), 23, 1, 40.0, 40.0),
        (dt.date(2025, 1, 16), 8, 1, 60.0, 60.0),
        (dt.date(2025, 7, 4), 17, 2, 10.08, 20.15),
    ]


def test_reports(archive):
    clean = clean_archive_trips(archive)
    daily, hourly = daily_rollup(clean), hourly_rollup(clean)
    assert [tuple(r) for r in reports.busiest_days(daily).collect()] == [
        (dt.date(2025, 1, 15), 4, 85.5), (dt.date(2025, 7, 4), 2, 20.15),
        (dt.date(2024, 1, 31), 1, 8.0), (dt.date(2025, 1, 16), 1, 60.0)]
    assert [tuple(r) for r in reports.month_comparison(daily).collect()] == [
        (1, 6, 153.5, 29.79), (7, 2, 20.15, 10.08)]
    assert [tuple(r) for r in reports.busiest_hours(hourly).collect()] == [
        (8, 4, 37.59), (17, 2, 10.08), (12, 1, 8.0), (23, 1, 40.0)]


OPS_ROWS = [
    (1, "2025-07-01 08:00:00", "2025-07-01 08:20:00", 1, 4.0, 13.0, 2.0, 15.5),
    (1, "2025-07-01 08:00:00", "2025-07-01 08:20:00", 1, 4.0, 13.0, 2.0, 15.5),  # no dedupe here
    (2, "2025-07-01 23:40:00", "2025-07-02 00:10:00", 2, 10.0, 28.0, 0.0, 28.5),  # zero tip counts
    (3, "2025-07-02 00:00:00", "2025-07-02 00:05:00", 1, 0.5, 4.25, None, 4.75),  # null tip
    (4, "2025-07-02 09:00:00", "2025-07-02 09:30:00", 0, 6.0, 18.0, 3.0, 21.5),   # no passengers
    (5, "2025-07-03 18:00:00", "2025-07-03 19:00:00", 4, 15.0, 40.5, 8.1, 49.1),  # no weather that day
]


@pytest.fixture(scope="module")
def ops(spark):
    df = spark.createDataFrame(
        OPS_ROWS, "trip_id bigint, p string, d string, passenger_count bigint, trip_distance double, "
                  "fare_amount double, tip_amount double, total_amount double")
    return df.select("trip_id", F.col("p").cast("timestamp_ntz").alias("pickup_datetime"),
                     F.col("d").cast("timestamp_ntz").alias("dropoff_datetime"), "passenger_count",
                     "trip_distance", "fare_amount", "tip_amount", "total_amount",
                     F.lit(1).cast("bigint").alias("payment_type"),
                     F.lit(132).cast("bigint").alias("pickup_location_id"),
                     F.lit(236).cast("bigint").alias("dropoff_location_id"),
                     F.col("p").cast("timestamp_ntz").alias("created_at"))


def test_ops_daily_rollup(ops):
    got = rows(ops_daily_rollup(clean_ops_trips(ops)), "pickup_date", "total_trips", "avg_distance_miles",
               "avg_fare", "avg_tip", "total_revenue", "avg_duration_mins")
    assert got == [
        (dt.date(2025, 7, 1), 3, 6.0, 18.0, 1.33, 59.5, 23.33),
        (dt.date(2025, 7, 2), 1, 0.5, 4.25, None, 4.75, 5.0),
        (dt.date(2025, 7, 3), 1, 15.0, 40.5, 8.1, 49.1, 60.0),
    ]


PAYLOADS = [
    ("2025-07-01 22:00:00", '{"main":{"temp":75.2,"feels_like":77,"humidity":80},"weather":[{"main":"Rain",'
     '"description":"light rain"},{"main":"Mist","description":"mist"}],"wind":{"speed":9.2},'
     '"visibility":8000,"rain":{"1h":1.5}}'),
    ("2025-07-02 18:30:00", '{"main":{"temp":84,"feels_like":86.5,"humidity":45},"weather":[{"main":"Clear",'
     '"description":"clear sky"}],"wind":{"speed":4}}'),
    ("2025-07-05 18:29:59", '{"main":{"temp":70,"feels_like":70,"humidity":60},"weather":[{"main":"Clouds",'
     '"description":"few clouds"}],"wind":{"speed":6},"visibility":10000,"rain":{"3h":4},"snow":{"1h":null}}'),
    ("2025-07-06 22:00:00", '{"main":{"temp":70,"feels_like":70,"humidity":60},"weather":[],"wind":{"speed":6}}'),
    ("2025-07-07 22:00:00", "{ broken"),
]


@pytest.fixture(scope="module")
def payloads(spark):
    df = spark.createDataFrame(PAYLOADS, "f string, payload string")
    return df.select(F.col("f").cast("timestamp_ntz").alias("fetched_at"), F.lit("New York").alias("city"),
                     "payload")


def test_flatten_weather(payloads):
    got = sorted(tuple(r) for r in flatten_weather(payloads).collect())
    assert got == [
        ("2025-07-01", "2025-07-02 03:30:00", "New York", 75.2, 77.0, 80, "Rain", "light rain", 9.2, 8000, 1.5, 0.0),
        ("2025-07-02", "2025-07-03 00:00:00", "New York", 84.0, 86.5, 45, "Clear", "clear sky", 4.0, 0, 0.0, 0.0),
        ("2025-07-04", "2025-07-05 23:59:59", "New York", 70.0, 70.0, 60, "Clouds", "few clouds", 6.0, 10000,
         0.0, None),
    ]


def test_join_weather_keeps_every_trip_day(ops, payloads):
    daily = ops_daily_rollup(clean_ops_trips(ops))
    weather = clean_weather(flatten_weather(payloads))
    got = {r["pickup_date"]: r["weather_condition"] for r in join_weather(daily, weather).collect()}
    assert got == {dt.date(2025, 7, 1): "Rain", dt.date(2025, 7, 2): "Clear", dt.date(2025, 7, 3): None}
    doubled = join_weather(daily, weather.unionByName(weather.where("pickup_date = '2025-07-01'")))
    assert doubled.count() == 4
    assert set(join_weather(daily, weather).columns[-len(WEATHER_MEASURES):]) == set(WEATHER_MEASURES)
