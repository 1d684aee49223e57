"""Properties over generated archive rows with nulls, NaN and repeats:
rollups agree with each other and with the cleaned rows, cleaning is
idempotent, and no result depends on how the input is partitioned."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_archive_trips, reject_counts
from farebox.operators.rollups import daily_rollup, hourly_rollup
from farebox.operators.weather import join_weather
from farebox.schemas import ARCHIVE_SCHEMA, OPS_SCHEMA

BASE = dt.datetime(2025, 1, 30, 20, 0)

money = st.one_of(st.none(), st.just(float("nan")), st.floats(-20, 200).map(lambda x: round(x, 2)))
row = st.tuples(
    st.sampled_from([1, 2]),
    st.one_of(st.none(), st.integers(0, 3 * 24 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))),
    st.integers(-5, 90),
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.just(0.0), st.floats(0.1, 30).map(lambda x: round(x, 2))),
    money,
)


def _frame(spark, rows):
    full = []
    for vendor, pickup, minutes, pax, dist, total in rows:
        drop = pickup + dt.timedelta(minutes=minutes) if pickup else None
        full.append((vendor, pickup, drop, pax, dist, None, "N", 132, 236, 1, total, 0.0, 0.5, 0.0, 0.0,
                     1.0, total, None, None, 0.0))
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40).flatmap(lambda rs: st.just(rs + rs[: len(rs) // 3])))
def test_rollups_agree_and_do_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)
    clean = clean_archive_trips(df)
    n = clean.count()
    daily = sorted(daily_rollup(clean).collect())
    hourly = sorted(hourly_rollup(clean).collect())
    assert sum(r.total_trips for r in daily) == n == sum(r.total_trips for r in hourly)
    assert clean_archive_trips(clean.select(*df.columns)).count() == n
    for parts in (1, 5):
        again = clean_archive_trips(df.repartition(parts))
        assert sorted(daily_rollup(again).collect()) == daily
        assert sorted(hourly_rollup(again).collect()) == hourly


def test_join_keeps_days_when_weather_dates_are_unique(spark):
    days = spark.range(10).select(F.date_add(F.lit("2025-07-01"), F.col("id").cast("int")).alias("pickup_date"),
                                  F.col("id").alias("total_trips"))
    for c in ["avg_distance_miles", "avg_fare", "avg_tip", "total_revenue", "avg_duration_mins"]:
        days = days.withColumn(c, F.lit(1.0))
    weather = spark.range(0, 10, 2).select(
        F.date_add(F.lit("2025-07-01"), F.col("id").cast("int")).alias("pickup_date"),
        F.lit(70.0).alias("temperature_f"), F.lit(70.0).alias("feels_like_f"), F.lit(50).alias("humidity_pct"),
        F.lit("Clear").alias("weather_condition"), F.lit("clear sky").alias("weather_description"),
        F.lit(3.0).alias("wind_speed_mph"), F.lit(0.0).alias("rain_1h_mm"), F.lit(0.0).alias("snow_1h_mm"))
    joined = join_weather(days, weather)
    assert joined.count() == 10
    assert joined.where("weather_condition is not null").count() == 5


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from farebox.plans import analytics, archive, landing, ops, weather
    from farebox.plans import tables as t
    from tests.conftest import data_root
    root = data_root("sf0.001")
    queries = [archive.daily_mart, archive.hourly_mart, weather.flatten_weather, ops.late_ops_trips,
               analytics.trips_asof_weather, ops.ops_hourly_rollup]
    base = [sorted(q(spark, root).collect()) for q in queries]
    day = sorted(landing.slice_day(t.ops(spark, root), dt.date(2025, 8, 15)).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [sorted(q(spark, root).collect()) for q in queries] == base
        assert sorted(landing.slice_day(t.ops(spark, root), dt.date(2025, 8, 15)).collect()) == day
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_rejects_are_counted_without_holding_whole_rows(spark):
    no_one, unpaid = (1, BASE, 10, 0, 1.0, 5.0), (1, None, 10, 1, 1.0, float("nan"))
    archive = _frame(spark, [no_one] * 3 + [unpaid] * 2 + [(2, BASE, 10, 1, 1.0, 5.0)])
    found = reject_counts(archive, spark.createDataFrame([], OPS_SCHEMA))
    assert {(r.reason, r.rows) for r in found.collect()} == {
        ("duplicate_copy", 3), ("bad_passenger_count", 1), ("bad_total_amount", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "store_and_fwd_flag" in line]
