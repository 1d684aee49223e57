"""Corrections of stored trips: repaired landings and archive months delivered again."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.quality import column_profile, ops_reinserted_duplicates
from farebox.operators.rollups import daily_rollup, hourly_rollup, ops_daily_rollup
from farebox.operators.weather import home_weather_by_date, join_weather
from farebox.plans import maintain
from farebox.plans import tables as t
from farebox.plans.landing import land_parquet_days
from farebox.plans.reissue import reissue_archive_month, store_archive
from farebox.schemas import ARCHIVE_SCHEMA, OPS_NAMES
from farebox.sources.files import list_files, scan_day_partitions, write_mart
from tests.conftest import data_root


def rows(df):
    """All rows as texts, in which NaN equals NaN."""
    return sorted(str(tuple(r)) for r in df.collect())


def files_by_day(spark, landing):
    return {(r.year, r.month, r.day, r.path) for r in list_files(spark, landing).collect()}


def test_a_stopped_repair_is_completed_and_then_changes_nothing(spark, scratch_dir, monkeypatch):
    root, base = data_root("sf0.001"), os.path.join(scratch_dir, "repair")
    landing, mart, journal = (os.path.join(base, n) for n in ("landing", "mart", "journal"))
    trips = t.ops(spark, root).select(*OPS_NAMES)
    weather = home_weather_by_date(t.weather_records(spark, root))
    day = F.to_date("pickup_datetime")
    in_time = trips.withColumn("_day", day).where(F.col("created_at") < F.date_add("_day", 1).cast("timestamp_ntz"))
    land_parquet_days(in_time, landing, "_day")

    def joined():
        return join_weather(ops_daily_rollup(clean_ops_trips(scan_day_partitions(spark, landing))), weather)

    write_mart(joined(), mart, "pickup_date")
    copies = ops_reinserted_duplicates(trips)
    wanted = trips.where(day.isNotNull()).join(copies, "trip_id", "left_anti")
    before, write = files_by_day(spark, landing), maintain._write_days

    def stops(rows, root):
        write(rows.where(F.dayofmonth("day") < 10), root)  # only some days are replaced
        raise RuntimeError("stopped")

    def repair():
        return maintain.repair_ops_days(spark, trips, weather, landing, mart, journal).collect()

    monkeypatch.setattr(maintain, "_write_days", stops)
    with pytest.raises(RuntimeError):
        repair()
    monkeypatch.setattr(maintain, "_write_days", write)
    assert repair() == []  # all that was left was to complete the first run
    assert rows(scan_day_partitions(spark, landing).select(*OPS_NAMES)) == rows(wanted.select(*OPS_NAMES))
    expected = joined()
    assert rows(spark.read.parquet(mart).select(*expected.columns)) == rows(expected)

    late = trips.limit(1).withColumns({"trip_id": F.lit(-1).cast("long"), "fare_amount": F.lit(1.25)})
    trips, before = trips.unionByName(late), files_by_day(spark, landing)
    changed = repair()
    assert [(r.added_trips, r.removed_trips) for r in changed] == [(1, 0)]
    touched = {f[:3] for f in before ^ files_by_day(spark, landing)}
    assert touched == {(d.year, d.month, d.day) for d in (r.pickup_date for r in changed)}


def archive_rows(spark, trips):
    """Made-up trips of (pickup, total amount)."""
    made = [{"tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=9), "passenger_count": 1,
             "trip_distance": 2.0, "total_amount": amount} for at, amount in trips]
    return spark.createDataFrame([tuple(m.get(n) for n in ARCHIVE_SCHEMA.names) for m in made], ARCHIVE_SCHEMA)


def test_a_reissued_month_replaces_the_stored_one(spark, scratch_dir):
    table, daily, hourly = (os.path.join(scratch_dir, "reissue", n) for n in ("archive", "daily", "hourly"))
    june, july = dt.datetime(2025, 6, 30, 8), dt.datetime(2025, 7, 1, 8)
    day, year = dt.timedelta(days=1), dt.timedelta(days=365)
    other = [(june, 10.0), (july - year, 11.0)]
    stored = archive_rows(spark, other + [(july, 5.0), (july, 5.0), (july, 6.0), (july + day, 7.0)])
    store_archive(stored, table)
    write_mart(daily_rollup(clean_archive_trips(stored)), daily, "pickup_month")
    write_mart(hourly_rollup(clean_archive_trips(stored)), hourly, "pickup_date")
    new = [(july, 5.0), (july, 8.5), (july + 2 * day, 9.0), (july + 2 * day, float("nan"))]

    def take_in(trips):
        report = reissue_archive_month(spark, archive_rows(spark, trips), 2025, 7, table, daily, hourly)
        return {r.pickup_date.day: tuple(r)[1:] for r in report.collect()}

    assert take_in(new) == {1: (2, 2, 1, 1, 11.0, 13.5), 2: (1, 0, 0, 1, 7.0, 0.0), 3: (0, 1, 1, 0, 0.0, 9.0)}
    again = take_in(new)
    assert again == {1: (2, 2, 0, 0, 13.5, 13.5), 3: (1, 1, 0, 0, 9.0, 9.0)}
    clean = clean_archive_trips(archive_rows(spark, other + new))
    for path, expected in ((daily, daily_rollup(clean)), (hourly, hourly_rollup(clean))):
        assert rows(spark.read.parquet(path).select(*expected.columns)) == rows(expected)
    for bad in ([], [(june, 1.0)]):
        with pytest.raises(ValueError, match="2025-07"):
            take_in(bad)


def test_profile_takes_odd_numbers_together(spark):
    at = dt.datetime(2025, 7, 1)
    df = spark.createDataFrame([(at, 0.0, "a"), (at, -0.0, "A"), (at, float("nan"), None), (at, float("nan"), "a"), (None, None, "")],
                               "tpep_pickup_datetime timestamp_ntz, x double, s string")
    found = {(r.pickup_month, r.column_name): tuple(r)[3:] for r in column_profile(df).collect()}
    assert found[7, "x"] == (4, 0, 2, 2, 0.0, 0.0) and found[None, "x"] == (1, 1, 0, 0, None, None)
    assert found[7, "s"] == (4, 1, 0, 2, None, None) and found[None, "s"] == (1, 0, 0, 1, None, None)
    assert len(found) == 6
