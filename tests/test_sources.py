"""File, landing, catalog and schema round trips."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans import landing, refresh
from farebox.plans import tables as t
from farebox.schemas import OPS_NAMES, WEATHER_SCHEMA
from farebox.sources.files import SchemaError, read_nanosecond_parquet, scan_json, validate_columns
from tests.conftest import data_root


def fresh():
    return tempfile.mkdtemp(prefix="src-test-")


def test_land_day_twice_replaces_only_that_day(spark):
    root = data_root("sf0.01")
    ops = t.ops(spark, root)
    out = os.path.join(fresh(), "landing")
    landing.land_ops_day(ops, out, dt.date(2025, 8, 15))
    landing.land_ops_day(ops, out, dt.date(2025, 8, 16))
    landing.land_ops_day(ops, out, dt.date(2025, 8, 15))
    got = landing.read_landed_day(spark, out, dt.date(2025, 8, 15))
    want = ops.where((F.to_date("pickup_datetime") == F.lit("2025-08-15")))
    assert got.count() == want.count() > 0
    assert {(r.year, r.month, r.day) for r in got.collect()} == {("2025", "08", "15")}
    assert landing.read_landed_day(spark, out, dt.date(2025, 8, 16)).count() > 0


def test_landing_an_empty_day_keeps_what_is_there(spark):
    ops = t.ops(spark, data_root("sf0.01"))
    out = os.path.join(fresh(), "landing")
    landing.land_ops_day(ops, out, dt.date(2025, 8, 15))
    before = landing.read_landed_day(spark, out, dt.date(2025, 8, 15)).count()
    landing.land_ops_day(ops.where("false"), out, dt.date(2025, 8, 15))
    assert landing.read_landed_day(spark, out, dt.date(2025, 8, 15)).count() == before


def test_landed_timestamps_keep_microseconds(spark):
    ops = t.ops(spark, data_root("sf0.01"))
    out = os.path.join(fresh(), "landing")
    landing.backfill_ops_days(ops, out)
    back = spark.read.parquet(out).select(*OPS_NAMES)
    assert sorted(back.collect()) == sorted(ops.where("pickup_datetime is not null").collect())


def test_nanosecond_parquet_reads_back_exactly(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = fresh()
    ops = t.ops(spark, data_root("odd")).toPandas()
    table = pa.Table.from_pandas(ops, preserve_index=False)
    cols = [c.cast(pa.timestamp("ns")) if pa.types.is_timestamp(f.type) else c
            for f, c in zip(table.schema, table.columns)]
    pq.write_table(pa.Table.from_arrays(cols, names=table.schema.names), os.path.join(folder, "t.parquet"),
                   coerce_timestamps=None, version="2.6")
    got = read_nanosecond_parquet(spark, folder)
    assert sorted(got.collect()) == sorted(t.ops(spark, data_root("odd")).collect())


def test_json_reader_handles_indented_and_corrupt_files(spark):
    folder = fresh()
    # Made-up weather records for the test; the third file is deliberately cut short.
    files = {
        "a.json": '{\n  "date": "2025-07-04",\n  "temperature_f": 0,\n  "humidity_pct": 65.5,\n  "city": "New York"\n}',
        "b.json": '{"date": "2025-07-05", "temperature_f": "70", "humidity_pct": 50}',
        "c.json": '{"date": "2025-07-06", "temper',
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    rows = {r["date"]: r for r in scan_json(spark, folder, WEATHER_SCHEMA, multiline=True).collect()}
    assert rows["2025-07-04"]["temperature_f"] == 0.0 and rows["2025-07-04"]["humidity_pct"] is None
    assert rows["2025-07-05"]["temperature_f"] is None and rows["2025-07-05"]["humidity_pct"] == 50
    assert None in rows and all(v is None for v in rows[None].asDict().values())


def test_archive_validation_names_the_column(spark):
    archive = t.archive(spark, data_root("sf0.001"))
    with pytest.raises(SchemaError, match="passenger_count"):
        validate_columns(archive.drop("passenger_count"))
    with pytest.raises(SchemaError, match="trip_distance"):
        validate_columns(archive.withColumn("trip_distance", F.col("trip_distance").cast("string")))


def test_refresh_skips_only_the_joined_mart_without_weather(spark):
    root = data_root("sf0.001")
    marts = os.path.join(fresh(), "marts")
    res = refresh.refresh_marts(spark, f"{root}/archive_trips.parquet", f"{root}/ops_trips.parquet",
                                os.path.join(fresh(), "missing"), marts)
    assert not res.joined_written and res.skipped
    assert res.counts["joined"] == 0 and res.counts.get("weather_raw", 0) == 0
    assert sorted(os.listdir(marts)) == ["trips_daily", "trips_hourly"]


def test_refresh_fails_before_writing_without_archive(spark):
    root = data_root("sf0.001")
    marts = os.path.join(fresh(), "marts")
    with pytest.raises(Exception):
        refresh.refresh_marts(spark, os.path.join(fresh(), "none"), f"{root}/ops_trips.parquet",
                              f"{root}/weather_files.parquet", marts)
    assert not os.path.exists(marts)


def test_register_marts_exposes_partitions(spark):
    root = data_root("sf0.001")
    marts = os.path.join(fresh(), "marts")
    refresh.refresh_marts(spark, f"{root}/archive_trips.parquet", f"{root}/ops_trips.parquet",
                          f"{root}/weather_files.parquet", marts)
    first = refresh.register_marts(spark, marts).collect()
    daily = {r.partition_value: r.rows for r in first if r.mart == "trips_daily"}
    want = {str(r.pickup_month): r.n for r in t.daily(spark, root).groupBy("pickup_month")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert daily == want
    refresh.refresh_marts(spark, f"{root}/archive_trips.parquet", f"{root}/ops_trips.parquet",
                          f"{root}/weather_files.parquet", marts)
    again = refresh.register_marts(spark, marts)
    assert sorted(again.collect()) == sorted(first)
    assert spark.table("trips_daily").schema["pickup_month"].dataType.simpleString() == "int"
    from farebox.plans import archive
    by_name = refresh.mart_reports(spark)
    for name, fn in (("busiest_days", archive.busiest_days), ("month_comparison", archive.month_comparison),
                     ("busiest_hours", archive.busiest_hours)):
        assert by_name[name].collect() == fn(spark, root).collect()


def test_upsert_merges_late_trips_once(spark):
    root = data_root("sf0.01")
    ops = t.ops(spark, root)
    out = os.path.join(fresh(), "landing")
    on_time = ops.where(F.col("created_at") < F.date_add(F.to_date("pickup_datetime"), 1).cast("timestamp_ntz"))
    landing.backfill_ops_days(on_time, out)
    first = landing.upsert_landed_ops(spark, ops, out)
    assert first.agg(F.sum("merged_rows")).first()[0] == ops.count() - on_time.count()
    second = landing.upsert_landed_ops(spark, ops, out)
    assert second.agg(F.sum("merged_rows")).first()[0] == 0
    assert sorted((r.pickup_date, r.rows) for r in second.collect()) == sorted(
        (r.pickup_date, r.rows) for r in landing.landed_day_counts(spark, out).collect())


def test_nightly_refresh_resumes(spark):
    root = data_root("sf0.01")
    base = fresh()
    ops, files = t.ops(spark, root), t.weather_files(spark, root)
    early = ops.where(F.to_date("pickup_datetime") < F.lit("2025-08-01"))
    landing.nightly_refresh(spark, early, files, f"{base}/landing", f"{base}/state", f"{base}/marts", 31)
    final = landing.nightly_refresh(spark, ops, files, f"{base}/landing", f"{base}/state", f"{base}/marts", 31)
    fresh_run = landing.nightly_refresh(spark, ops, files, f"{fresh()}/landing", f"{fresh()}/state",
                                        f"{fresh()}/marts", 31)
    assert sorted(final.collect()) == sorted(fresh_run.collect())


def test_refresh_reads_a_folder_of_weather_files(spark):
    root = data_root("sf0.001")
    folder = fresh()
    for r in t.weather_files(spark, root).collect():
        name = r.file_path.replace("/", "_")
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(r.body)
    a = refresh.refresh_marts(spark, f"{root}/archive_trips.parquet", f"{root}/ops_trips.parquet", folder,
                              os.path.join(fresh(), "m"), weather_json=True)
    b = refresh.refresh_marts(spark, f"{root}/archive_trips.parquet", f"{root}/ops_trips.parquet",
                              f"{root}/weather_files.parquet", os.path.join(fresh(), "m"))
    assert a.counts == b.counts and a.joined_written


def test_day_slices_cover_the_day_without_overlap():
    from farebox.sources.jdbc import day_slices
    preds = day_slices(dt.date(2025, 8, 15), 4)
    assert len(preds) == 4
    assert preds[0].startswith('"pickup_datetime" >= TIMESTAMP \'2025-08-15 00:00:00.000000\'')
    assert preds[-1].endswith('"pickup_datetime" < TIMESTAMP \'2025-08-16 00:00:00.000000\'')
    bounds = [(p.split("'")[1], p.split("'")[3]) for p in preds]
    assert all(bounds[i][1] == bounds[i + 1][0] for i in range(3))
