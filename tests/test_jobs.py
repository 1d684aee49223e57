"""Jobs that must survive a stop: rebuild, publication, compaction and the append to the database."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_ops_trips
from farebox.operators.rollups import ops_daily_rollup
from farebox.operators.weather import city_key, ingest_weather_records
from farebox.plans import maintain, publish, rebuild
from farebox.plans import tables as t
from farebox.plans.archive import land_archive_files
from farebox.plans.incremental import fold_batch, update_daily_mart
from farebox.plans.landing import landed_day_counts
from farebox.schemas import OPS_NAMES
from farebox.session import discard, scratch_path
from farebox.sources import jdbc
from farebox.sources.files import day_partition_columns, scan_day_partitions, write_mart
from tests.conftest import data_root


class Stopped(Exception):
    """Stands for whatever ends a job midway."""


def rows(df):
    """All rows as texts, in which NaN equals NaN."""
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("instant", [rebuild.LAST_RUN, dt.datetime(2025, 8, 20, 22, 30)])
def test_rebuild_holds_what_was_known_at_the_instant(spark, instant):
    root = data_root("sf0.001")
    last = dt.date(2025, 10, 7) if instant == rebuild.LAST_RUN else dt.date(2025, 8, 20)
    assert rebuild.business_date(instant) == last
    found = rebuild.rebuild_from_sources_query(spark, root, instant)
    until = F.lit(str(instant)).cast("timestamp_ntz")
    trips = t.ops(spark, root).where((F.to_date("pickup_datetime") <= F.lit(last)) & (F.col("created_at") <= until))
    weather = (ingest_weather_records(t.weather_payloads(spark, root).where(F.col("fetched_at") <= until))
               .where(city_key("city") == "new york").withColumn("pickup_date", F.to_date("date")))
    expected = ops_daily_rollup(clean_ops_trips(trips)).join(weather, "pickup_date", "left").select(*found.columns)
    assert rows(found) == rows(expected) and found.count() > 20


def test_rebuild_runs_no_step_after_a_failed_one(spark, scratch_dir):
    root, base = data_root("sf0.001"), os.path.join(scratch_dir, "stopped")
    broken = t.weather_payloads(spark, root).withColumn("payload", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(rebuild.StepFailed, match="step 2 of 4, 'land weather'"):
        rebuild.rebuild_from_sources(spark, t.archive(spark, root), t.ops(spark, root), broken,
                                     f"{base}/raw", f"{base}/marts", "stopped_rebuild")
    assert os.path.isdir(f"{base}/raw/trips") and not os.path.exists(f"{base}/marts")
    assert not spark.catalog.databaseExists("stopped_rebuild")


def test_a_stopped_publication_leaves_the_old_marts(spark, scratch_dir):
    root, marts = data_root("sf0.001"), os.path.join(scratch_dir, "published")
    archive, ops, weather = t.archive(spark, root), t.ops(spark, root), t.weather_files(spark, root)
    publish.publish(spark, marts, publish.all_marts(archive, ops, weather))
    publish.register_published(spark, marts, "published_test")
    before = {name: rows(spark.table(f"published_test.{name}")) for name in publish.MART_SOURCES}

    def stopped():
        made = publish.all_marts(archive.limit(0), ops.limit(0), weather)
        yield next(made)
        raise Stopped

    with pytest.raises(Stopped):
        publish.publish(spark, marts, stopped())
    publish.register_published(spark, marts, "published_test")
    assert {name: rows(spark.table(f"published_test.{name}")) for name in publish.MART_SOURCES} == before
    assert len(os.listdir(f"{marts}/builds")) == 2
    # marts without rows are published too
    publish.publish(spark, marts, publish.all_marts(archive.limit(0), ops.limit(0), weather))
    publish.register_published(spark, marts, "published_test")
    assert [spark.table(f"published_test.{name}").count() for name in publish.MART_SOURCES] == [0, 0, 0]
    with pytest.raises(LookupError):
        publish.read_mart(spark, marts, "no_such_mart")


def test_only_marts_with_new_sources_are_rebuilt(spark, scratch_dir):
    root, base = data_root("sf0.001"), os.path.join(scratch_dir, "growing")
    sources = {name: f"{base}/{name}" for name in ("archive", "ops", "weather")}
    frames = {"archive": t.archive(spark, root), "ops": t.ops(spark, root), "weather": t.weather_files(spark, root)}
    for name, df in frames.items():
        df.write.parquet(sources[name])
    def run():
        return sorted(publish.refresh_changed(spark, sources, f"{base}/marts"))

    assert run() == sorted(publish.MART_SOURCES)
    paths = {name: p["path"] for name, p in publish.publications(spark, f"{base}/marts").items()}
    assert run() == []
    frames["weather"].limit(1).write.mode("append").parquet(sources["weather"])
    assert run() == ["trips_with_weather"]
    after = {name: p["path"] for name, p in publish.publications(spark, f"{base}/marts").items()}
    assert [name for name in paths if paths[name] != after[name]] == ["trips_with_weather"]


def landing_of_many_files(spark, root, path):
    ops = t.ops(spark, root).select(*OPS_NAMES).where("pickup_datetime is not null")
    ops = ops.withColumns(day_partition_columns("pickup_datetime"))
    for part in range(3):
        (ops.where((F.pmod("trip_id", F.lit(3)) == part) & ((F.col("day") > "05") | (F.col("trip_id") % 3 == 0)))
         .repartition("year", "month", "day").write.mode("append").partitionBy("year", "month", "day").parquet(path))
    return scan_day_partitions(spark, path)


def test_compaction_keeps_every_trip_and_leaves_single_files(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "compacted")
    before = rows(landing_of_many_files(spark, data_root("sf0.001"), landing))
    single = [r["path"] for r in maintain.list_files(spark, landing).collect() if "/day=0" in r["path"]]
    report = maintain.compact_landed_days(spark, landing, f"{landing}-journal").collect()
    assert all(r.files_after == 1 for r in report) and max(r.files_before for r in report) > 1
    assert sum(r.rows for r in report) == len(before) and rows(scan_day_partitions(spark, landing)) == before
    untouched = {r.pickup_date for r in report if r.files_before == 1}
    left = {r["path"] for r in maintain.list_files(spark, landing).collect()}
    assert sum(p in left for p in single) >= len({d for d in untouched if d.day < 10})
    again = maintain.compact_landed_days(spark, landing, f"{landing}-journal").collect()
    assert all(r.files_before == r.files_after == 1 for r in again)


def test_compaction_stopped_between_removal_and_writing_loses_nothing(spark, scratch_dir, monkeypatch):
    landing = os.path.join(scratch_dir, "stopped-compaction")
    before = rows(landing_of_many_files(spark, data_root("sf0.001"), landing))

    def stopped(staged, root):
        # what a stop within the overwrite leaves: old files gone, new ones not there yet
        write_days(staged.limit(0), root)
        for r in staged.select("day").distinct().limit(5).collect():
            folder = f"{root}/year={r.day:%Y}/month={r.day:%m}/day={r.day:%d}"
            os.rename(folder, f"{scratch_dir}/lost-{r.day}")
        raise Stopped

    write_days = maintain._write_days
    monkeypatch.setattr(maintain, "_write_days", stopped)
    with pytest.raises(Stopped):
        maintain.compact_landed_days(spark, landing, f"{landing}-journal")
    monkeypatch.undo()
    spark.catalog.clearCache()
    assert len(rows(scan_day_partitions(spark, landing))) < len(before)
    maintain.compact_landed_days(spark, landing, f"{landing}-journal")
    assert rows(scan_day_partitions(spark, landing)) == before
    assert landed_day_counts(spark, landing).agg(F.sum("rows")).first()[0] == len(before)


def test_archive_files_of_different_forms_become_one_table(spark, scratch_dir):
    source, table = os.path.join(scratch_dir, "forms"), os.path.join(scratch_dir, "one-table")
    archive = t.archive(spark, data_root("odd"))
    half = F.coalesce(F.dayofmonth("tpep_pickup_datetime") % 2 == 0, F.lit(True))
    older = archive.where(half).drop("cbd_congestion_fee").withColumnRenamed("airport_fee", "Airport_fee")
    older.withColumns({c: F.col(c).cast(k) for c, k in {"passenger_count": "double", "vendor_id": "bigint"}.items()}
                      ).write.parquet(source)
    archive.where(~half).write.mode("append").parquet(source)
    archive.where(~half).limit(3).drop("extra", "mta_tax").write.mode("append").parquet(source)
    landed = land_archive_files(spark, source, table)
    pickup = F.col("tpep_pickup_datetime")
    expected = (archive.where(half).withColumn("cbd_congestion_fee", F.lit(None).cast("double"))
                .union(archive.where(~half)).union(
        archive.where(~half).limit(3).withColumns({c: F.lit(None).cast("double") for c in ("extra", "mta_tax")})))
    assert landed.columns == [*archive.columns, "year", "month"]
    assert [f.dataType for f in landed.schema][:20] == [f.dataType for f in archive.schema]
    assert rows(landed) == rows(expected.withColumns({"year": F.year(pickup), "month": F.month(pickup)}))


def test_a_batch_stopped_midway_is_completed_by_applying_it_again(spark, scratch_dir, monkeypatch):
    root, base = data_root("sf0.001"), os.path.join(scratch_dir, "batches")
    archive = t.archive(spark, root)
    first, second = archive.where("vendor_id = 1"), archive.where("vendor_id != 1 or trip_distance > 2")
    update_daily_mart(spark, first, f"{base}/state", f"{base}/mart")
    from farebox.plans import incremental
    store = incremental._store

    def stopped(df, path, name):
        if path.endswith("sums"):
            raise Stopped
        store(df, path, name)

    monkeypatch.setattr(incremental, "_store", stopped)
    with pytest.raises(Stopped):
        update_daily_mart(spark, second, f"{base}/state", f"{base}/mart")
    monkeypatch.undo()
    mart = update_daily_mart(spark, second, f"{base}/state", f"{base}/mart")
    assert rows(mart) == rows(t.daily(spark, root))
    assert spark.read.parquet(f"{base}/state/seen").columns == ["pickup_date", "hash", "batch"]  # no trips are kept
    assert fold_batch(spark, archive.limit(0), f"{base}/state")[1] == []


def test_append_without_an_address_returns_the_batch(spark, caplog):
    trips = t.ops(spark, data_root("odd"))
    batch = jdbc.append_trips(trips, None)
    assert batch.columns == [c for c in OPS_NAMES if c not in ("trip_id", "created_at")]
    assert batch.count() == trips.count() and "nothing was appended" in caplog.text


def test_connections_are_encrypted():
    assert jdbc.connection_options("jdbc:postgresql://host/trips", {"user": "me"}) == {"sslmode": "require", "user": "me"}
    with pytest.raises(ValueError, match="encryption"):
        jdbc.connection_options("jdbc:unknown://host/trips")


def test_rows_staged_twice_are_appended_once():
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE trips (id INTEGER, fare DOUBLE)")
    con.execute("CREATE TABLE staged AS SELECT * FROM (VALUES (1, 5.0), (2, 5.0), (2, 5.0), (3, NULL)) v(batch_row, fare)")
    con.execute(jdbc.append_statement("trips", "staged", ["fare"]))
    assert con.execute("SELECT fare FROM trips ORDER BY fare").fetchall() == [(5.0,), (5.0,), (None,)]


def test_slices_of_a_day_hold_about_as_many_trips_each(spark):
    day = dt.date(2025, 7, 16)
    trips = t.archive(spark, data_root("sf0.1")).withColumnRenamed("tpep_pickup_datetime", "pickup_datetime")
    # a rush hour: half of the day's trips start between eight and nine
    rush = trips.where(F.dayofmonth("pickup_datetime") == 17).select(
        (F.date_trunc("hour", F.lit("2025-07-16 08:00:00").cast("timestamp_ntz")).cast("timestamp_ntz")
         + F.make_dt_interval(mins=F.minute("pickup_datetime"))).alias("pickup_datetime"))
    trips = trips.select("pickup_datetime").union(rush)
    slices = jdbc.day_slices(day, 8, per_minute=jdbc.trips_per_minute(trips, day))
    counts = [trips.where(s.replace('"', "`").replace("TIMESTAMP", "TIMESTAMP_NTZ")).count() for s in slices]
    assert len(counts) == 8 and sum(counts) == trips.where(F.to_date("pickup_datetime") == F.lit(day)).count()
    assert max(counts) < 2 * sum(counts) / 8


def test_only_own_scratch_folders_are_deleted(spark, scratch_dir):
    path = scratch_path(spark, "own")
    write_mart(spark.range(3).withColumn("part", F.lit(1)), path, "part")
    discard(spark, path)
    assert not os.path.exists(path)
    for other in (path, scratch_dir):
        with pytest.raises(ValueError):
            discard(spark, other)
