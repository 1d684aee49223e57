"""Streaming jobs: after the whole input has streamed, with a stop and a
restart from the checkpoint half way, each equals its batch counterpart."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.quality import late_ops_trips
from farebox.operators.rollups import hourly_rollup, ops_daily_rollup
from farebox.operators.weather import ingest_weather_records
from farebox.streaming import jobs
from tests.conftest import data_root


def _batches(df, folder, n, order_col=None):
    key = (F.ntile(n).over(Window.orderBy(order_col)) - 1 if order_col
           else F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    tagged = df.withColumn("_k", key).cache()
    paths = []
    for i in range(n):
        p = os.path.join(folder, f"part{i:02d}")
        tagged.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _run_twice(spark, df, start, order_col, tmp):
    """Stream the first half of the batches, stop, add the rest, restart."""
    src, out, ck = (os.path.join(tmp, x) for x in ("src", "out", "ck"))
    staged = _batches(df, os.path.join(tmp, "staged"), 4, order_col)
    os.makedirs(src)
    for p in staged[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))

    def stream():
        return (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(src))

    q = start(stream(), out, ck)
    q.awaitTermination()
    for p in staged[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    q = start(stream(), out, ck)
    q.awaitTermination()
    assert q.exception() is None
    return out


def _same(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_ops_daily_rollup_stream(spark, tmp):
    ops = spark.read.parquet(os.path.join(data_root("odd"), "ops_trips.parquet"))
    out = _run_twice(spark, ops, jobs.start_ops_daily_rollup, "created_at", tmp)
    got = spark.read.parquet(out).select("pickup_date", "total_trips", "avg_distance_miles", "avg_fare",
                                         "avg_tip", "total_revenue", "avg_duration_mins")
    _same(got, ops_daily_rollup(clean_ops_trips(ops)))


def test_hourly_mart_stream_dedupes_across_batches(spark, tmp):
    archive = spark.read.parquet(os.path.join(data_root("sf0.001"), "archive_trips.parquet"))
    out = _run_twice(spark, archive, jobs.start_hourly_mart, None, tmp)
    got = spark.read.parquet(out).select("pickup_date", "pickup_hour", "total_trips", "avg_fare", "total_revenue")
    _same(got, hourly_rollup(clean_archive_trips(archive)))


def test_weather_latest_stream(spark, tmp):
    payloads = spark.read.parquet(os.path.join(data_root("odd"), "weather_payloads.parquet"))
    out = _run_twice(spark, payloads, jobs.start_weather_latest, None, tmp)
    got = spark.read.parquet(out).withColumn("date", F.col("date").cast("string"))
    want = ingest_weather_records(payloads)
    _same(got.select(*want.columns), want)


def test_running_aggregates_keep_few_state_stores_however_many_partitions_the_session_uses(spark, tmp):
    payloads = spark.read.parquet(os.path.join(data_root("odd"), "weather_payloads.parquet"))
    src, ck = os.path.join(tmp, "src"), os.path.join(tmp, "ck")
    payloads.coalesce(1).write.parquet(src)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    try:
        jobs.start_weather_latest(spark.readStream.schema(payloads.schema).parquet(src), os.path.join(tmp, "out"),
                                  ck).awaitTermination()
        assert spark.conf.get(key) == "100"
    finally:
        spark.conf.set(key, before)
    stores = [x for x in os.listdir(os.path.join(ck, "state", "0")) if x.isdigit()]
    assert 1 < len(stores) <= 32


def test_late_alerts_stream_exactly_once(spark, tmp):
    ops = spark.read.parquet(os.path.join(data_root("odd"), "ops_trips.parquet"))
    out = _run_twice(spark, ops, jobs.start_late_trip_alerts, "created_at", tmp)
    got = spark.read.parquet(out).select("trip_id", "pickup_date", "created_at", "days_late")
    _same(got, late_ops_trips(ops))


def test_land_ops_stream_matches_backfill_counts(spark, tmp):
    ops = spark.read.parquet(os.path.join(data_root("odd"), "ops_trips.parquet"))
    out = _run_twice(spark, ops, jobs.start_land_ops, "created_at", tmp)
    landed = spark.read.parquet(out)
    assert landed.count() == ops.where("pickup_datetime is not null").count()
    assert landed.select("trip_id").distinct().count() == landed.count()


def test_zone_windows_stream(spark, tmp):
    ops = spark.read.parquet(os.path.join(data_root("odd"), "ops_trips.parquet"))
    out = _run_twice(spark, ops, jobs.start_zone_windows, "created_at", tmp)
    got = spark.read.parquet(out).agg(F.sum("trips")).first()[0]
    assert got == clean_ops_trips(ops).count()
