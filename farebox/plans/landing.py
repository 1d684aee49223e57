"""Landing jobs: operational trips into day partitions, weather records into
daily JSON partitions, and the nightly replay that ties them together."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.cleaning import clean_ops_trips
from farebox.operators.rollups import ops_daily_rollup
from farebox.operators.weather import (
    home_weather_by_date, ingest_weather_records, join_weather, read_weather_bodies,
)
from farebox.plans import tables as t
from farebox.schemas import OPS_NAMES, OPS_SCHEMA, WEATHER_NAMES, WEATHER_SCHEMA
from farebox.session import scratch_path
from farebox.sources.files import land_json_days, land_parquet_days, materialize, read_stored, scan_day_partitions, stored

LANDED_TEXT_SCHEMA = T.StructType(list(OPS_SCHEMA.fields) + [
    T.StructField("year", T.StringType()), T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType())])


def slice_day(df: DataFrame, day: dt.date, ts_col: str = "pickup_datetime") -> DataFrame:
    """Rows whose timestamp falls on ``day``: a half-open range on the bare
    column, which pushes down to Parquet statistics and database indexes."""
    lo = F.lit(f"{day:%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{day + dt.timedelta(days=1):%Y-%m-%d} 00:00:00").cast("timestamp_ntz")
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def land_ops_day(trips: DataFrame, landing_root: str, day: dt.date) -> None:
    """Land one pickup day of operational trips as that day's partition.

    Only that day's partition is replaced (dynamic partition overwrite); a
    day without rows touches no partition, so an earlier landing stays.
    """
    rows = slice_day(trips.select(*OPS_NAMES), day).withColumn("_day", F.lit(day))
    land_parquet_days(rows, landing_root, "_day")


def land_day_from_database(spark: SparkSession, url: str, table: str, day: dt.date, landing_root: str,
                           slices: int = 8, options: dict | None = None) -> None:
    """Extract one pickup day from the trip database in ``slices`` parallel
    time ranges and land it as that day's partition."""
    from farebox.sources.jdbc import extract_day
    land_ops_day(extract_day(spark, url, table, day, slices, options), landing_root, day)


def backfill_ops_days(trips: DataFrame, landing_root: str, whole: bool = False) -> None:
    """Land every pickup day present at once, each into its own partition;
    with ``whole``, days landed before that are not present are removed.

    Dynamic partition overwrite replaces exactly the days present, so a rerun
    after a stop (or a finished run) lands the same rows again, never twice.
    """
    rows = trips.select(*OPS_NAMES).where(F.col("pickup_datetime").isNotNull())
    land_parquet_days(rows.withColumn("_day", F.to_date("pickup_datetime")), landing_root, "_day", whole=whole)


def _day_path(landing_root: str, day: dt.date) -> str:
    return f"{landing_root.rstrip('/')}/year={day:%Y}/month={day:%m}/day={day:%d}"


def read_landed_day(spark: SparkSession, landing_root: str, day: dt.date) -> DataFrame:
    return (spark.read.schema(LANDED_TEXT_SCHEMA).option("basePath", landing_root)
            .parquet(_day_path(landing_root, day)))


def landed_day_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    landed = scan_day_partitions(spark, landing_root)
    return (landed.groupBy(F.make_date("year", "month", "day").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("rows")))


def upsert_landed_ops(spark: SparkSession, trips: DataFrame, landing_root: str) -> DataFrame:
    """Merge trips into already landed day partitions by trip_id.

    A trip that was landed before is replaced wherever it was, so a trip can
    move to another day.  Only the days that receive or lose trips are read
    whole and rewritten; of the others only the trip ids are read.  Returns per
    pickup date the rows after the merge and the rows the merge added (trip
    ids not landed before).
    """
    incoming = materialize(trips.select(*OPS_NAMES).where(F.col("pickup_datetime").isNotNull())
                           .withColumn("_day", F.to_date("pickup_datetime")), "upsert_input")
    landed = scan_day_partitions(spark, landing_root).withColumn("_day", F.make_date("year", "month", "day"))
    again = materialize(landed.select("trip_id", "_day").join(incoming.select("trip_id"), "trip_id", "left_semi"),
                        "upsert_landed_ids")
    left = {r["_day"] for r in again.select("_day").distinct().collect()}
    days = left | {r["_day"] for r in incoming.select("_day").distinct().collect()}
    touched = landed.where(F.col("_day").isin(list(days))).select(*OPS_NAMES, "_day")
    kept = touched.join(incoming.select("trip_id"), "trip_id", "left_anti")
    added = incoming.join(again.select("trip_id"), "trip_id", "left_anti")
    added_counts = materialize(added.groupBy(F.col("_day").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("merged_rows")), "upsert_added")
    merged = materialize(kept.unionByName(incoming.select(*OPS_NAMES, "_day")), "upsert_merged")
    land_parquet_days(merged, landing_root, "_day")
    # a day that lost all its trips gets no rows above, so its partition is emptied here
    for day in left - {r["_day"] for r in merged.select("_day").distinct().collect()}:
        (spark.createDataFrame([], OPS_SCHEMA).write.mode("overwrite")
         .parquet(_day_path(landing_root, day)))
    after = landed_day_counts(spark, landing_root)
    return (after.join(added_counts, "pickup_date", "left")
            .select("pickup_date", "rows",
                    F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows")))


def land_weather_days(records: DataFrame, landing_root: str, whole: bool = False) -> None:
    """Write weather records as JSON lines under ``year=/month=/day=`` of
    their business date, replacing the partitions of dates present."""
    land_json_days(records.withColumn("_day", F.to_date("date")), landing_root, "_day", whole)


def ingest_weather(payloads: DataFrame, landing_root: str, whole: bool = False) -> dict:
    """Flatten payloads, land the latest record per business date and city,
    and report the landed records and the rejected payloads by reason."""
    from farebox.operators.weather import weather_rejects
    with stored(ingest_weather_records(payloads), "weather_ingest") as records:
        land_weather_days(records, landing_root, whole)
        rejected = {r["reason"]: r["rows"] for r in weather_rejects(payloads).collect()}
        return {"records": records.count(), "rejected": rejected}


def read_landed_weather(spark: SparkSession, landing_root: str) -> DataFrame:
    return spark.read.schema(WEATHER_SCHEMA).json(landing_root).select(*WEATHER_NAMES)


def _finished_nights(spark: SparkSession, state_path: str) -> set:
    stored = read_stored(spark, state_path)
    return set() if stored is None else {r["night"] for r in stored.select("night").distinct().collect()}


def nightly_refresh(spark: SparkSession, trips: DataFrame, weather_files: DataFrame,
                    landing_root: str, state_root: str, mart_root: str, nights_at_once: int = 1) -> DataFrame:
    """Replay the nightly sequence for every business date, in date order.

    The night of D lands the trips picked up on D that reached the database
    before D+1 00:00 (later rows missed that night's extract), replacing only
    D's partition, then brings the joined mart up to date and is recorded as
    finished.  A night's trips can only change the mart's row of that date, so
    only that partition is written.  A restart goes on with the first unfinished
    night.  To catch up on many nights, ``nights_at_once`` of them can share
    these steps; the result is the same.  Returns the joined mart after the
    last night.
    """
    state_path, mart = f"{state_root.rstrip('/')}/finished_nights", f"{mart_root.rstrip('/')}/trips_with_weather"
    bounds = trips.agg(F.min(F.to_date("pickup_datetime")).alias("lo"),
                       F.max(F.to_date("pickup_datetime")).alias("hi")).first()
    weather_day = materialize(home_weather_by_date(read_weather_bodies(weather_files)), "night_weather")
    done, pending, night = _finished_nights(spark, state_path), [], bounds["lo"]
    while night is not None and night <= bounds["hi"]:
        if night not in done:
            pending.append(night)
        night += dt.timedelta(days=1)
    picked_up, day = F.col("pickup_datetime"), F.to_date("pickup_datetime")
    for nights in (pending[i:i + nights_at_once] for i in range(0, len(pending), nights_at_once)):
        start, end = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (nights[0], nights[-1] + dt.timedelta(days=1)))
        in_time = trips.select(*OPS_NAMES, day.alias("_day")).where(
            (picked_up >= start) & (picked_up < end) & day.isin(nights)
            & (F.col("created_at") < F.date_add(day, 1).cast("timestamp_ntz")))
        land_parquet_days(in_time, landing_root, "_day")
        landed = read_stored(spark, landing_root)
        if landed is not None:
            landed = landed.where(F.make_date("year", "month", "day").isin(nights))
            (join_weather(ops_daily_rollup(clean_ops_trips(landed)), weather_day).coalesce(1)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(mart))
        spark.createDataFrame([(d,) for d in nights], "night date").coalesce(1).write.mode("append").parquet(state_path)
    columns = join_weather(ops_daily_rollup(clean_ops_trips(trips)), weather_day).schema
    if read_stored(spark, mart) is None:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(mart).select(*columns.names)


def land_ops_day_query(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 8, 15)) -> DataFrame:
    landing = scratch_path(spark, "landing_ops")
    land_ops_day(t.ops(spark, root), landing, day)
    try:
        return read_landed_day(spark, landing, day)
    except AnalysisException:
        return spark.createDataFrame([], LANDED_TEXT_SCHEMA)


def backfill_ops_days_query(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "landing_ops")
    backfill_ops_days(t.ops(spark, root), landing)
    return landed_day_counts(spark, landing)


def read_landed_ops_query(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "landing_ops")
    backfill_ops_days(t.ops(spark, root), landing)
    return scan_day_partitions(spark, landing)


def ingest_weather_query(spark: SparkSession, root: str) -> DataFrame:
    landing = scratch_path(spark, "landing_weather")
    ingest_weather(t.weather_payloads(spark, root), landing)
    return read_landed_weather(spark, landing)


def nightly_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "nightly")
    return nightly_refresh(spark, t.ops(spark, root), t.weather_files(spark, root),
                           f"{base}/landing", f"{base}/state", f"{base}/marts", nights_at_once=31)
