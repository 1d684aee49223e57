"""Archive marts kept up to date from new batches of archive files.

Repeated trips count once, also across batches.  For that, the state holds a
hash of every valid trip seen, by pickup date, and the exact hourly sums that
each batch added.  It never holds the trips themselves, and a batch reads only
the hashes of its own dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import row_hash
from farebox.operators.cleaning import clean_archive_trips
from farebox.operators.rollups import archive_partials, daily_from_partials, hourly_from_partials
from farebox.sources.files import read_stored, stored, validate_columns, write_mart


def _store(df: DataFrame, path: str, name: str) -> None:
    """Write what a batch adds to a table of the state, over what it added before."""
    (df.withColumn("batch", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def fold_batch(spark: SparkSession, batch: DataFrame, state_root: str,
               name: str | None = None) -> tuple[DataFrame, list[dt.date]]:
    """Add a batch of archive rows to the state; returns the exact hourly sums of all batches and the dates of this one.

    Trips seen in another batch add nothing.  A batch is stored under its
    ``name``, by default one made from its rows, so folding it in again, for
    instance after a stop midway, replaces what it stored before.
    """
    seen_path, sums_path = (f"{state_root.rstrip('/')}/{part}" for part in ("seen", "sums"))
    trips = clean_archive_trips(validate_columns(batch))
    with stored(trips.withColumn("hash", row_hash(batch.columns)), "archive_batch") as trips:
        rows, content = trips.agg(F.count(F.lit(1)), F.bit_xor(F.col("hash.high"))).first()
        name = f"batch-{name or f'{rows}-{(content or 0) & (1 << 64) - 1:x}'}"
        dates = [r[0] for r in trips.select("pickup_date").distinct().collect()]  # bounded by the calendar
        seen, fresh = read_stored(spark, seen_path), trips
        if seen is not None:
            known = seen.where(F.col("pickup_date").isin(dates) & (F.col("batch") != name)).select("pickup_date", "hash")
            fresh = trips.join(known, ["pickup_date", "hash"], "left_anti")
        with stored(fresh, "new_trips") as fresh:
            # in order of dates, so that a later batch skips the row groups of other dates
            hashes = fresh.select("pickup_date", "hash")
            _store(hashes.repartitionByRange("pickup_date", "hash").sortWithinPartitions("pickup_date"), seen_path, name)
            _store(archive_partials(fresh).coalesce(1), sums_path, name)  # a row for each hour
    sums = read_stored(spark, sums_path)
    if sums is None:
        return archive_partials(clean_archive_trips(batch.limit(0))), []
    return sums.drop("batch"), dates


def update_daily_mart(spark: SparkSession, batch: DataFrame, state_root: str, mart_path: str) -> DataFrame:
    """Fold a new batch of archive rows into the daily mart and return the mart.

    Only the months of the batch are rewritten.  Applying a batch again changes
    nothing, and completes a run that stopped midway.  The result equals a full
    rebuild.
    """
    sums, dates = fold_batch(spark, batch, state_root)
    touched = sums.where(F.col("pickup_month").isin(sorted({d.month for d in dates})))
    write_mart(daily_from_partials(touched), mart_path, "pickup_month", whole=False)
    return read_daily_mart(spark, mart_path)


def update_hourly_mart(spark: SparkSession, batch: DataFrame, state_root: str, mart_path: str,
                       name: str | None = None) -> None:
    """Fold a new batch of archive rows into the hourly mart, of which only the dates of the batch are rewritten."""
    sums, dates = fold_batch(spark, batch, state_root, name)
    write_mart(hourly_from_partials(sums.where(F.col("pickup_date").isin(dates))), mart_path, "pickup_date", whole=False)


def read_daily_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return spark.read.parquet(mart_path).select(
        "pickup_date", F.col("pickup_month").cast("int"), "total_trips", "avg_distance_miles", "avg_fare",
        "total_revenue", "avg_duration_mins")
