"""Upkeep of the landed trip days: rewrites that a stop at any moment can't damage.

Replacing a day first removes its old files and then shows the new ones, so a
job that stops in between would lose the day.  Therefore the new rows are stored
in full before, and noted in a journal.  The next job finishes what the journal
says was left undone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_ops_trips
from farebox.operators.quality import ops_reinserted_duplicates
from farebox.operators.rollups import ops_daily_rollup
from farebox.operators.weather import join_weather
from farebox.schemas import OPS_NAMES, OPS_SCHEMA
from farebox.sources.files import day_partition_columns, list_files, read_stored, scan_day_partitions, stored, write_mart

#: Files of a compacted day are about this large.
FILE_BYTES = 512 * 1024 ** 2


def _note(spark: SparkSession, journal_root: str, name: str, step: str) -> None:
    (spark.createDataFrame([(name, step)], "name string, step string").coalesce(1)
     .write.mode("append").parquet(f"{journal_root}/steps"))


def _write_days(rows: DataFrame, landing_root: str) -> None:
    """Replace the days of ``rows``; rows of a day with the same ``part`` go to the same file."""
    (rows.withColumns(day_partition_columns("day")).repartition("year", "month", "day", "part")
     .select(*OPS_NAMES, "year", "month", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day").parquet(landing_root))


def finish_rewrites(spark: SparkSession, landing_root: str, journal_root: str) -> int:
    """Write again the days that stopped jobs may have left half replaced; returns for how many jobs."""
    steps = read_stored(spark, f"{journal_root}/steps")
    if steps is None:
        return 0
    open_ = [r["name"] for r in steps.groupBy("name").agg(F.collect_set("step").alias("steps"))
             .where(~F.array_contains("steps", "finished")).select("name").collect()]
    for name in sorted(open_):
        _write_days(spark.read.parquet(f"{journal_root}/rows/{name}"), landing_root)
        _note(spark, journal_root, name, "finished")
    return len(open_)


def rewrite_days(spark: SparkSession, rows: DataFrame, landing_root: str, journal_root: str,
                 first: Callable[[DataFrame], None] | None = None) -> None:
    """Replace landed days by ``rows``: trips with their ``day`` and the ``part`` of the day they are stored in.

    ``rows`` may be read from the days that they replace.  The stored copy in
    the journal folder stays, as a stopped job may need it; let the store expire it.
    ``first`` gets the stored rows before any day changes: what it does is done
    whenever the days are replaced, also if that is left to a later job.
    """
    name = uuid.uuid4().hex
    path = f"{journal_root}/rows/{name}"
    rows.select(*OPS_NAMES, "day", "part").write.parquet(path)
    if first:
        first(spark.read.parquet(path))
    _note(spark, journal_root, name, "stored")
    _write_days(spark.read.parquet(path), landing_root)
    _note(spark, journal_root, name, "finished")


def files_per_day(spark: SparkSession, landing_root: str) -> DataFrame:
    """``pickup_date``, ``files`` and ``bytes`` of every landed day."""
    return (list_files(spark, landing_root).groupBy(F.make_date("year", "month", "day").alias("pickup_date"))
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))


def compact_landed_days(spark: SparkSession, landing_root: str, journal_root: str) -> DataFrame:
    """Rewrite every landed day that has two or more files into fewer, of about ``FILE_BYTES`` each.

    Other days keep their file.  Returns for each ``pickup_date`` its ``rows``
    after the job, and ``files_before`` and ``files_after`` it.
    """
    finish_rewrites(spark, landing_root, journal_root)
    # kept by the driver, one row for each day, as the files change below
    before = spark.createDataFrame(files_per_day(spark, landing_root).collect(), "pickup_date date, files bigint, bytes bigint")
    parts = F.greatest(F.lit(1), F.least(F.col("files") - 1, F.ceil(F.col("bytes") / FILE_BYTES)))
    crowded = before.where("files >= 2").select(F.col("pickup_date").alias("day"), parts.alias("parts"))
    days = [r["day"] for r in crowded.collect()]
    if days:
        landed = scan_day_partitions(spark, landing_root).withColumn("day", F.make_date("year", "month", "day"))
        rows = landed.where(F.col("day").isin(days)).join(crowded, "day")
        rewrite_days(spark, rows.withColumn("part", F.pmod(F.xxhash64("trip_id"), "parts")), landing_root, journal_root)
    counts = (scan_day_partitions(spark, landing_root, OPS_SCHEMA)
              .groupBy(F.make_date("year", "month", "day").alias("pickup_date")).agg(F.count("*").alias("rows")))
    after = files_per_day(spark, landing_root).select("pickup_date", F.col("files").alias("files_after"))
    return (counts.join(before, "pickup_date").join(after, "pickup_date")
            .select("pickup_date", "rows", F.col("files").alias("files_before"), "files_after"))


def repair_ops_days(spark: SparkSession, trips: DataFrame, weather_by_date: DataFrame, landing_root: str,
                    mart_path: str, journal_root: str) -> DataFrame:
    """Bring the landed days in line with ``trips``, all trips of the database, and correct the joined mart.

    Trips that missed their nightly extract are added.  Of trips inserted more
    than once only the original stays, even if just a copy had been landed.
    Landed trips that the database no longer holds stay too.  Only days whose
    trips change are rewritten, here and in the mart at ``mart_path``.

    Run it again after a stop: it first completes the days left half replaced,
    whose mart rows are right by then.  A repaired landing stays as it is.
    Returns for each ``pickup_date`` that this run changed its ``added_trips``
    and ``removed_trips``, and ``total_trips`` and ``total_revenue`` in the mart.
    """
    finish_rewrites(spark, landing_root, journal_root)
    landed = scan_day_partitions(spark, landing_root).withColumn("day", F.make_date("year", "month", "day"))
    with stored(ops_reinserted_duplicates(trips.select(*OPS_NAMES)).select("trip_id"), "copied_trips") as copies:
        missed = (trips.select(*OPS_NAMES, F.to_date("pickup_datetime").alias("day")).where("day IS NOT NULL")
                  .join(landed.select("trip_id"), "trip_id", "left_anti").join(copies, "trip_id", "left_anti"))
        with stored(missed, "missed_trips") as missed:
            surplus = landed.select("trip_id", "day").join(copies, "trip_id", "left_semi")
            changes = (missed.select("day", F.lit(1).alias("added")).union(surplus.select("day", F.lit(0)))
                       .groupBy("day").agg(F.sum("added").alias("added_trips"), F.sum(1 - F.col("added")).alias("removed_trips")))
            # kept by the driver, one row for each day, as the landing changes below
            changes = spark.createDataFrame(changes.collect(), "pickup_date date, added_trips bigint, removed_trips bigint")
            days = [r["pickup_date"] for r in changes.collect()]
            if days:
                sizes = spark.createDataFrame(files_per_day(spark, landing_root).collect(),
                                              "day date, files bigint, bytes bigint")
                parts = F.greatest(F.lit(1), F.ceil(F.coalesce("bytes", F.lit(0)) / FILE_BYTES))
                kept = landed.where(F.col("day").isin(days)).join(copies, "trip_id", "left_anti")
                rows = kept.select(*OPS_NAMES, "day").unionByName(missed).join(sizes, "day", "left")
                rewrite_days(spark, rows.withColumn("part", F.pmod(F.xxhash64("trip_id"), parts)), landing_root, journal_root,
                             first=lambda rows: write_mart(
                                 join_weather(ops_daily_rollup(clean_ops_trips(rows)), weather_by_date),
                                 mart_path, "pickup_date", whole=False))
    mart = read_stored(spark, mart_path)
    if mart is None:  # no day has a valid trip
        mart = spark.createDataFrame([], "pickup_date date, total_trips bigint, total_revenue double")
    none = {"total_trips": 0, "total_revenue": 0.0}
    return (changes.join(mart.select("pickup_date", *none), "pickup_date", "left").fillna(none)
            .select("pickup_date", "added_trips", "removed_trips", *none))
