"""Queries over the trip archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality, reports, windows
from farebox.operators.cleaning import ARCHIVE, dedupe_rows, quarantine_archive_trips
from farebox.plans import tables as t
from farebox.schemas import ARCHIVE_SCHEMA
from farebox.sources.files import published, scan_mixed_files


def scan_archive_trips(spark: SparkSession, root: str) -> DataFrame:
    return t.archive(spark, root)


def land_archive_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Bring archive files of different forms into one table by pickup year and month; returns it.

    Every row is landed, also repeated ones and those without a pickup time.
    The table is replaced whole.
    """
    rows = scan_mixed_files(spark, source, ARCHIVE_SCHEMA)
    pickup = F.col(ARCHIVE.pickup)
    rows = rows.withColumns({"year": F.year(pickup), "month": F.month(pickup)})
    (rows.hint("rebalance", "year", "month").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month").parquet(table))
    return spark.read.schema(rows.schema).parquet(table)


def archive_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(t.archive(spark, root))


def dedupe_archive_trips(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_rows(t.archive(spark, root))


def clean_archive_trips(spark: SparkSession, root: str) -> DataFrame:
    return t.clean_archive(spark, root)


def write_quarantine(archive_df: DataFrame, path: str) -> None:
    """Write the rows the cleaning removes, partitioned by reason, for audit."""
    (quarantine_archive_trips(archive_df).hint("rebalance", "reason").write.mode("overwrite")
     .partitionBy("reason").parquet(path))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the archive beside the clean data and read the rows back."""
    from farebox.session import scratch_path
    base = scratch_path(spark, "archive")
    path = f"{base}/quarantined"
    t.clean_archive(spark, root).hint("rebalance").write.parquet(f"{base}/clean")
    write_quarantine(t.archive(spark, root), path)
    from pyspark.sql import types as T
    schema = T.StructType(list(ARCHIVE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The written daily mart, partitioned by month."""
    return published(t.daily(spark, root), "trips_daily", "pickup_month")


def hourly_mart(spark: SparkSession, root: str) -> DataFrame:
    """The written hourly mart, partitioned by date."""
    return published(t.hourly(spark, root), "trips_hourly", "pickup_date")


def busiest_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_days(t.daily(spark, root))


def month_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_comparison(t.daily(spark, root))


def busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_hours(t.hourly(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hour_of_day_profile(t.hourly(spark, root))


def year_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.year_month_totals(t.clean_archive(spark, root))


def vendor_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_month_summary(t.clean_archive(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_hour_profile(t.clean_archive(spark, root))


def top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pickup_zones(t.clean_archive(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_routes(t.clean_archive(spark, root))


def zone_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.zone_daily_rollup(t.clean_archive(spark, root))


def out_of_period_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.out_of_period_trips(t.clean_archive(spark, root))


def cross_midnight_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.cross_midnight_trips(t.clean_archive(spark, root))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.speed_outliers(t.clean_archive(spark, root))


def distance_band_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.distance_band_summary(t.clean_archive(spark, root))


def daily_hourly_reconcile(spark: SparkSession, root: str) -> DataFrame:
    from farebox.operators.rollups import archive_partials, daily_from_partials, hourly_from_partials
    partials = archive_partials(t.clean_archive(spark, root))
    return reports.daily_hourly_reconcile(daily_from_partials(partials), hourly_from_partials(partials))


def archive_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.archive_duplicate_summary(t.archive(spark, root))


def daily_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return windows.daily_moving_average(t.daily(spark, root))


def busiest_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    return windows.busiest_hour_per_day(t.hourly(spark, root))


def top_days_per_month(spark: SparkSession, root: str) -> DataFrame:
    return windows.top_days_per_month(t.daily(spark, root))


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    return windows.daily_change(t.daily(spark, root))


def cumulative_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return windows.cumulative_month_revenue(t.daily(spark, root))


def hour_share_of_day(spark: SparkSession, root: str) -> DataFrame:
    return windows.hour_share_of_day(t.hourly(spark, root))


def archive_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.archive_payment_mix(t.clean_archive(spark, root))


def cbd_congestion_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.cbd_congestion_daily(t.clean_archive(spark, root))


def airport_trips_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.airport_trips_daily(t.clean_archive(spark, root))
