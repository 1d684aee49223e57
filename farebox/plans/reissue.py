"""Archive months that are delivered again, with trips corrected, added or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import exact_sum
from farebox.operators.cleaning import ARCHIVE, add_trip_time, clean_archive_trips, keep_positive, keep_positive_duration
from farebox.operators.rollups import archive_partials, daily_from_partials, hourly_from_partials
from farebox.schemas import ARCHIVE_SCHEMA
from farebox.sources.files import read_stored, replace_folders, stored, validate_columns


def store_archive(rows: DataFrame, table: str, whole: bool = True) -> None:
    """Store archive rows by the ``year`` and ``month`` of their pickup, whole or only the months of ``rows``."""
    pickup = F.col(ARCHIVE.pickup)
    (rows.withColumns({"year": F.year(pickup), "month": F.month(pickup)}).hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("year", "month").parquet(table))


def changed_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Valid trips and their revenue per pickup date in two versions of an archive, and how many only one of them has.

    Both versions are grouped once, on all columns; null equals null and NaN
    equals NaN.  That also takes repeated rows together.
    """
    columns = before.columns
    both = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    trips = both.groupBy(*columns).agg(F.bool_or(~F.col("_after")).alias("_old"), F.bool_or("_after").alias("_new"))
    trips = keep_positive_duration(add_trip_time(keep_positive(trips), ARCHIVE))
    old, new = F.col("_old"), F.col("_new")

    def revenue(version):
        return F.coalesce(exact_sum(F.when(version, F.col("total_amount"))), F.lit(0.0))

    return trips.groupBy("pickup_date").agg(
        F.count_if(old).alias("trips_before"), F.count_if(new).alias("trips_after"),
        F.count_if(new & ~old).alias("added_trips"), F.count_if(old & ~new).alias("withdrawn_trips"),
        revenue(old).alias("revenue_before"), revenue(new).alias("revenue_after"))


def reissue_archive_month(spark: SparkSession, reissue: DataFrame, year: int, month: int, table: str,
                          daily_mart: str, hourly_mart: str) -> DataFrame:
    """Replace one month of a stored archive by its new delivery and bring the archive marts up to date.

    ``table`` is an archive as :func:`store_archive` writes it.  Of the marts,
    only the month's dates change; they equal a full rebuild.  A delivery with
    rows of other months is refused before anything is written, and so is an
    empty one.  Taking in a delivery again changes nothing, and completes a run
    that stopped midway.  Returns what :func:`changed_trips` finds between the
    stored month and the new one.
    """
    pickup, names = F.col(ARCHIVE.pickup), ARCHIVE_SCHEMA.names
    with stored(validate_columns(reissue).select(*names), "reissued_month") as new:
        inside = F.coalesce((F.year(pickup) == year) & (F.month(pickup) == month), F.lit(False))
        rows, strays = new.agg(F.count("*"), F.count_if(~inside)).first()
        if strays or not rows:
            raise ValueError(f"the delivery for {year}-{month:02} has {rows} rows, {strays} of them of other months")
        archive = read_stored(spark, table)
        old = new.limit(0) if archive is None else archive.where((F.col("year") == year) & (F.col("month") == month))
        report = changed_trips(old.select(*names), new)
        # kept by the driver, one row for each day of the month, as the stored rows change below
        report = spark.createDataFrame(report.collect(), report.schema)
        store_archive(new, table, whole=False)
    # a folder of the daily mart holds a calendar month of all years
    same_month = spark.read.parquet(table).where(F.col("month") == month)
    with stored(archive_partials(clean_archive_trips(same_month.select(*names))), "month_sums") as sums:
        replace_folders(daily_from_partials(sums), daily_mart, "pickup_month", F.col("pickup_month") == month)
        day = F.col("pickup_date")
        this_year = (F.year(day) == year) & (F.month(day) == month)
        replace_folders(hourly_from_partials(sums.where(this_year)), hourly_mart, "pickup_date", this_year)
    return report
