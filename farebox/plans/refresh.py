"""The nightly full refresh of the three marts, and their registration."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.rollups import (
    archive_partials, daily_from_partials, hourly_from_partials, ops_daily_rollup,
)
from farebox.operators.weather import (
    clean_weather, home_weather_by_date, join_weather, read_weather_bodies, read_weather_folder,
)
from farebox.sources.catalog import register_mart
from farebox.sources.files import materialize, scan_archive, scan_parquet, write_mart
from farebox.session import scratch_path

STAGES = ["archive_raw", "ops_raw", "ops_daily", "weather_raw", "weather_clean", "joined"]

MART_LAYOUT = {
    "trips_daily": ("pickup_month", "pickup_date DATE, total_trips BIGINT, avg_distance_miles DOUBLE, "
                    "avg_fare DOUBLE, total_revenue DOUBLE, avg_duration_mins DOUBLE, pickup_month INT"),
    "trips_hourly": ("pickup_date", "pickup_hour INT, total_trips BIGINT, avg_fare DOUBLE, "
                     "total_revenue DOUBLE, pickup_date DATE"),
    "trips_with_weather": ("pickup_date", "total_trips BIGINT, avg_distance_miles DOUBLE, avg_fare DOUBLE, "
                           "avg_tip DOUBLE, total_revenue DOUBLE, avg_duration_mins DOUBLE, "
                           "temperature_f DOUBLE, feels_like_f DOUBLE, humidity_pct INT, "
                           "weather_condition STRING, weather_description STRING, wind_speed_mph DOUBLE, "
                           "rain_1h_mm DOUBLE, snow_1h_mm DOUBLE, pickup_date DATE"),
}


@dataclass
class RefreshResult:
    counts: dict = field(default_factory=dict)
    joined_written: bool = False
    skipped: str | None = None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return stage_counts(spark, self.counts)


def stage_counts(spark: SparkSession, counts: dict) -> DataFrame:
    """The six stage counts of a refresh as ``(stage, rows)`` rows, in stage
    order; a stage that did not run counts 0."""
    return spark.createDataFrame([(s, int(counts.get(s, 0))) for s in STAGES], "stage string, rows bigint")


def _optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A source that may be absent: a missing path gives None, other errors raise."""
    if not path:
        return None
    try:
        df = scan_parquet(spark, path)
        df.schema  # resolve now, so a missing folder is detected here
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _weather_records(spark: SparkSession, path: str | None, weather_json: bool) -> DataFrame | None:
    """Weather records with their file path, from a folder of landed JSON
    files (one object per file or per line) or from a table of
    ``(file_path, body)`` rows."""
    if not weather_json:
        files = _optional(spark, path)
        return None if files is None else read_weather_bodies(files)
    try:
        return read_weather_folder(spark, path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


def refresh_marts(spark: SparkSession, archive_path: str, ops_path: str | None,
                  weather_path: str | None, mart_root: str, weather_json: bool = False) -> RefreshResult:
    """Rebuild all marts from all raw data.

    The archive is mandatory and checked before anything is written.  The
    archive is scanned, deduplicated and aggregated once, into exact hourly
    partials written to the shared checkpoint folder; both archive marts
    derive from them.  When operational trips or weather are
    missing or empty, only the joined mart is skipped (an earlier copy stays)
    and the skip is reported; any other error fails the job.
    """
    mart_root = mart_root.rstrip("/")
    result = RefreshResult()
    archive = scan_archive(spark, archive_path)
    ops = _optional(spark, ops_path)
    weather = _weather_records(spark, weather_path, weather_json)

    def archive_branch() -> DataFrame:
        # A bare row count of Parquet reads no column data; counting inside the
        # cleaning plan instead would stop filters from reaching the scan.
        result.counts["archive_raw"] = archive.count()
        return materialize(archive_partials(clean_archive_trips(archive)), "archive_partials")

    def ops_branch() -> DataFrame | None:
        if ops is None:
            return None
        result.counts["ops_raw"] = ops.count()
        daily = materialize(ops_daily_rollup(clean_ops_trips(ops)), "ops_daily")
        result.counts["ops_daily"] = daily.count()
        return daily

    def weather_branch() -> DataFrame | None:
        if weather is None:
            return None
        records = materialize(weather, "weather_records")
        result.counts["weather_raw"] = records.count()
        result.counts["weather_clean"] = clean_weather(records).count()
        return home_weather_by_date(records)

    # The three branches are independent Spark jobs; running them side by
    # side keeps the cluster busy while small branches wait on shuffles.
    # Any error other than a missing source fails the job before a mart is
    # written.
    with ThreadPoolExecutor(max_workers=3) as pool:
        branches = [pool.submit(archive_branch), pool.submit(ops_branch), pool.submit(weather_branch)]
        partials, ops_daily, weather_day = [b.result() for b in branches]

    writes = [(daily_from_partials(partials), "trips_daily", "pickup_month"),
              (hourly_from_partials(partials), "trips_hourly", "pickup_date")]
    if result.counts.get("ops_raw", 0) > 0 and result.counts.get("weather_raw", 0) > 0:
        writes.append((join_weather(ops_daily, weather_day), "trips_with_weather", "pickup_date"))
        # The weather side holds one record per date, so the left join keeps
        # exactly one row per operational day.
        result.counts["joined"] = result.counts["ops_daily"]
        result.joined_written = True
    else:
        result.counts["joined"] = 0
        missing = [n for n, k in (("ops", "ops_raw"), ("weather", "weather_raw")) if not result.counts.get(k)]
        result.skipped = "joined mart skipped: no " + " and no ".join(missing) + " input"
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        done = [pool.submit(write_mart, df, f"{mart_root}/{name}", part) for df, name, part in writes]
        for d in done:
            d.result()
    return result


def refresh_from_root(spark: SparkSession, raw_root: str, mart_root: str, archive: str = "archive_trips.parquet",
                      ops: str = "ops_trips.parquet", weather: str = "weather_files.parquet",
                      weather_json: bool = False) -> RefreshResult:
    """Rebuild all marts from the three sources under one raw root."""
    raw_root = raw_root.rstrip("/")
    return refresh_marts(spark, f"{raw_root}/{archive}", f"{raw_root}/{ops}", f"{raw_root}/{weather}", mart_root,
                         weather_json)


def register_marts(spark: SparkSession, mart_root: str, database: str | None = None) -> DataFrame:
    """Register the marts found under ``mart_root`` as catalog tables, in
    ``database`` (made if absent) if it is given, and report the rows each
    current partition exposes through the catalog; none if there is no mart."""
    mart_root = mart_root.rstrip("/")
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    frames = [spark.createDataFrame([], "mart string, partition_value string, rows bigint")]
    for name, (part, ddl) in MART_LAYOUT.items():
        table = f"{database}.{name}" if database else name
        path = f"{mart_root}/{name}"
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            continue
        register_mart(spark, table, path, ddl, part)
        frames.append(spark.table(table).groupBy(F.col(part).cast("string").alias("partition_value"))
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("mart"), "partition_value", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mart_reports(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """The three standing reports over the registered marts, read by table
    name: the busiest days, the month comparison and the busiest hours.
    These read a few rows per date instead of the raw trips."""
    from farebox.operators import reports
    prefix = f"{database}." if database else ""
    daily = spark.table(f"{prefix}trips_daily")
    hourly = spark.table(f"{prefix}trips_hourly")
    return {"busiest_days": reports.busiest_days(daily),
            "month_comparison": reports.month_comparison(daily),
            "busiest_hours": reports.busiest_hours(hourly)}


def refresh_marts_query(spark: SparkSession, root: str) -> DataFrame:
    """Refresh into a fresh mart folder under the shared checkpoint folder and
    return the stage counts."""
    return refresh_from_root(spark, root, scratch_path(spark, "marts")).as_frame(spark)


def register_marts_query(spark: SparkSession, root: str) -> DataFrame:
    marts = scratch_path(spark, "marts")
    refresh_from_root(spark, root, marts)
    return register_marts(spark, marts)
