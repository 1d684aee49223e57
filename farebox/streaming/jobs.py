"""Streaming jobs over the operational trip change stream, arriving archive
files and weather payloads.

Each ``start_*`` function takes a streaming ``DataFrame`` (any source: files,
Kafka, a table), an output path and a checkpoint path, and returns the
started ``StreamingQuery``.  Lateness never drops a row: there is no
watermark, and state is bounded by the number of output keys (dates, hours,
cities, zone windows), not by the number of trips.  The archive stream keeps a
hash of every distinct row in a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import MICROS_PER_UNIT, decimal_parts, duration_seconds, exact_ratio, units_of
from farebox.operators.cleaning import OPS, clean_ops_trips
from farebox.operators.quality import late_ops_trips
from farebox.operators.weather import flatten_weather, latest_per_date_city
from farebox.plans.incremental import update_hourly_mart
from farebox.schemas import OPS_NAMES, WEATHER_NAMES
from farebox.sources.files import day_partition_columns
from farebox.streaming.sinks import upsert_partitions


def _parts(name: str, column: str) -> list:
    cents, rest = decimal_parts(column)
    return [F.sum(cents).alias(f"{name}_c"), F.sum(rest).alias(f"{name}_r"), F.count(cents).alias(f"{name}_n")]


def _mean(name: str):
    return exact_ratio(units_of(F.col(f"{name}_c"), F.col(f"{name}_r")),
                       F.col(f"{name}_n") * F.lit(MICROS_PER_UNIT))


def _sum(name: str):
    return F.when(F.col(f"{name}_n") > 0,
                  exact_ratio(units_of(F.col(f"{name}_c"), F.col(f"{name}_r")), F.lit(MICROS_PER_UNIT)))


def _start(frame: DataFrame, batch_fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("update").foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


#: Most partitions of a running aggregate.  Each keeps a state store, which costs
#: time in every batch whatever it holds, and there is one row per output key only.
STATE_PARTITIONS = 32


def _start_aggregate(frame: DataFrame, batch_fn, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    """Start a running aggregate, whose partitions do not grow with those that the session uses for trips.

    Spark copies the session's settings as a stream starts, and keeps the number of partitions across restarts.
    """
    conf, key = frame.sparkSession.conf, "spark.sql.shuffle.partitions"
    configured = conf.get(key)
    conf.set(key, str(min(int(configured), STATE_PARTITIONS)))
    try:
        return _start(frame, batch_fn, checkpoint, available_now, name)
    finally:
        conf.set(key, configured)


def ops_daily_state(trips: DataFrame) -> DataFrame:
    """Exact running sums per pickup date of cleaned operational trips."""
    clean = clean_ops_trips(trips)
    return clean.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("n"),
        *_parts("dist", "trip_distance"), *_parts("fare", "fare_amount"), *_parts("tip", "tip_amount"),
        *_parts("rev", "total_amount"),
        F.sum(duration_seconds(OPS.pickup, OPS.dropoff)).alias("secs_sum"))


def start_ops_daily_rollup(trips: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the operational daily rollup current as trips arrive, however late."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select(
            "pickup_date", F.col("n").alias("total_trips"),
            _mean("dist").alias("avg_distance_miles"),
            _mean("fare").alias("avg_fare"),
            _mean("tip").alias("avg_tip"),
            _sum("rev").alias("total_revenue"),
            exact_ratio(F.col("secs_sum"), F.col("n") * 60).alias("avg_duration_mins"))
        upsert_partitions(rows, output, ["pickup_date"], "pickup_date")
    return _start_aggregate(ops_daily_state(trips), write, checkpoint, available_now, "ops_daily_rollup")


def start_hourly_mart(archive: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Build the hourly archive mart from arriving archive files.

    A row identical to one seen before in the stream counts once, however late.
    Hashes of the rows seen are kept beside the checkpoint, by pickup date, and
    a batch reads those of its own dates only.
    """
    state = f"{checkpoint.rstrip('/')}/archive"

    def write(batch: DataFrame, batch_id: int) -> None:
        update_hourly_mart(batch.sparkSession, batch, state, output, str(batch_id))
    return _start(archive, write, checkpoint, available_now, "hourly_mart")


def start_weather_latest(payloads: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the latest flattened record per business date and city; a
    payload older than the kept one for its key changes nothing."""
    flat = flatten_weather(payloads, keep=["fetched_at", "payload"])
    state = latest_per_date_city(flat, ["_fetched_at", "_payload"])

    def write(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(batch.select(*WEATHER_NAMES), output, ["date", "city"], "date")
    return _start_aggregate(state, write, checkpoint, available_now, "weather_latest")


def start_zone_windows(trips: DataFrame, output: str, checkpoint: str, minutes: int = 15,
                       available_now: bool = True) -> StreamingQuery:
    """Clean pickups and revenue per zone in fixed windows of pickup time."""
    clean = clean_ops_trips(trips)
    state = clean.groupBy("pickup_location_id", F.window("pickup_datetime", f"{minutes} minutes")).agg(
        F.count(F.lit(1)).alias("trips"), *_parts("rev", "total_amount"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("pickup_location_id", F.col("window.start").alias("window_start"), "trips",
                            _sum("rev").alias("revenue"))
        rows = rows.withColumn("window_date", F.to_date("window_start"))
        upsert_partitions(rows, output, ["pickup_location_id", "window_start"], "window_date")
    return _start_aggregate(state, write, checkpoint, available_now, "zone_windows")


def start_late_trip_alerts(trips: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append one alert per trip that reached the database after its pickup
    day's nightly extract.  The file sink commits each batch exactly once."""
    alerts = late_ops_trips(trips)
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).queryName("late_trip_alerts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def start_land_ops(trips: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Land trips continuously into ``year=/month=/day=`` partitions of their
    pickup date, each exactly once across restarts (file sink log)."""
    rows = (trips.select(*OPS_NAMES).where(F.col("pickup_datetime").isNotNull())
            .withColumns(day_partition_columns("pickup_datetime")))
    writer = (rows.writeStream.outputMode("append").format("parquet").partitionBy("year", "month", "day")
              .option("checkpointLocation", checkpoint).queryName("land_ops"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)
