"""All trips in one table, with their zones and weather, as a common base for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import ARCHIVE, OPS, TripSource
from farebox.operators.weather import home_weather_by_date
from farebox.plans import tables as t
from farebox.session import scratch_path

#: Columns that both kinds of trips have, and their types here.
SHARED = {"passenger_count": "bigint", "trip_distance": "double", "fare_amount": "double", "tip_amount": "double",
          "total_amount": "double", "payment_type": "bigint", "pickup_location_id": "bigint", "dropoff_location_id": "bigint",
          "pickup_date": "date", "trip_duration_mins": "double"}


def unify_trips(clean_archive: DataFrame, clean_ops: DataFrame, zones: DataFrame, weather_by_date: DataFrame) -> DataFrame:
    """Cleaned trips of both sources with the boroughs and names of their zones and the weather of their date.

    No trip of one source is matched with one of the other.  A zone listed more
    than once has its smallest borough and its smallest name; what isn't known is
    null.  Zones and dates are few, so Spark sends them to the trips as long as
    their tables are small enough for that.
    """
    def trips(clean: DataFrame, source: TripSource) -> DataFrame:
        key = F.col("trip_id") if "trip_id" in clean.columns else F.lit(None)
        return clean.select(F.lit(source.name).alias("source"), key.cast("bigint").alias("trip_id"),
                            F.col(source.pickup).alias("pickup_datetime"), F.col(source.dropoff).alias("dropoff_datetime"),
                            *[F.col(name).cast(kind).alias(name) for name, kind in SHARED.items()])

    out = trips(clean_archive, ARCHIVE).unionByName(trips(clean_ops, OPS))
    for end in ("pickup", "dropoff"):
        named = zones.groupBy(F.col("location_id").cast("bigint").alias(f"{end}_location_id")).agg(
            F.min("borough").alias(f"{end}_borough"), F.min("zone_name").alias(f"{end}_zone"))
        out = out.join(named, f"{end}_location_id", "left")
    weather = weather_by_date.select("pickup_date", "temperature_f", "weather_condition")
    return out.join(weather, "pickup_date", "left").select(
        "source", "trip_id", "pickup_datetime", "dropoff_datetime", *SHARED, "pickup_borough", "pickup_zone",
        "dropoff_borough", "dropoff_zone", "temperature_f", "weather_condition")


def write_unified_trips(trips: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` whole, by pickup date, and return it; a busy date is shared by several tasks."""
    (trips.hint("rebalance", "pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("pickup_date").parquet(path))
    return trips.sparkSession.read.schema(trips.schema).parquet(path).select(*trips.columns)


def unified_trips(spark: SparkSession, root: str) -> DataFrame:
    unified = unify_trips(t.clean_archive(spark, root), t.clean_ops(spark, root), t.taxi_zones(spark, root),
                          home_weather_by_date(t.weather_records(spark, root)))
    return write_unified_trips(unified, scratch_path(spark, "unified_trips"))
