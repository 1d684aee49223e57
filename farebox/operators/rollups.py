"""Daily and hourly trip rollups.

Archive rollups are built from one set of exact hourly partial sums (counts,
decimal sums and whole-second duration totals).  Exact partials regroup
without error, so the daily mart is derived from the hourly partials and the
trip-sized input is scanned, deduplicated and aggregated only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import (
    MICROS_PER_UNIT, decimal_parts, duration_seconds, exact_mean, exact_ratio, exact_sum, units_of,
)
from farebox.operators.cleaning import ARCHIVE, OPS, TripSource


def trip_partials(clean: DataFrame, source: TripSource, keys: list[str]) -> DataFrame:
    """Exact, regroupable partial aggregates of cleaned trips by ``keys``:
    counts, sums of cents and of sub-cent remainders (longs), and whole-second
    duration totals."""
    secs = duration_seconds(source.pickup, source.dropoff)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, column in (("dist", "trip_distance"), ("fare", source.fare), ("rev", "total_amount")):
        cents, rest = decimal_parts(column)
        aggs += [F.sum(cents).alias(f"{name}_c"), F.sum(rest).alias(f"{name}_r"),
                 F.count(cents).alias(f"{name}_n")]
    aggs.append(F.sum(secs).alias("secs_sum"))
    return clean.groupBy(*keys).agg(*aggs)


PARTIAL_SUMS = ["n", "dist_c", "dist_r", "dist_n", "fare_c", "fare_r", "fare_n", "rev_c", "rev_r", "rev_n",
                "secs_sum"]


def regroup_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PARTIAL_SUMS])


def _mean_of(name: str):
    return exact_ratio(units_of(F.col(f"{name}_c"), F.col(f"{name}_r")),
                       F.col(f"{name}_n") * F.lit(MICROS_PER_UNIT))


def _sum_of(name: str):
    return F.when(F.col(f"{name}_n") > 0,
                  exact_ratio(units_of(F.col(f"{name}_c"), F.col(f"{name}_r")), F.lit(MICROS_PER_UNIT)))


def archive_partials(clean: DataFrame) -> DataFrame:
    """Hourly partials of cleaned archive trips, keyed by date, month and hour."""
    return trip_partials(clean, ARCHIVE, ["pickup_date", "pickup_month", "pickup_hour"])


def _daily_columns(sums: DataFrame) -> DataFrame:
    return sums.select(
        "pickup_date", "pickup_month",
        F.col("n").alias("total_trips"),
        _mean_of("dist").alias("avg_distance_miles"),
        _mean_of("fare").alias("avg_fare"),
        _sum_of("rev").alias("total_revenue"),
        exact_ratio(F.col("secs_sum"), F.col("n") * 60).alias("avg_duration_mins"),
    )


def _hourly_columns(sums: DataFrame) -> DataFrame:
    return sums.select(
        "pickup_date", "pickup_hour",
        F.col("n").alias("total_trips"),
        _mean_of("fare").alias("avg_fare"),
        _sum_of("rev").alias("total_revenue"),
    )


def daily_from_partials(partials: DataFrame) -> DataFrame:
    return _daily_columns(regroup_partials(partials, ["pickup_date", "pickup_month"]))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    return _hourly_columns(regroup_partials(partials, ["pickup_date", "pickup_hour"]))


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Archive daily mart rows from cleaned archive trips."""
    return _daily_columns(trip_partials(clean, ARCHIVE, ["pickup_date", "pickup_month"]))


def hourly_rollup(clean: DataFrame) -> DataFrame:
    """Archive hourly mart rows from cleaned archive trips."""
    return _hourly_columns(trip_partials(clean, ARCHIVE, ["pickup_date", "pickup_hour"]))


def ops_daily_rollup(clean: DataFrame) -> DataFrame:
    """Daily totals of cleaned operational trips; ``avg_fare`` is the mean
    fare_amount and ``avg_tip`` the mean of non-null tips, zeros counted."""
    return clean.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("trip_distance").alias("avg_distance_miles"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("tip_amount").alias("avg_tip"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_ratio(F.sum(duration_seconds(OPS.pickup, OPS.dropoff)),
                    F.count(F.lit(1)) * 60).alias("avg_duration_mins"),
    )


def ops_hourly_rollup(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_date", "pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_sum("total_amount").alias("total_revenue"),
    )


def month_rollup(daily: DataFrame) -> DataFrame:
    """Regroups the daily mart by calendar month (years merged): summed trips
    and rounded revenue, and the unweighted mean of the days' rounded fares."""
    return daily.groupBy("pickup_month").agg(
        F.sum("total_trips").alias("total_trips"),
        exact_sum("total_revenue").alias("total_revenue"),
        exact_mean("avg_fare").alias("avg_fare"),
    )


def hour_of_day_rollup(hourly: DataFrame) -> DataFrame:
    """Regroups the hourly mart by hour of day: summed trips and the
    unweighted mean of the (date, hour) rows' rounded fares."""
    return hourly.groupBy("pickup_hour").agg(
        F.sum("total_trips").alias("total_trips"),
        exact_mean("avg_fare").alias("avg_fare"),
    )
