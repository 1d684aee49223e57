"""Date-ordered reports over the marts.

These read the marts, which hold one row per date (or per date and hour), so
their windows run over date-level rows, never over trips.  Windows are
partitioned by a date part wherever the semantics allow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import as_decimal, exact_ratio


def daily_moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily trips over the dates that have rows.

    Each mart row is fanned out to the ``days`` window ends it belongs to and
    regrouped: an equi-aggregation that spreads over all tasks instead of one
    global ordered window.
    """
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "pickup_date", "total_trips")
    spread = spread.select(F.date_add("pickup_date", F.col("_k")).alias("pickup_date"), "_k",
                           F.col("total_trips").alias("_t"))
    windows = spread.groupBy("pickup_date").agg(F.sum("_t").alias("_sum"), F.count(F.lit(1)).alias("days_in_window"),
                                                F.max(F.when(F.col("_k") == 0, F.col("_t"))).alias("total_trips"))
    return (windows.where(F.col("total_trips").isNotNull())
            .select("pickup_date", "total_trips", F.col("days_in_window").cast("int"),
                    exact_ratio(F.col("_sum"), F.col("days_in_window")).alias("avg_7d")))


def busiest_hour_per_day(hourly: DataFrame) -> DataFrame:
    """Per date the hour with most trips (ties to the earlier hour) and its
    share of the date's trips, by one aggregation."""
    best = hourly.groupBy("pickup_date").agg(
        F.max_by(F.struct("pickup_hour", "total_trips"),
                 F.struct(F.col("total_trips"), -F.col("pickup_hour"))).alias("b"),
        F.sum("total_trips").alias("_day"))
    return best.select("pickup_date", F.col("b.pickup_hour").alias("pickup_hour"),
                       F.col("b.total_trips").alias("total_trips"),
                       exact_ratio(F.col("b.total_trips") * 100, F.col("_day")).alias("share_pct"))


def top_days_per_month(daily: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(F.desc("total_trips"),
                                                                  F.asc("pickup_date"))
    ranked = (daily.select(F.year("pickup_date").cast("int").alias("pickup_year"),
                           F.month("pickup_date").cast("int").alias("pickup_month"),
                           "pickup_date", "total_trips", "total_revenue")
              .withColumn("day_rank", F.row_number().over(w).cast("int")))
    return ranked.where(F.col("day_rank") <= k).select(
        "pickup_year", "pickup_month", "day_rank", "pickup_date", "total_trips", "total_revenue")


def daily_change(daily: DataFrame) -> DataFrame:
    """Change against the previous date that has trips.  One ordered window
    over the daily mart, which holds one row per calendar date."""
    w = Window.orderBy("pickup_date")
    prev_rev = F.lag(as_decimal("total_revenue")).over(w)
    return (daily.select(
        "pickup_date", F.lag("pickup_date").over(w).alias("prev_date"), "total_trips",
        (F.col("total_trips") - F.lag("total_trips").over(w)).alias("trip_change"),
        F.round(as_decimal("total_revenue") - prev_rev, 2).cast("double").alias("revenue_change"))
        .orderBy("pickup_date"))


def cumulative_month_revenue(daily: DataFrame) -> DataFrame:
    w = (Window.partitionBy(F.year("pickup_date"), F.month("pickup_date")).orderBy("pickup_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "pickup_date",
        F.sum("total_trips").over(w).alias("month_to_date_trips"),
        F.round(F.sum(as_decimal("total_revenue")).over(w), 2).cast("double")
        .alias("month_to_date_revenue"))


def hour_share_of_day(hourly: DataFrame) -> DataFrame:
    day = F.sum("total_trips").over(Window.partitionBy("pickup_date"))
    return hourly.select("pickup_date", "pickup_hour", "total_trips",
                         exact_ratio(F.col("total_trips") * 100, day).alias("share_pct"))
