"""Reports over the marts and over cleaned trips.

Top-k reports use ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: each task keeps only its own k best rows, so the
final merge sees k rows per task whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import decimal_parts, exact_mean, exact_ratio, exact_sum, units_of, year_of
from farebox.operators.rollups import hour_of_day_rollup, month_rollup


def busiest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the most trips, ties to the earlier date."""
    return (daily.select("pickup_date", "total_trips", "total_revenue")
            .orderBy(F.desc("total_trips"), F.asc("pickup_date")).limit(k))


def month_comparison(daily: DataFrame) -> DataFrame:
    return month_rollup(daily).orderBy("pickup_month")


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    return hour_of_day_rollup(hourly).orderBy("pickup_hour")


def busiest_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hours of the day by summed trips, ties to the earlier hour."""
    return (hour_of_day_rollup(hourly)
            .orderBy(F.desc("total_trips"), F.asc("pickup_hour")).limit(k))


def year_month_totals(clean: DataFrame) -> DataFrame:
    return (clean.withColumn("pickup_year", year_of("pickup_date"))
            .groupBy("pickup_year", "pickup_month").agg(
                F.count(F.lit(1)).alias("total_trips"),
                exact_sum("total_amount").alias("total_revenue"),
                exact_mean("total_amount").alias("avg_fare")))


def vendor_month_summary(clean: DataFrame) -> DataFrame:
    return (clean.withColumn("pickup_year", year_of("pickup_date"))
            .groupBy("vendor_id", "pickup_year", "pickup_month").agg(
                F.count(F.lit(1)).alias("trips"),
                exact_sum("total_amount").alias("total_revenue"),
                exact_mean("total_amount").alias("avg_fare")))


def _iso_weekday(date_col: str):
    return ((F.dayofweek(date_col) + 5) % 7 + 1).cast("int")


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Trips per (ISO weekday, hour) and their mean per active date of that
    weekday.  Trips are first reduced to (date, hour) counts; both the cells
    and the active-date counts come from that small table."""
    per_hour = clean.groupBy("pickup_date", "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_hour.withColumn("day_of_week", _iso_weekday("pickup_date"))
    cells = per_hour.groupBy("day_of_week", "pickup_hour").agg(F.sum("n").alias("total_trips"))
    days = (per_hour.select("day_of_week", "pickup_date").distinct()
            .groupBy("day_of_week").agg(F.count(F.lit(1)).alias("_days")))
    return (cells.join(days, "day_of_week")
            .select("day_of_week", "pickup_hour", "total_trips",
                    exact_ratio(F.col("total_trips"), F.col("_days")).alias("avg_trips_per_day")))


def top_pickup_zones(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with most trips and their share of all clean trips.  The
    total is a scalar subquery over the per-zone counts."""
    zones = clean.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"), exact_sum("total_amount").alias("total_revenue"))
    total = zones.agg(F.sum("total_trips")).scalar()
    return (zones.orderBy(F.desc("total_trips"), F.asc("pickup_location_id")).limit(k)
            .select("pickup_location_id", "total_trips", "total_revenue",
                    exact_ratio(F.col("total_trips") * 100, total).alias("share_pct")))


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    return (clean.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_mean("trip_distance").alias("avg_distance_miles"),
        exact_mean("total_amount").alias("avg_fare"))
        .orderBy(F.desc("total_trips"), F.asc("pickup_location_id"), F.asc("dropoff_location_id"))
        .limit(k))


def zone_daily_rollup(clean: DataFrame) -> DataFrame:
    return clean.groupBy("pickup_location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("total_amount").alias("avg_fare"))


def ops_zone_flows(clean_ops: DataFrame) -> DataFrame:
    return clean_ops.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("trip_distance").alias("avg_distance_miles"),
        exact_mean("fare_amount").alias("avg_fare"))


def tipped(tip: str = "tip_amount") -> Column:
    """Whether a tip was given; null and NaN are none."""
    return F.coalesce((F.col(tip) > 0) & ~F.isnan(tip), F.lit(False))


def tip_rate_by_payment(clean_ops: DataFrame) -> DataFrame:
    """Per payment type, the trips, those with a tip, and tips as a percentage of fares where both are known."""
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    sums = [F.sum(part).alias(f"_{name}_{i}") for name in ("tip", "fare")
            for i, part in enumerate(decimal_parts(F.when(both, F.col(f"{name}_amount"))))]
    totals = clean_ops.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"), F.count_if(tipped()).alias("tipped_trips"), *sums)
    return totals.select(
        "payment_type", "total_trips", "tipped_trips",
        exact_ratio(units_of(F.col("_tip_0"), F.col("_tip_1")) * 100,
                    units_of(F.col("_fare_0"), F.col("_fare_1"))).alias("tip_pct"))


def payment_mix_daily(clean_ops: DataFrame) -> DataFrame:
    """Share of each payment type in a date's trips.  The date total is a
    window over the already aggregated (date, payment type) cells."""
    from pyspark.sql import Window
    cells = clean_ops.groupBy("pickup_date", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    day = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return cells.select("pickup_date", "payment_type", "trips",
                        exact_ratio(F.col("trips") * 100, day).alias("share_pct"))


def out_of_period_trips(clean: DataFrame, periods: tuple[str, ...] = ("2025-01", "2025-07")) -> DataFrame:
    ym = F.date_format("pickup_date", "yyyy-MM")
    return (clean.where(~ym.isin(*periods))
            .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"),
                                        exact_sum("total_amount").alias("total_revenue")))


def cross_midnight_trips(clean: DataFrame) -> DataFrame:
    crossing = F.to_date("tpep_dropoff_datetime") > F.col("pickup_date")
    per_day = clean.groupBy("pickup_date").agg(
        F.count(F.when(crossing, F.lit(1))).alias("crossing_trips"),
        F.count(F.lit(1)).alias("_all"))
    return (per_day.where(F.col("crossing_trips") > 0)
            .select("pickup_date", "crossing_trips",
                    exact_ratio(F.col("crossing_trips") * 100, F.col("_all")).alias("share_pct")))


def speed_outliers(clean: DataFrame, limit_mph: float = 100.0) -> DataFrame:
    speed = F.col("trip_distance") / (F.col("trip_duration_mins") / F.lit(60.0))
    return (clean.withColumn("_speed", speed).where(F.col("_speed") > limit_mph)
            .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("outlier_trips"),
                                        F.max("_speed").alias("max_speed_mph")))


DISTANCE_BANDS = [("0-1", 0, 1), ("1-2", 1, 2), ("2-5", 2, 5), ("5-10", 5, 10), ("10-20", 10, 20),
                  ("20+", 20, None)]


def distance_band_summary(clean: DataFrame) -> DataFrame:
    from farebox.functions.columns import duration_seconds
    d = F.col("trip_distance")
    band = None
    for name, lo, hi in DISTANCE_BANDS:
        cond = d < hi if lo == 0 else (d >= lo) if hi is None else (d >= lo) & (d < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    secs = duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (clean.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_mean("total_amount").alias("avg_fare"),
        exact_ratio(F.sum(secs), F.count(F.lit(1)) * 60).alias("avg_duration_mins")))


def daily_hourly_reconcile(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    h = hourly.groupBy("pickup_date").agg(F.sum("total_trips").alias("hourly_trips"),
                                          exact_sum("total_revenue").alias("hourly_revenue"))
    d = daily.select("pickup_date", F.col("total_trips").alias("daily_trips"),
                     F.col("total_revenue").alias("daily_revenue"))
    j = d.join(h, "pickup_date", "full_outer")
    out = j.select(
        "pickup_date",
        F.coalesce("daily_trips", F.lit(0)).cast("long").alias("daily_trips"),
        F.coalesce("hourly_trips", F.lit(0)).cast("long").alias("hourly_trips"),
        F.coalesce("daily_revenue", F.lit(0.0)).alias("daily_revenue"),
        F.coalesce("hourly_revenue", F.lit(0.0)).alias("hourly_revenue"))
    return out.withColumn("matches", (F.col("daily_trips") == F.col("hourly_trips"))
                          & (F.col("daily_revenue") == F.col("hourly_revenue")))


def weather_condition_demand(joined: DataFrame) -> DataFrame:
    return (joined.where(F.col("weather_condition").isNotNull())
            .groupBy("weather_condition").agg(
                F.count(F.lit(1)).alias("days"),
                exact_ratio(F.sum("total_trips"), F.count(F.lit(1))).alias("avg_daily_trips"),
                exact_mean("total_revenue").alias("avg_daily_revenue")))


def rain_vs_dry_days(joined: DataFrame) -> DataFrame:
    kind = (F.when(F.col("rain_1h_mm") > 0, F.lit("rainy"))
            .when(F.col("rain_1h_mm") == 0, F.lit("dry")).otherwise(F.lit("unknown")))
    return (joined.withColumn("day_kind", kind).groupBy("day_kind").agg(
        F.count(F.lit(1)).alias("days"),
        exact_ratio(F.sum("total_trips"), F.count(F.lit(1))).alias("avg_daily_trips")))


def temperature_band_demand(joined: DataFrame, width: int = 10) -> DataFrame:
    band = (F.floor(F.col("temperature_f") / width) * width).cast("int")
    return (joined.where(F.col("temperature_f").isNotNull() & ~F.isnan("temperature_f"))
            .withColumn("band_f", band).groupBy("band_f").agg(
                F.count(F.lit(1)).alias("days"),
                exact_ratio(F.sum("total_trips"), F.count(F.lit(1))).alias("avg_daily_trips")))


def weather_coverage_gaps(ops_daily: DataFrame, weather_by_date: DataFrame) -> DataFrame:
    t = ops_daily.select("pickup_date", F.lit(True).alias("has_trips")).distinct()
    w = weather_by_date.select("pickup_date", F.lit(True).alias("has_weather")).distinct()
    j = t.join(w, "pickup_date", "full_outer")
    return (j.select("pickup_date", F.coalesce("has_trips", F.lit(False)).alias("has_trips"),
                     F.coalesce("has_weather", F.lit(False)).alias("has_weather"))
            .where(F.col("has_trips") != F.col("has_weather")))


def archive_payment_mix(clean: DataFrame) -> DataFrame:
    """Per archive payment type (0 no meter data, 1 card, 2 cash, 3 no charge,
    4 dispute): trips, revenue, mean tip and the share of tipped trips."""
    return clean.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_mean("tip_amount").alias("avg_tip"),
        exact_ratio(F.count_if(tipped()) * 100, F.count(F.lit(1))).alias("tipped_pct"))


def cbd_congestion_daily(clean: DataFrame) -> DataFrame:
    """Per pickup date, trips charged the congestion-zone fee, the fee revenue
    and the charged share of the date's trips."""
    charged = F.col("cbd_congestion_fee") > 0
    per_day = clean.groupBy("pickup_date").agg(
        F.count(F.when(charged, F.lit(1))).alias("charged_trips"),
        exact_sum(F.when(charged, F.col("cbd_congestion_fee"))).alias("fee_revenue"),
        F.count(F.lit(1)).alias("_all"))
    return per_day.select("pickup_date", "charged_trips", F.coalesce("fee_revenue", F.lit(0.0)).alias("fee_revenue"),
                          exact_ratio(F.col("charged_trips") * 100, F.col("_all")).alias("charged_pct"))


def airport_trips_daily(clean: DataFrame) -> DataFrame:
    """Per pickup date, trips charged the airport fee, their revenue, the fee
    revenue and the charged share of the date's trips."""
    charged = F.coalesce(F.col("airport_fee") > 0, F.lit(False))
    per_day = clean.groupBy("pickup_date").agg(
        F.count(F.when(charged, F.lit(1))).alias("airport_trips"),
        exact_sum(F.when(charged, F.col("total_amount"))).alias("airport_revenue"),
        exact_sum(F.when(charged, F.col("airport_fee"))).alias("fee_revenue"),
        F.count(F.lit(1)).alias("_all"))
    return per_day.select(
        "pickup_date", "airport_trips", F.coalesce("airport_revenue", F.lit(0.0)).alias("airport_revenue"),
        F.coalesce("fee_revenue", F.lit(0.0)).alias("fee_revenue"),
        exact_ratio(F.col("airport_trips") * 100, F.col("_all")).alias("airport_pct"))
