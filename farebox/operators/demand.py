"""Where and when taxis are needed: boroughs, hours, zones and the weather before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import MICROS_PER_UNIT, date_of, decimal_parts, exact_ratio, hour_of, units_of

DAY_SECONDS = 86_400


def borough_daily_rollup(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup date and borough.

    Trips are summed by zone first, so only sums meet the zone list.  A zone
    listed more than once has its smallest borough name; one that is not listed,
    or has no borough, counts under null.
    """
    cents, rest = decimal_parts("total_amount")
    sums = clean.groupBy("pickup_date", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents).alias("c"), F.sum(rest).alias("r"))
    named = zones.groupBy(F.col("location_id").alias("pickup_location_id")).agg(F.min("borough").alias("borough"))
    return (sums.join(named, "pickup_location_id", "left").groupBy("pickup_date", "borough")
            .agg(F.sum("n").alias("total_trips"),
                 exact_ratio(units_of(F.sum("c"), F.sum("r")), F.lit(MICROS_PER_UNIT)).alias("total_revenue")))


def tip_rate_by_hour(clean_ops: DataFrame) -> DataFrame:
    """Share of tipped trips, and tips as a percentage of fares, per pickup hour.

    Amounts count where tip and fare are both numbers.
    """
    known = F.lit(True)
    for column in ("tip_amount", "fare_amount"):
        known &= F.col(column).isNotNull() & ~F.isnan(column)
    sums = [F.sum(F.when(known, part)).alias(name) for column in ("tip", "fare")
            for name, part in zip((f"{column}_c", f"{column}_r"), decimal_parts(f"{column}_amount"))]
    tipped = (F.col("tip_amount") > 0) & ~F.isnan("tip_amount")
    hours = clean_ops.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("total_trips"), F.count(F.when(tipped, 1)).alias("tipped_trips"), *sums)
    return hours.select(
        "pickup_hour", "total_trips", "tipped_trips",
        exact_ratio(F.col("tipped_trips") * 100, F.col("total_trips")).alias("tipped_share_pct"),
        exact_ratio(units_of(F.col("tip_c"), F.col("tip_r")) * 100,
                    units_of(F.col("fare_c"), F.col("fare_r"))).alias("tip_pct"))


def weather_lagged_demand(ops_daily: DataFrame, weather_by_date: DataFrame) -> DataFrame:
    """Each day's trips and revenue beside the weather record of the calendar day before, if there is one."""
    before = weather_by_date.select(
        F.date_add("pickup_date", 1).alias("pickup_date"), F.col("temperature_f").alias("prev_temperature_f"),
        F.col("weather_condition").alias("prev_weather_condition"), F.col("rain_1h_mm").alias("prev_rain_1h_mm"))
    return (ops_daily.select("pickup_date", "total_trips", "total_revenue").join(before, "pickup_date", "left")
            .select("pickup_date", "total_trips", "total_revenue", "prev_temperature_f", "prev_weather_condition",
                    "prev_rain_1h_mm"))


def _day_of(second: Column) -> Column:
    return F.floor(second / DAY_SECONDS).cast("int")


def peak_active_trips(clean: DataFrame) -> DataFrame:
    """Per date, the most trips under way in one second, and the first such second.

    Starts and ends are summed by second.  What is under way at midnight comes
    from the sums of the days before, so each day is then ordered on its own: no
    window holds more rows than a day has seconds, or the calendar has days.
    """
    change = F.explode(F.array(F.struct(F.unix_timestamp("tpep_pickup_datetime").alias("second"), F.lit(1).alias("by")),
                               F.struct(F.unix_timestamp("tpep_dropoff_datetime").alias("second"), F.lit(-1).alias("by"))))
    changes = clean.select(change.alias("c")).groupBy("c.second").agg(F.sum("c.by").alias("by"))
    in_order = Window.orderBy("day")
    days = (changes.groupBy(_day_of(F.col("second")).alias("day")).agg(F.sum("by").alias("by"))
            .select("day", F.sum("by").over(in_order).alias("left"), F.lead("day").over(in_order).alias("next")))
    # every day up to the next one with a start or an end begins with the trips left over
    midnights = (days.where("left > 0").select(F.explode(F.sequence(F.col("day") + 1, F.col("next"))).alias("day"), "left")
                 .select((F.col("day").cast("long") * DAY_SECONDS).alias("second"), F.col("left").alias("by")))
    seconds = (changes.union(midnights).groupBy("second").agg(F.sum("by").alias("by"))
               .withColumn("day", _day_of(F.col("second"))))
    active = F.sum("by").over(Window.partitionBy("day").orderBy("second"))
    best = (seconds.withColumn("active", active).groupBy("day")
            .agg(F.max(F.struct("active", (-F.col("second")).alias("earliest"))).alias("peak")).where("peak.active > 0"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return best.select(F.date_from_unix_date("day").alias("active_date"), F.col("peak.active").alias("peak_trips"),
                       (start + F.make_dt_interval(secs=-F.col("peak.earliest"))).alias("peak_at"))


def zone_hourly_balance(clean: DataFrame) -> DataFrame:
    """Trips that leave and reach each zone per hour, and how many more reach it than leave it."""
    def event(zone: str, at: str, leaves: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), date_of(at).alias("event_date"),
                        hour_of(at).alias("event_hour"), F.lit(leaves).alias("leaves"))

    events = clean.select(F.explode(F.array(
        event("pickup_location_id", "tpep_pickup_datetime", 1),
        event("dropoff_location_id", "tpep_dropoff_datetime", 0))).alias("e")).select("e.*")
    return (events.groupBy("location_id", "event_date", "event_hour")
            .agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
            .withColumn("net_arrivals", F.col("arrivals") - F.col("departures")))


def zone_taxi_stock(clean: DataFrame) -> DataFrame:
    """Free taxis each zone must hold at the start of a date to serve all its pickups, and when the last of them leaves.

    A taxi can leave in the second it arrives.  ``needed_at`` is null where the
    arrivals always suffice.  Trips are summed by second first, so ordering a
    zone's date never takes more rows than a day has seconds.
    """
    def event(zone: str, at: str, taken: int) -> Column:
        return F.struct(F.col(zone).alias("location_id"), F.unix_timestamp(at).alias("second"), F.lit(taken).alias("taken"))

    moves = clean.select(F.explode(F.array(event("pickup_location_id", "tpep_pickup_datetime", 1),
                                           event("dropoff_location_id", "tpep_dropoff_datetime", -1))).alias("e"))
    seconds = (moves.groupBy("e.location_id", "e.second").agg(F.sum("e.taken").alias("taken"))
               .withColumn("day", _day_of(F.col("second"))))
    short = F.sum("taken").over(Window.partitionBy("location_id", "day").orderBy("second"))
    worst = (seconds.withColumn("short", short).groupBy("location_id", "day")
             .agg(F.max(F.struct("short", (-F.col("second")).alias("earliest"))).alias("worst")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return worst.select(
        "location_id", F.date_from_unix_date("day").alias("event_date"),
        F.greatest("worst.short", F.lit(0)).cast("long").alias("taxis_needed"),
        F.when(F.col("worst.short") > 0, start + F.make_dt_interval(secs=-F.col("worst.earliest"))).alias("needed_at"))
