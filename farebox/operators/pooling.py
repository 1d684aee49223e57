"""Rides that passengers of the same route could share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import MICROS_PER_UNIT, as_decimal, exact_ratio

#: Trips of a route are put into rides an hour at a time; it divides a day.
SPAN = 3600
ROUTE = ["pickup_location_id", "dropoff_location_id"]


def _share(trips: Column, seats: int, wait: int) -> Column:
    """Put sorted trips into rides, one after another, opening none with a trip of the next hour (``late``).

    Gives the ``rides``, the ``trips`` in them, their ``saved`` distance, and
    how many late trips (``taken``) the last ride takes.
    """
    start = F.struct(*[F.lit(0).cast("long").alias(n) for n in ("opened", "people", "rides", "trips", "taken")],
                     F.lit(0).cast("decimal(38,6)").alias("saved"), F.lit(0).cast("decimal(28,6)").alias("longest"))

    def step(ride: Column, trip: Column) -> Column:
        people = ride["people"] + trip["people"]
        joins = (ride["rides"] > 0) & (trip["second"] <= ride["opened"] + wait) & (people <= seats)
        joined = F.struct(
            ride["opened"].alias("opened"), people.alias("people"), ride["rides"].alias("rides"),
            (ride["trips"] + 1).alias("trips"), (ride["taken"] + trip["late"].cast("long")).alias("taken"),
            (ride["saved"] + F.least(ride["longest"], trip["miles"])).cast("decimal(38,6)").alias("saved"),
            F.greatest(ride["longest"], trip["miles"]).alias("longest"))
        opened = F.struct(
            trip["second"].alias("opened"), trip["people"].alias("people"), (ride["rides"] + 1).alias("rides"),
            (ride["trips"] + 1).alias("trips"), ride["taken"].alias("taken"), ride["saved"].alias("saved"),
            trip["miles"].alias("longest"))
        # once a late trip does not fit, it opens a ride of the next hour, and no later one can join this hour's last ride
        closed = F.struct(
            ride["opened"].alias("opened"), F.lit(seats + 1).cast("long").alias("people"),
            *[ride[n].alias(n) for n in ("rides", "trips", "taken", "saved", "longest")])
        return F.when(joins, joined).when(trip["late"], closed).otherwise(opened)

    return F.aggregate(trips, start, step, lambda r: F.struct(*[r[n].alias(n) for n in ("rides", "trips", "saved", "taken")]))


def pooled_rides(clean: DataFrame, seats: int = 4, wait: int = 300) -> DataFrame:
    """Rides and miles saved per date if trips of one route that start within ``wait`` seconds shared ``seats`` seats.

    A route's trips are taken in order of pickup second, passengers and
    distance.  Each joins the latest ride if that began at most ``wait`` seconds
    before and has seats left, else it opens a new one.  A ride counts on the
    date of its first trip.

    Which trips open rides depends on all trips before.  Still no task takes
    more than a route's trips of one hour: a ride takes at most ``seats`` trips,
    so an hour can begin in that many ways only.  Each hour is worked out for
    every way it can begin, and the hours of a route are then linked.
    """
    if not 0 < wait <= SPAN or seats < 1:
        raise ValueError(f"wait must be from 1 to {SPAN} seconds and seats at least 1")
    second = F.unix_timestamp("tpep_pickup_datetime")
    hour = F.floor(second / SPAN)

    def trip(late: bool) -> Column:
        miles = F.coalesce(as_decimal("trip_distance"), F.lit(0).cast("decimal(28,6)"))
        return F.struct((hour - int(late)).alias("hour"), F.struct(
            second.alias("second"), F.col("passenger_count").cast("long").alias("people"), miles.alias("miles"),
            F.lit(late).alias("late")).alias("trip"))

    # the first trips of an hour may also join the last ride of the hour before
    places = F.when(second - hour * SPAN < wait, F.array(trip(False), trip(True))).otherwise(F.array(trip(False)))
    hours = (clean.select(*ROUTE, F.inline(places)).groupBy(*ROUTE, "hour")
             .agg(F.sort_array(F.collect_list("trip")).alias("trips"), F.count_if(~F.col("trip.late")).alias("own"))
             .where("own > 0"))

    def begun(first: int) -> Column:  # the hour before has taken the trips up to this one
        possible = F.get("trips", F.lit(first - 1))["second"] < F.col("hour") * SPAN + wait if first else F.lit(True)
        rest = F.slice("trips", F.lit(first + 1), F.size("trips"))
        return F.when((F.col("own") >= first) & possible, _share(rest, seats, wait))

    hours = hours.select(*ROUTE, "hour", F.array(*[begun(k) for k in range(seats)]).alias("ways"))
    return _linked(hours, seats)


def _linked(hours: DataFrame, seats: int) -> DataFrame:
    """Choose for each hour of a route the way it begins, and sum the rides by date."""
    in_order = Window.partitionBy(*ROUTE).orderBy("hour")
    # trips that the hour before takes, for each way that one can begin; none if it has no trips
    before = F.when(F.lag("hour").over(in_order) == F.col("hour") - 1,
                    F.lag(F.transform("ways", lambda w: w["taken"])).over(in_order))
    before = F.coalesce(before, F.array_repeat(F.lit(0).cast("long"), seats))
    # mostly the hour before takes the same however it begins; only where it doesn't, hours further back matter
    settled = F.size(F.array_distinct(F.filter("before", F.isnotnull))) == 1
    hours = hours.withColumn("before", before).withColumn("run", F.count_if(settled).over(in_order))
    run = Window.partitionBy(*ROUTE, "run").orderBy("hour")
    hours = hours.withColumn("so_far", F.collect_list("before").over(run))
    # a run begins settled, so any way that is possible leads to the right one
    way = F.aggregate("so_far", F.lit(0).cast("long"), lambda taken, before: F.get(before, taken.cast("int")))
    chosen = hours.select("hour", F.get("ways", way.cast("int")).alias("w"))
    day = F.date_from_unix_date(F.floor(F.col("hour") * SPAN / 86_400).cast("int"))
    micros = (F.sum("w.saved") * MICROS_PER_UNIT).cast("decimal(38,0)")
    return (chosen.where("w.rides > 0").groupBy(day.alias("pickup_date"))
            .agg(F.sum("w.trips").alias("trips"), F.sum("w.rides").alias("rides"),
                 exact_ratio(micros, F.lit(MICROS_PER_UNIT)).alias("saved_miles")))
