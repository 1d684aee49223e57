"""Shared rides against a walk through the trips one by one, on made-up trips."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farebox.operators.pooling import pooled_rides

COLUMNS = ("pickup_location_id int, dropoff_location_id int, tpep_pickup_datetime timestamp_ntz, passenger_count bigint, "
           "trip_distance double")


def walked(trips, seats, wait):
    days, rides = defaultdict(lambda: [0, 0, Decimal(0)]), {}
    for a, b, at, people, miles in sorted(trips, key=lambda t: (t[:2], t[2].replace(microsecond=0), t[3:])):
        at, ride = at.replace(microsecond=0), rides.get((a, b))
        if ride and (at - ride["at"]).total_seconds() <= wait and ride["people"] + people <= seats:
            ride["people"] += people
            ride["miles"].append(Decimal(str(miles)))
        else:
            if ride:
                close(ride, days)
            rides[a, b] = {"at": at, "people": people, "miles": [Decimal(str(miles))]}
    for ride in rides.values():
        close(ride, days)
    return {day: (n, r, float(saved.quantize(Decimal("0.01"), ROUND_HALF_UP))) for day, (n, r, saved) in days.items()}


def close(ride, days):
    day = days[ride["at"].date()]
    day[0] += len(ride["miles"])
    day[1] += 1
    day[2] += sum(ride["miles"]) - max(ride["miles"])


def made_trips(kind):
    rng, start = random.Random(11), dt.datetime(2025, 7, 1, 21, 30)
    if kind == "regular":  # one passenger every 100 seconds: how an hour begins depends on all hours before
        return [(1, 2, start + dt.timedelta(seconds=100 * i), 1, 1 + i % 7 / 8) for i in range(400)]
    gap = {"busy": 40, "quiet": 900}[kind]
    trips = [(rng.choice((1, 1, 1, 3)), 2, start + dt.timedelta(seconds=rng.randrange(300 * gap), microseconds=rng.randrange(10**6)),
              rng.choice((1, 1, 1, 1, 2, 3, 6)), rng.randrange(1, 4000) / 1000) for _ in range(300)]
    return trips + trips[:20]


@pytest.mark.parametrize("seats,wait", [(4, 300), (1, 300), (3, 3600)])
@pytest.mark.parametrize("kind", ["regular", "busy", "quiet"])
def test_rides_match_a_walk_through_the_trips(spark, kind, seats, wait):
    trips = made_trips(kind)
    found = pooled_rides(spark.createDataFrame(trips, COLUMNS), seats, wait).collect()
    assert {r.pickup_date: (r.trips, r.rides, r.saved_miles) for r in found} == walked(trips, seats, wait)


def test_no_trips_give_no_rides(spark):
    assert pooled_rides(spark.createDataFrame([], COLUMNS)).count() == 0
    with pytest.raises(ValueError):
        pooled_rides(spark.createDataFrame([], COLUMNS), wait=0)
