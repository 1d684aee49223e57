"""Demand reports and models on small made-up trips."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from farebox.operators import demand, models
from farebox.plans import refresh
from farebox.plans.landing import nightly_refresh
from farebox.schemas import OPS_NAMES, OPS_SCHEMA


def test_peak_matches_a_count_of_every_second(spark):
    rng, start = random.Random(3), dt.datetime(2025, 7, 1, 23, 59, 0)
    trips = [(start + dt.timedelta(seconds=a), start + dt.timedelta(seconds=a + rng.randrange(1, 90)))
             for a in (rng.randrange(120) for _ in range(60))]
    trips += [(dt.datetime(2025, 7, 4, 5), dt.datetime(2025, 7, 7)), (dt.datetime(2025, 7, 9, 1), dt.datetime(2025, 7, 9, 2))]
    active = Counter()
    for a, b in trips:
        for s in range(int((b - a).total_seconds())):
            active[a + dt.timedelta(seconds=s)] += 1
    want = {}
    for second in sorted(active):
        if active[second] > want.get(second.date(), (0,))[0]:
            want[second.date()] = (active[second], second)
    df = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert {r.active_date: (r.peak_trips, r.peak_at) for r in demand.peak_active_trips(df).collect()} == want
    assert demand.peak_active_trips(df.limit(0)).count() == 0


def test_weather_of_the_day_before(spark):
    days = [dt.date(2025, 7, d) for d in (1, 2, 4)]
    daily = spark.createDataFrame([(d, 5, 1.5) for d in days], "pickup_date date, total_trips bigint, total_revenue double")
    weather = spark.createDataFrame([(days[0], 70.0, "Rain", None), (days[1], 80.0, "Clear", 0.0)],
                                    "pickup_date date, temperature_f double, weather_condition string, rain_1h_mm double")
    found = {r.pickup_date: tuple(r)[3:] for r in demand.weather_lagged_demand(daily, weather).collect()}
    assert found == {days[0]: (None,) * 3, days[1]: (70.0, "Rain", None), days[2]: (None,) * 3}


def ops(spark, rows):
    made = [{"passenger_count": 1, "trip_distance": 2.0, "fare_amount": 9.0, "tip_amount": 1.0, "total_amount": 10.0,
             "dropoff_datetime": r["pickup_datetime"] + dt.timedelta(minutes=5), "trip_id": i,
             "created_at": r["pickup_datetime"] + dt.timedelta(hours=1)} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(m.get(n) for n in OPS_NAMES) for m in made], OPS_SCHEMA)


def test_nights_go_on_where_they_stopped(spark, tmp_path, monkeypatch):
    # the second night's second trip arrives too late for its extract
    at = [dt.datetime(2025, 7, 1, 9), dt.datetime(2025, 7, 2, 9), dt.datetime(2025, 7, 2, 10), dt.datetime(2025, 7, 4, 9)]
    trips = ops(spark, [{"pickup_datetime": t} for t in at[:2]]
                + [{"pickup_datetime": at[2], "created_at": dt.datetime(2025, 7, 3)}, {"pickup_datetime": at[3]}])
    files = spark.createDataFrame([("a", '{"date":"2025-07-02","city":"New York","temperature_f":70.5}')],
                                  "file_path string, body string")
    roots = [str(tmp_path / n) for n in ("landing", "state", "marts")]

    def run():
        return {(str(r.pickup_date), r.total_trips, r.temperature_f)
                for r in nightly_refresh(spark, trips, files, *roots).collect()}

    from farebox.plans import landing
    land, nights = landing.land_parquet_days, []

    def stops(rows, root, day):
        nights.append(root)
        if len(nights) == 4:
            raise RuntimeError("stopped")
        land(rows, root, day)

    monkeypatch.setattr(landing, "land_parquet_days", stops)
    try:
        run()
    except RuntimeError:
        pass
    assert spark.read.parquet(roots[2] + "/trips_with_weather").count() == 2
    monkeypatch.setattr(landing, "land_parquet_days", land)
    want = {("2025-07-01", 1, None), ("2025-07-02", 1, 70.5), ("2025-07-04", 1, None)}
    assert run() == want and run() == want


def test_forecast_covers_every_hour_and_follows_the_pattern(spark):
    rng, rows = random.Random(5), []
    for day in range(21):
        for hour in range(6, 20):  # more trips later in the day, some noise, none at night
            rows += [{"pickup_datetime": dt.datetime(2025, 7, 1, hour) + dt.timedelta(days=day)}
                     ] * (3 * hour + rng.randrange(-5, 6))
    clean = ops(spark, rows).withColumns({"pickup_date": F.to_date("pickup_datetime"), "pickup_hour": F.hour("pickup_datetime")})
    weather = spark.createDataFrame([(dt.date(2025, 7, 3), 80.0, 0.0)], "pickup_date date, temperature_f double, rain_1h_mm double")
    found = models.hourly_demand_forecast(clean, weather).collect()
    counts = Counter(r["pickup_datetime"] for r in rows)
    last = [r for r in found if r.pickup_date == dt.date(2025, 7, 21)]
    assert len(last) == 24 and len(found) == 48
    pattern = {hour: 3 * hour if 6 <= hour < 20 else 0 for hour in range(24)}
    week_ago = [abs(counts[dt.datetime(2025, 7, 14, h)] - pattern[h]) for h in pattern]
    assert sum(abs(r.predicted_trips - pattern[r.pickup_hour]) for r in last) < sum(week_ago)


def test_clusters_tell_two_shapes_apart(spark):
    rows = [(z, 8 if z < 5 else 20) for z in range(10) for _ in range(300)] + [(z, z % 24) for z in range(20, 40)]
    found = models.zone_demand_clusters(spark.createDataFrame(rows, "pickup_location_id int, pickup_hour int"), k=2).collect()
    cluster = {r.pickup_location_id: r.cluster for r in found}
    assert len({cluster[z] for z in range(5)}) == len({cluster[z] for z in range(5, 10)}) == 1 and cluster[0] != cluster[9]


def test_marts_are_registered_in_a_new_database(spark, tmp_path):
    name = f"marts_{tmp_path.name.replace('-', '_')}"
    assert refresh.register_marts(spark, str(tmp_path), name).count() == 0
    assert spark.catalog.databaseExists(name)
