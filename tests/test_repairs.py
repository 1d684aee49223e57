"""Records that must not be lost, and text that must not pass for a record."""

import datetime as dt
import json

from pyspark.sql import functions as F

from farebox.functions.columns import exact_sum, whole_json
from farebox.operators.weather import read_weather_bodies, read_weather_folder
from farebox.plans.landing import upsert_landed_ops
from farebox.schemas import OPS_SCHEMA
from farebox.sources.files import land_parquet_days, scan_day_partitions


def test_only_one_complete_json_value_is_accepted(spark):
    # made-up bodies, some of them damaged on purpose
    texts = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} xyz': False, '{"a":1}{"a":2}': False, '{"a":1': False,
             "": False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", whole_json("t").isNotNull().alias("ok")).collect()} == texts


def test_text_in_a_number_field_is_null(spark):
    df = spark.createDataFrame([('{"date":"2025-07-01","temperature_f":"NaN"}',)], "body string")
    (row,) = read_weather_bodies(df).collect()
    assert row.date == "2025-07-01" and row.temperature_f is None


def test_weather_folder_gives_every_record(spark, tmp_path):
    records = [{"date": f"2025-07-0{i}", "city": "New York", "temperature_f": 70.5} for i in range(1, 6)]
    (tmp_path / "indented.json").write_text(json.dumps(records[0], indent=2))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records[1:])) + "\n")
    found = read_weather_folder(spark, str(tmp_path)).collect()
    assert sorted(r.date for r in found) == [r["date"] for r in records]


def test_large_amounts_stay_in_the_sum(spark):
    df = spark.createDataFrame([(2e12,), (0.25,), (-3.5e15,)], "x double")
    assert df.agg(exact_sum("x")).first()[0] == 2e12 + 0.25 - 3.5e15


def test_upsert_moves_a_trip_to_another_day(spark, tmp_path):
    root = str(tmp_path / "landing")

    def trips(rows):
        names = [f.name for f in OPS_SCHEMA.fields]
        made = [{"trip_id": i, "pickup_datetime": dt.datetime(2025, 7, d, 9)} for i, d in rows]
        return spark.createDataFrame([tuple(m.get(n) for n in names) for m in made], OPS_SCHEMA)

    land_parquet_days(trips([(1, 1), (2, 1), (3, 2)]).withColumn("_day", F.to_date("pickup_datetime")), root, "_day")
    for added in (1, 0):
        report = upsert_landed_ops(spark, trips([(1, 3), (3, 3), (4, 3)]), root).collect()
        assert sum(r.merged_rows for r in report) == added
        landed = {(r.trip_id, r.day) for r in scan_day_partitions(spark, root).collect()}
        assert landed == {(2, 1), (1, 3), (3, 3), (4, 3)}


def test_large_tips_and_fees_stay_in_their_sums(spark):
    from farebox.operators import reports
    day = dt.date(2025, 7, 1)
    trips = spark.createDataFrame([(1, 2e12, 4e12, 2e12, day), (1, 1.0, 1.0, 0.5, day), (2, float("nan"), 5.0, 0.0, day)],
                                  "payment_type bigint, tip_amount double, fare_amount double, cbd_congestion_fee double, pickup_date date")
    found = {r.payment_type: r for r in reports.tip_rate_by_payment(trips).collect()}
    assert (found[1].tip_pct, found[1].tipped_trips, found[2].tipped_trips) == (50.0, 2, 0)
    assert reports.cbd_congestion_daily(trips).first().fee_revenue == 2000000000000.5


def test_values_side_by_side_are_not_one_json_value(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '{"a":1},"b":2', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1', "", None]
    found = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string").orderBy("i")
    assert [r[0] for r in found.select(whole_json("x").isNotNull()).collect()] == [True, True] + [False] * 7
