"""Column functions on hand-picked values, including awkward ones."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from farebox.functions.columns import (
    business_date, decimal_parts, duration_seconds, exact_mean, exact_ratio, exact_sum, json_field,
    json_field_or, parse_date, to_micros, units_of,
)

AWKWARD = [10.07, 10.08, -3.455, 0.1 + 0.2, 2.0000005, 1e-7, 5e-9, 123456.789012345, -0.0, 9999999.99,
           12345678.125, 0.005, -0.005, 2.675]


def _decimal_units(x: float) -> int:
    return int((Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) * 10 ** 6))


def test_decimal_parts_are_exact(spark):
    df = spark.createDataFrame([(x,) for x in AWKWARD] + [(float("nan"),), (None,)], "x double")
    c, r = decimal_parts("x")
    got = df.select("x", units_of(c, r).alias("u")).collect()
    for row in got:
        if row.x is None or row.x != row.x:
            assert row.u is None
        else:
            assert int(row.u) == _decimal_units(row.x), row.x


def test_exact_sum_and_mean_round_half_up(spark):
    df = spark.createDataFrame([("a", 10.07), ("a", 10.08), ("b", -0.005), ("b", -0.005), ("c", None)],
                               "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("x").alias("s"),
                                                         exact_mean("x").alias("m")).collect()}
    assert got == {"a": (20.15, 10.08), "b": (-0.01, -0.01), "c": (None, None)}


def test_exact_ratio_signs_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, -8), (5, 0), (2, 3)], "n long, d long")
    got = [r.v for r in df.select(exact_ratio("n", "d").alias("v")).collect()]
    assert got == [0.13, -0.13, -0.13, None, 0.67]


def test_whole_second_durations(spark):
    df = spark.createDataFrame([("2025-07-04 17:00:00.9", "2025-07-04 17:00:01.1"),
                                ("2025-07-04 17:00:00.1", "2025-07-04 17:00:00.9"), (None, "2025-07-04 17:00:00")],
                               "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r.s for r in df.select(duration_seconds("a", "b").alias("s")).collect()] == [1, 0, None]


def test_business_date_switches_at_1830_utc(spark):
    df = spark.createDataFrame([("2025-07-02 18:29:59",), ("2025-07-02 18:30:00",)], "t string")
    got = [r.d for r in df.select(business_date(F.col("t").cast("timestamp_ntz")).alias("d")).collect()]
    assert got == [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]


def test_parse_date_accepts_only_the_plain_form(spark):
    texts = ["2025-07-04", "2025-7-4", " 2025-07-04", "2025-07-04x", "2025-02-30", "20250704", "02025-07-04", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert got == [dt.date(2025, 7, 4), dt.date(2025, 7, 4), None, None, None, None, None, None]


def test_json_fields_tell_absent_from_null_and_check_types(spark):
    # Made-up payloads for the test.
    docs = ['{"a": 5, "b": "x", "c": 65.5, "d": null, "o": {"k": null}}', '{"a": "5", "o": null}', "[1]"]
    df = spark.createDataFrame([(d,) for d in docs], "p string").select(F.try_parse_json("p").alias("v"))
    v = F.col("v")
    got = df.select(json_field(v, "a", "number").alias("n"), json_field(v, "b", "text").alias("t"),
                    json_field(v, "c", "integer").alias("i"), json_field(v, "a", "integer").alias("ai"),
                    json_field_or(v, "d", "number", None, 0).alias("d"),
                    json_field_or(v, "o.k", "number", "o", 0).alias("ok"),
                    json_field_or(v, "o.z", "number", "o", 0).alias("oz")).collect()
    assert tuple(got[0]) == (5.0, "x", None, 5, None, None, 0)
    assert tuple(got[1]) == (None, None, None, None, 0, 0, 0)


def test_nanoseconds_to_microsecond_timestamps(spark):
    df = spark.createDataFrame([(1751648400900001000,), (None,)], "n long")
    got = [r.t for r in df.select(to_micros("n").alias("t")).collect()]
    assert got == [dt.datetime(2025, 7, 4, 17, 0, 0, 900001), None]
