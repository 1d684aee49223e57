"""Physical plan checks: filters reach the scan, columns are pruned, top-k
is a bounded sort, and no Python runs in the query plans."""

import contextlib
import datetime as dt
import io

from farebox.plans import analytics, archive, landing, ops, weather
from farebox.plans import tables as t
from tests.conftest import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_day_slice_is_pushed_to_the_scan(spark):
    p = plan(landing.slice_day(t.ops(spark, data_root("sf0.01")), dt.date(2025, 8, 15)))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in p


def test_cleaning_filters_reach_the_archive_scan(spark):
    p = plan(t.daily(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in p


def test_ops_rollup_reads_only_needed_columns(spark):
    p = plan(ops.ops_daily_rollup(spark, data_root("sf0.01")))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "created_at" not in schema and "trip_id" not in schema and "payment_type" not in schema


def test_top_k_reports_use_a_bounded_sort(spark):
    for df in (archive.busiest_days(spark, data_root("sf0.01")), archive.top_routes(spark, data_root("sf0.01"))):
        assert "TakeOrderedAndProject" in plan(df)


def test_no_python_evaluation_in_query_plans(spark):
    root = data_root("sf0.01")
    for df in (archive.busiest_hours(spark, root), t.joined(spark, root),
               weather.flatten_weather(spark, root), analytics.trips_asof_weather(spark, root),
               analytics.fare_percentiles_by_hour(spark, root)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_aggregations_combine_map_side(spark):
    p = plan(archive.zone_daily_rollup(spark, data_root("sf0.01")))
    assert "partial_count" in p and "partial_sum" in p
