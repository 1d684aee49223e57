"""Each query against its DuckDB statement over the same raw tables."""

import pytest

from farebox.plans import analytics, archive, demand, landing, ops, refresh, unified, weather
from farebox.plans import oracle_sql as q
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root

CASES = [
    ("dedupe_archive_trips", archive.dedupe_archive_trips, q.DEDUPE_ARCHIVE_SQL, None, False),
    ("clean_archive_trips", archive.clean_archive_trips, q.CLEAN_ARCHIVE_SQL, None, False),
    ("daily_mart", archive.daily_mart, q.DAILY_MART_SQL, None, False),
    ("hourly_mart", archive.hourly_mart, q.HOURLY_MART_SQL, None, False),
    ("busiest_days", archive.busiest_days, q.BUSIEST_DAYS_SQL, None, True),
    ("month_comparison", archive.month_comparison, q.MONTH_COMPARISON_SQL, None, True),
    ("busiest_hours", archive.busiest_hours, q.BUSIEST_HOURS_SQL, None, True),
    ("hour_of_day_profile", archive.hour_of_day_profile, q.HOUR_OF_DAY_SQL, None, False),
    ("year_month_totals", archive.year_month_totals, q.YEAR_MONTH_TOTALS_SQL, None, False),
    ("vendor_month_summary", archive.vendor_month_summary, q.VENDOR_MONTH_SQL, None, False),
    ("top_pickup_zones", archive.top_pickup_zones, q.TOP_PICKUP_ZONES_SQL, None, True),
    ("top_routes", archive.top_routes, q.TOP_ROUTES_SQL, None, True),
    ("zone_daily_rollup", archive.zone_daily_rollup, q.ZONE_DAILY_SQL, None, False),
    ("weekday_hour_profile", archive.weekday_hour_profile, q.WEEKDAY_HOUR_SQL, None, False),
    ("out_of_period_trips", archive.out_of_period_trips, q.OUT_OF_PERIOD_SQL, None, False),
    ("cross_midnight_trips", archive.cross_midnight_trips, q.CROSS_MIDNIGHT_SQL, None, False),
    ("speed_outliers", archive.speed_outliers, q.SPEED_OUTLIERS_SQL, 9, False),
    ("distance_band_summary", archive.distance_band_summary, q.DISTANCE_BAND_SQL, None, False),
    ("daily_moving_average", archive.daily_moving_average, q.DAILY_MOVING_AVG_SQL, None, False),
    ("top_days_per_month", archive.top_days_per_month, q.TOP_DAYS_PER_MONTH_SQL, None, False),
    ("daily_change", archive.daily_change, q.DAILY_CHANGE_SQL, None, True),
    ("cumulative_month_revenue", archive.cumulative_month_revenue, q.CUMULATIVE_MONTH_SQL, None, False),
    ("hour_share_of_day", archive.hour_share_of_day, q.HOUR_SHARE_SQL, None, False),
    ("busiest_hour_per_day", archive.busiest_hour_per_day, q.BUSIEST_HOUR_PER_DAY_SQL, None, False),
    ("daily_hourly_reconcile", archive.daily_hourly_reconcile, q.RECONCILE_SQL, None, False),
    ("archive_duplicate_summary", archive.archive_duplicate_summary, q.ARCHIVE_DUPLICATES_SQL, None, False),
    ("clean_ops_trips", ops.clean_ops_trips, q.CLEAN_OPS_SQL, None, False),
    ("ops_daily_rollup", ops.ops_daily_rollup, q.OPS_DAILY_SQL, None, False),
    ("ops_hourly_rollup", ops.ops_hourly_rollup, q.OPS_HOURLY_SQL, None, False),
    ("ops_zone_flows", ops.ops_zone_flows, q.OPS_ZONE_FLOWS_SQL, None, False),
    ("payment_mix_daily", ops.payment_mix_daily, q.PAYMENT_MIX_SQL, None, False),
    ("tip_rate_by_payment", ops.tip_rate_by_payment, q.TIP_RATE_SQL, None, False),
    ("late_ops_trips", ops.late_ops_trips, q.LATE_OPS_SQL, None, False),
    ("ops_reinserted_duplicates", ops.ops_reinserted_duplicates, q.OPS_REINSERTED_SQL, None, False),
    ("quarantine_archive_trips", archive.quarantine, q.QUARANTINE_SQL, None, False),
    ("archive_payment_mix", archive.archive_payment_mix, q.ARCHIVE_PAYMENT_MIX_SQL, None, False),
    ("cbd_congestion_daily", archive.cbd_congestion_daily, q.CBD_CONGESTION_SQL, None, False),
    ("airport_trips_daily", archive.airport_trips_daily, q.AIRPORT_TRIPS_SQL, None, False),
    ("cleaning_reject_counts", ops.cleaning_reject_counts, q.REJECT_COUNTS_SQL, None, False),
    ("fare_percentiles_by_hour", analytics.fare_percentiles_by_hour, q.FARE_PERCENTILES_SQL, 9, False),
    ("fare_tariff_fit", analytics.fare_tariff_fit, q.FARE_TARIFF_SQL, 9, False),
    ("trips_asof_weather", analytics.trips_asof_weather, q.ASOF_WEATHER_SQL, None, False),
    ("borough_daily_rollup", demand.borough_daily_rollup, demand.BOROUGH_DAILY_SQL, None, False),
    ("tip_rate_by_hour", demand.tip_rate_by_hour, demand.TIP_RATE_BY_HOUR_SQL, None, False),
    ("zone_hourly_balance", demand.zone_hourly_balance, demand.ZONE_HOURLY_BALANCE_SQL, None, False),
    ("zone_taxi_stock", demand.zone_taxi_stock, demand.ZONE_TAXI_STOCK_SQL, None, False),
    ("archive_column_profile", archive.archive_column_profile, q.ARCHIVE_COLUMN_PROFILE_SQL, None, False),
    ("unified_trips", unified.unified_trips, q.UNIFIED_TRIPS_SQL, None, False),
    ("flatten_weather", weather.flatten_weather, q.FLATTEN_WEATHER_SQL, None, False),
    ("weather_rejects", weather.weather_rejects, q.WEATHER_REJECTS_SQL, None, False),
    ("city_name_variants", weather.city_name_variants, q.CITY_VARIANTS_SQL, None, False),
    ("weather_daily_stats", weather.weather_daily_stats, q.WEATHER_DAILY_STATS_SQL, None, False),
    ("read_weather_files", weather.read_weather_files, q.READ_WEATHER_FILES_SQL, None, False),
    ("clean_weather", weather.clean_weather, q.CLEAN_WEATHER_SQL, None, False),
    ("ops_weather_mart", weather.ops_weather_mart, q.OPS_WEATHER_MART_SQL, None, False),
    ("weather_coverage_gaps", weather.weather_coverage_gaps, q.COVERAGE_GAPS_SQL, None, False),
    ("weather_condition_demand", weather.weather_condition_demand, q.WEATHER_CONDITION_DEMAND_SQL, None, False),
    ("rain_vs_dry_days", weather.rain_vs_dry_days, q.RAIN_VS_DRY_SQL, None, False),
    ("temperature_band_demand", weather.temperature_band_demand, q.TEMPERATURE_BAND_SQL, None, False),
    ("ingest_weather", landing.ingest_weather_query, q.INGEST_WEATHER_SQL, None, False),
    ("nightly_refresh", landing.nightly_refresh_query, q.NIGHTLY_REFRESH_SQL, None, False),
    ("refresh_marts", refresh.refresh_marts_query, q.REFRESH_STAGES_SQL, None, False),
    ("register_marts", refresh.register_marts_query, q.REGISTERED_PARTITIONS_SQL, None, False),
    ("scan_archive_trips", archive.scan_archive_trips, q.SCAN_ARCHIVE_SQL, None, False),
    ("land_ops_day", landing.land_ops_day_query, q.LAND_DAY_SQL, None, False),
    ("backfill_ops_days", landing.backfill_ops_days_query, q.BACKFILL_SQL, None, False),
    ("read_landed_ops", landing.read_landed_ops_query, q.READ_LANDED_SQL, None, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,places,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf, name, fn, sql, places, ordered):
    root = data_root(sf) if sf != "odd" else data_root("odd")
    got = rows_of_spark(fn(spark, root), places)
    want = rows_of_duck(duck(root), sql, places)
    assert_same_rows(got, want, ordered=ordered)
