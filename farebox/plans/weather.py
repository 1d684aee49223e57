"""Queries over weather payloads, landed weather files and the joined mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import reports
from farebox.operators import weather as w
from farebox.plans import tables as t
from farebox.sources.files import published


def flatten_weather(spark: SparkSession, root: str) -> DataFrame:
    return w.flatten_weather(t.weather_payloads(spark, root))


def weather_rejects(spark: SparkSession, root: str) -> DataFrame:
    return w.weather_rejects(t.weather_payloads(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return w.city_name_variants(t.weather_payloads(spark, root))


def weather_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    return w.weather_daily_stats(t.weather_payloads(spark, root))


def read_weather_files(spark: SparkSession, root: str) -> DataFrame:
    return t.weather_records(spark, root)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    return w.clean_weather(t.weather_records(spark, root))


def ops_weather_mart(spark: SparkSession, root: str) -> DataFrame:
    """The written mart of daily trips with weather, partitioned by date."""
    return published(t.joined(spark, root), "trips_with_weather", "pickup_date")


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_coverage_gaps(t.ops_daily(spark, root),
                                         w.home_weather_by_date(t.weather_records(spark, root)))


def weather_condition_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_condition_demand(t.joined(spark, root))


def rain_vs_dry_days(spark: SparkSession, root: str) -> DataFrame:
    return reports.rain_vs_dry_days(t.joined(spark, root))


def temperature_band_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.temperature_band_demand(t.joined(spark, root))
