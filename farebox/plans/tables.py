"""Readers of the raw tables under a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.rollups import daily_rollup, hourly_rollup, ops_daily_rollup
from farebox.operators.weather import home_weather_by_date, join_weather, read_weather_bodies
from farebox.sources.files import scan_archive, scan_parquet


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def archive(spark: SparkSession, root: str) -> DataFrame:
    return scan_archive(spark, table_path(root, "archive_trips"))


def ops(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "ops_trips"))


def weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "weather_payloads"))


def weather_files(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "weather_files"))


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "taxi_zones"))


def weather_records(spark: SparkSession, root: str) -> DataFrame:
    return read_weather_bodies(weather_files(spark, root))


def clean_archive(spark: SparkSession, root: str) -> DataFrame:
    return clean_archive_trips(archive(spark, root))


def clean_ops(spark: SparkSession, root: str) -> DataFrame:
    return clean_ops_trips(ops(spark, root))


def daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_rollup(clean_archive(spark, root))


def hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly_rollup(clean_archive(spark, root))


def ops_daily(spark: SparkSession, root: str) -> DataFrame:
    return ops_daily_rollup(clean_ops(spark, root))


def joined(spark: SparkSession, root: str) -> DataFrame:
    return join_weather(ops_daily(spark, root), home_weather_by_date(weather_records(spark, root)))
