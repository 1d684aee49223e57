"""Queries over the operational trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import quality, reports
from farebox.operators.cleaning import reject_counts
from farebox.operators.rollups import ops_hourly_rollup as _ops_hourly
from farebox.plans import tables as t
from farebox.sources.jdbc import append_trips


def clean_ops_trips(spark: SparkSession, root: str) -> DataFrame:
    return t.clean_ops(spark, root)


def ops_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return t.ops_daily(spark, root)


def ops_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _ops_hourly(t.clean_ops(spark, root))


def tip_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.tip_rate_by_payment(t.clean_ops(spark, root))


def payment_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_daily(t.clean_ops(spark, root))


def ops_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.ops_zone_flows(t.clean_ops(spark, root))


def late_ops_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_ops_trips(t.ops(spark, root))


def ops_reinserted_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.ops_reinserted_duplicates(t.ops(spark, root))


def cleaning_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return reject_counts(t.archive(spark, root), t.ops(spark, root))


def append_ops_trips(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Append the trips to the operational database at ``url``; without one, only return what would be appended."""
    return append_trips(t.ops(spark, root), url)
