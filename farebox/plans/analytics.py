"""Estimates, network ranking, as-of enrichment and models over the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import estimates, graph, models
from farebox.operators.asof import asof_join
from farebox.operators.weather import HOME_CITY, city_key, flatten_weather, home_weather_by_date
from farebox.plans import tables as t


def fare_percentiles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return estimates.exact_quantiles(t.clean_archive(spark, root), ["pickup_hour"], "total_amount")


def approx_fare_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_quantiles(t.clean_archive(spark, root), ["pickup_date"], "total_amount")


def approx_distinct_routes_daily(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_routes(t.clean_archive(spark, root))


def approx_top_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    return estimates.heavy_pickup_zones(t.clean_archive(spark, root))


def sampled_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return estimates.sampled_daily_revenue(t.clean_archive(spark, root))


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    return graph.zone_flow_rank(graph.zone_edges(t.clean_archive(spark, root)))


def zone_demand_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.zone_demand_clusters(t.clean_archive(spark, root))


def fare_tariff_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_tariff_fit(t.clean_ops(spark, root))


def tip_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.tip_classifier(t.clean_ops(spark, root))


def trip_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return models.trip_duration_model(t.clean_archive(spark, root))


def hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.hourly_demand_forecast(t.clean_ops(spark, root),
                                         home_weather_by_date(t.weather_records(spark, root)))


def fare_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_anomaly_flags(t.clean_archive(spark, root))


def home_observations(payloads: DataFrame, city: str = HOME_CITY) -> DataFrame:
    """Accepted observations of one city, with their fetch instant and payload."""
    flat = flatten_weather(payloads, keep=["fetched_at", "payload"])
    return flat.where(city_key("city") == F.lit(city))


def trips_asof_weather(spark: SparkSession, root: str) -> DataFrame:
    trips = t.clean_ops(spark, root).select("trip_id", "pickup_datetime")
    obs = home_observations(t.weather_payloads(spark, root))
    joined = asof_join(trips, obs, "trip_id", "pickup_datetime", "_fetched_at", "_payload",
                       ["temperature_f", "weather_condition"])
    return joined.select("trip_id", F.col("_rt").alias("obs_fetched_at"), "temperature_f", "weather_condition")
