"""Queries on demand by borough, hour and zone, with the SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import demand, pooling
from farebox.operators.weather import home_weather_by_date
from farebox.plans import tables as t
from farebox.plans.oracle_sql import CLEAN_ARCHIVE_CTE, CLEAN_OPS_CTE


def borough_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return demand.borough_daily_rollup(t.clean_archive(spark, root), t.taxi_zones(spark, root))


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return demand.tip_rate_by_hour(t.clean_ops(spark, root))


def weather_lagged_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.weather_lagged_demand(t.ops_daily(spark, root), home_weather_by_date(t.weather_records(spark, root)))


def peak_active_trips(spark: SparkSession, root: str) -> DataFrame:
    return demand.peak_active_trips(t.clean_archive(spark, root))


def zone_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    return demand.zone_hourly_balance(t.clean_archive(spark, root))


def zone_taxi_stock(spark: SparkSession, root: str) -> DataFrame:
    return demand.zone_taxi_stock(t.clean_archive(spark, root))


def pooled_rides(spark: SparkSession, root: str) -> DataFrame:
    return pooling.pooled_rides(t.clean_archive(spark, root))


BOROUGH_DAILY_SQL = f"""
WITH {CLEAN_ARCHIVE_CTE}, z AS (SELECT location_id, min(borough) AS borough FROM taxi_zones GROUP BY 1)
SELECT pickup_date, borough, count(*) AS total_trips,
       CAST(round(sum(CAST(total_amount AS DECIMAL(18, 6))), 2) AS DOUBLE) AS total_revenue
FROM clean LEFT JOIN z ON location_id = pickup_location_id GROUP BY 1, 2"""

TIP_RATE_BY_HOUR_SQL = f"""
WITH {CLEAN_OPS_CTE}, a AS (
  SELECT pickup_hour, count(*) AS n, count(*) FILTER (WHERE tip_amount > 0 AND NOT isnan(tip_amount)) AS tipped,
         sum(CAST(tip_amount AS DECIMAL(18, 6))) FILTER (WHERE NOT isnan(tip_amount) AND NOT isnan(fare_amount)) AS tip,
         sum(CAST(fare_amount AS DECIMAL(18, 6))) FILTER (WHERE NOT isnan(tip_amount) AND NOT isnan(fare_amount)) AS fare
  FROM clean_ops GROUP BY 1)
SELECT pickup_hour, n AS total_trips, tipped AS tipped_trips, round(100.0 * tipped / n, 2) AS tipped_share_pct,
       round(CAST(100 * tip AS DOUBLE) / nullif(CAST(fare AS DOUBLE), 0), 2) AS tip_pct FROM a"""

ZONE_HOURLY_BALANCE_SQL = f"""
WITH {CLEAN_ARCHIVE_CTE}, e AS (
  SELECT pickup_location_id AS location_id, tpep_pickup_datetime AS moment, 1 AS leaves FROM clean
  UNION ALL SELECT dropoff_location_id, tpep_dropoff_datetime, 0 FROM clean)
SELECT location_id, CAST(moment AS DATE) AS event_date, CAST(hour(moment) AS INTEGER) AS event_hour,
       CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals,
       CAST(sum(1 - 2 * leaves) AS BIGINT) AS net_arrivals
FROM e GROUP BY 1, 2, 3"""


ZONE_TAXI_STOCK_SQL = f"""
WITH {CLEAN_ARCHIVE_CTE}, e AS (
  SELECT pickup_location_id AS location_id, date_trunc('second', tpep_pickup_datetime) AS moment, 1 AS taken FROM clean
  UNION ALL SELECT dropoff_location_id, date_trunc('second', tpep_dropoff_datetime), -1 FROM clean),
s AS (SELECT location_id, CAST(moment AS DATE) AS event_date, moment,
             sum(taken) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment) AS short FROM e),
m AS (SELECT location_id, event_date, max(short) AS most FROM s GROUP BY 1, 2)
SELECT location_id, event_date, CAST(greatest(most, 0) AS BIGINT) AS taxis_needed,
       min(moment) FILTER (WHERE most > 0 AND short = most) AS needed_at
FROM s JOIN m USING (location_id, event_date) GROUP BY 1, 2, most"""
