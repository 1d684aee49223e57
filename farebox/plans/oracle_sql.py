"""Reference SQL, in DuckDB's dialect, for the queries whose results SQL can
state.  Tests run each statement over the raw tables (registered as views
under their names) and compare it with the Spark query.

Sums and means are exact on DECIMAL(18,6) values and rounded half up, with
integer arithmetic for the divisions, as the Spark code does.
"""

from __future__ import annotations

from farebox.schemas import ARCHIVE_COLUMNS


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,6))"


def d_sum(x: str) -> str:
    """Exact decimal sum rounded half up to cents, as a double."""
    return f"CAST(round(sum({_dec(x)}), 2) AS DOUBLE)"


def d_ratio(num: str, den: str) -> str:
    """num / den for integers, rounded half up (away from zero) to 2 places."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"sign(CAST({num} AS HUGEINT)) * sign(CAST({den} AS HUGEINT)) * "
            f"CAST((200 * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / 100.0 END)")


def d_mean(x: str) -> str:
    """Exact mean of the non-null decimal values, rounded half up."""
    units = f"sum(CAST({_dec(x)} * 1000000 AS HUGEINT))"
    return d_ratio(units, f"count({x}) * 1000000")


def d_secs(a: str, b: str) -> str:
    return f"date_diff('second', {a}, {b})"


def _ok(x: str) -> str:
    # NaN is tested through its text: DuckDB's isnan misses some stored NaN bit patterns.
    return f"(coalesce({x} > 0, false) AND lower(CAST({x} AS VARCHAR)) NOT LIKE '%nan%')"


CLEAN_ARCHIVE_CTE = f"""
dedup AS (SELECT DISTINCT * FROM archive_trips),
clean AS (
  SELECT *,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
         {d_secs('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS secs,
         {d_secs('tpep_pickup_datetime', 'tpep_dropoff_datetime')} / 60.0 AS trip_duration_mins
  FROM dedup
  WHERE coalesce(passenger_count > 0, false) AND {_ok('trip_distance')} AND {_ok('total_amount')}
    AND tpep_pickup_datetime IS NOT NULL
    AND coalesce({d_secs('tpep_pickup_datetime', 'tpep_dropoff_datetime')} > 0, false)
)"""

CLEAN_OPS_CTE = f"""
clean_ops AS (
  SELECT *,
         CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         {d_secs('pickup_datetime', 'dropoff_datetime')} AS secs,
         {d_secs('pickup_datetime', 'dropoff_datetime')} / 60.0 AS trip_duration_mins
  FROM ops_trips
  WHERE coalesce(passenger_count > 0, false) AND {_ok('trip_distance')} AND {_ok('total_amount')}
    AND coalesce({d_secs('pickup_datetime', 'dropoff_datetime')} > 0, false)
)"""

DAILY_CTE = f"""
daily AS (
  SELECT pickup_date, pickup_month, CAST(count(*) AS BIGINT) AS total_trips,
         {d_mean('trip_distance')} AS avg_distance_miles,
         {d_mean('total_amount')} AS avg_fare,
         {d_sum('total_amount')} AS total_revenue,
         {d_ratio('sum(secs)', '60 * count(*)')} AS avg_duration_mins
  FROM clean GROUP BY pickup_date, pickup_month
)"""

HOURLY_CTE = f"""
hourly AS (
  SELECT pickup_date, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
         {d_mean('total_amount')} AS avg_fare,
         {d_sum('total_amount')} AS total_revenue
  FROM clean GROUP BY pickup_date, pickup_hour
)"""

OPS_DAILY_CTE = f"""
ops_daily AS (
  SELECT pickup_date, CAST(count(*) AS BIGINT) AS total_trips,
         {d_mean('trip_distance')} AS avg_distance_miles,
         {d_mean('fare_amount')} AS avg_fare,
         {d_mean('tip_amount')} AS avg_tip,
         {d_sum('total_amount')} AS total_revenue,
         {d_ratio('sum(secs)', '60 * count(*)')} AS avg_duration_mins
  FROM clean_ops GROUP BY pickup_date
)"""

ARCHIVE_COLS = ("vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                "ratecode_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, "
                "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                "congestion_surcharge, airport_fee, cbd_congestion_fee")
OPS_COLS = ("trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, "
            "tip_amount, total_amount, payment_type, pickup_location_id, dropoff_location_id, created_at")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DEDUPE_ARCHIVE_SQL = "SELECT DISTINCT * FROM archive_trips"

CLEAN_ARCHIVE_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT {ARCHIVE_COLS}, pickup_date, pickup_hour, pickup_month, trip_duration_mins FROM clean"""

DAILY_MART_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + "SELECT * FROM daily"
HOURLY_MART_SQL = _with(CLEAN_ARCHIVE_CTE, HOURLY_CTE) + "SELECT * FROM hourly"

BUSIEST_DAYS_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + """
SELECT pickup_date, total_trips, total_revenue FROM daily
ORDER BY total_trips DESC, pickup_date LIMIT 5"""

MONTH_COMPARISON_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + f"""
SELECT pickup_month, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       {d_sum('total_revenue')} AS total_revenue, {d_mean('avg_fare')} AS avg_fare
FROM daily GROUP BY pickup_month ORDER BY pickup_month"""

HOUR_OF_DAY_SQL = _with(CLEAN_ARCHIVE_CTE, HOURLY_CTE) + f"""
SELECT pickup_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips, {d_mean('avg_fare')} AS avg_fare
FROM hourly GROUP BY pickup_hour ORDER BY pickup_hour"""

BUSIEST_HOURS_SQL = f"SELECT * FROM ({HOUR_OF_DAY_SQL}) ORDER BY total_trips DESC, pickup_hour LIMIT 5"

YEAR_MONTH_TOTALS_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT CAST(year(pickup_date) AS INTEGER) AS pickup_year, pickup_month,
       CAST(count(*) AS BIGINT) AS total_trips, {d_sum('total_amount')} AS total_revenue,
       {d_mean('total_amount')} AS avg_fare
FROM clean GROUP BY 1, 2"""

VENDOR_MONTH_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT vendor_id, CAST(year(pickup_date) AS INTEGER) AS pickup_year, pickup_month,
       CAST(count(*) AS BIGINT) AS trips, {d_sum('total_amount')} AS total_revenue,
       {d_mean('total_amount')} AS avg_fare
FROM clean GROUP BY 1, 2, 3"""

TOP_PICKUP_ZONES_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
, z AS (SELECT pickup_location_id, CAST(count(*) AS BIGINT) AS total_trips,
              {d_sum('total_amount')} AS total_revenue FROM clean GROUP BY 1)
SELECT pickup_location_id, total_trips, total_revenue,
       {d_ratio('100 * total_trips', '(SELECT count(*) FROM clean)')} AS share_pct
FROM z ORDER BY total_trips DESC, pickup_location_id LIMIT 10"""

TOP_ROUTES_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS total_trips,
       {d_mean('trip_distance')} AS avg_distance_miles, {d_mean('total_amount')} AS avg_fare
FROM clean GROUP BY 1, 2 ORDER BY total_trips DESC, 1, 2 LIMIT 20"""

ZONE_DAILY_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT pickup_location_id, pickup_date, CAST(count(*) AS BIGINT) AS total_trips,
       {d_sum('total_amount')} AS total_revenue, {d_mean('total_amount')} AS avg_fare
FROM clean GROUP BY 1, 2"""

WEEKDAY_HOUR_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
, c AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS day_of_week, pickup_hour,
               CAST(count(*) AS BIGINT) AS total_trips FROM clean GROUP BY 1, 2),
d AS (SELECT CAST(isodow(pickup_date) AS INTEGER) AS day_of_week, count(DISTINCT pickup_date) AS days
      FROM clean GROUP BY 1)
SELECT c.day_of_week, pickup_hour, total_trips, {d_ratio('total_trips', 'days')} AS avg_trips_per_day
FROM c JOIN d USING (day_of_week)"""

OUT_OF_PERIOD_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, {d_sum('total_amount')} AS total_revenue
FROM clean WHERE strftime(pickup_date, '%Y-%m') NOT IN ('2025-01', '2025-07') GROUP BY 1"""

CROSS_MIDNIGHT_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
, c AS (SELECT pickup_date, count(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) > pickup_date) AS x,
               count(*) AS n FROM clean GROUP BY 1)
SELECT pickup_date, CAST(x AS BIGINT) AS crossing_trips, {d_ratio('100 * x', 'n')} AS share_pct
FROM c WHERE x > 0"""

SPEED_OUTLIERS_SQL = _with(CLEAN_ARCHIVE_CTE) + """
, s AS (SELECT pickup_date, trip_distance / (trip_duration_mins / 60.0) AS speed FROM clean)
SELECT pickup_date, CAST(count(*) AS BIGINT) AS outlier_trips, max(speed) AS max_speed_mph
FROM s WHERE speed > 100 GROUP BY 1"""

DISTANCE_BAND_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
, b AS (SELECT *, CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
                       WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10'
                       WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS band FROM clean)
SELECT band, CAST(count(*) AS BIGINT) AS trips, {d_mean('total_amount')} AS avg_fare,
       {d_ratio('sum(secs)', '60 * count(*)')} AS avg_duration_mins
FROM b GROUP BY 1"""

FARE_PERCENTILES_SQL = _with(CLEAN_ARCHIVE_CTE) + """
SELECT pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       quantile_cont(total_amount, 0.5) AS p50_total, quantile_cont(total_amount, 0.9) AS p90_total
FROM clean GROUP BY 1"""

DAILY_MOVING_AVG_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + f"""
SELECT a.pickup_date, a.total_trips, CAST(count(*) AS INTEGER) AS days_in_window,
       {d_ratio('sum(b.total_trips)', 'count(*)')} AS avg_7d
FROM daily a JOIN daily b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.total_trips"""

TOP_DAYS_PER_MONTH_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + """
SELECT * FROM (
  SELECT CAST(year(pickup_date) AS INTEGER) AS pickup_year, CAST(month(pickup_date) AS INTEGER) AS pickup_month,
         CAST(row_number() OVER (PARTITION BY year(pickup_date), month(pickup_date)
                                 ORDER BY total_trips DESC, pickup_date) AS INTEGER) AS day_rank,
         pickup_date, total_trips, total_revenue FROM daily) WHERE day_rank <= 3"""

DAILY_CHANGE_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + """
SELECT pickup_date, lag(pickup_date) OVER w AS prev_date, total_trips,
       total_trips - lag(total_trips) OVER w AS trip_change,
       CAST(round(CAST(total_revenue AS DECIMAL(18,6)) - CAST(lag(total_revenue) OVER w AS DECIMAL(18,6)), 2)
            AS DOUBLE) AS revenue_change
FROM daily WINDOW w AS (ORDER BY pickup_date) ORDER BY pickup_date"""

CUMULATIVE_MONTH_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE) + """
SELECT pickup_date,
       CAST(sum(total_trips) OVER w AS BIGINT) AS month_to_date_trips,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(18,6))) OVER w, 2) AS DOUBLE) AS month_to_date_revenue
FROM daily WINDOW w AS (PARTITION BY year(pickup_date), month(pickup_date) ORDER BY pickup_date
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

HOUR_SHARE_SQL = _with(CLEAN_ARCHIVE_CTE, HOURLY_CTE) + f"""
SELECT pickup_date, pickup_hour, total_trips,
       {d_ratio('100 * total_trips', 'sum(total_trips) OVER (PARTITION BY pickup_date)')} AS share_pct
FROM hourly"""

BUSIEST_HOUR_PER_DAY_SQL = _with(CLEAN_ARCHIVE_CTE, HOURLY_CTE) + f"""
SELECT pickup_date, pickup_hour, total_trips, {d_ratio('100 * total_trips', 'day_total')} AS share_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY total_trips DESC, pickup_hour) AS rn,
         sum(total_trips) OVER (PARTITION BY pickup_date) AS day_total FROM hourly) WHERE rn = 1"""

RECONCILE_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE, HOURLY_CTE) + f"""
, h AS (SELECT pickup_date, CAST(sum(total_trips) AS BIGINT) AS ht, {d_sum('total_revenue')} AS hr
        FROM hourly GROUP BY 1)
SELECT coalesce(d.pickup_date, h.pickup_date) AS pickup_date,
       CAST(coalesce(d.total_trips, 0) AS BIGINT) AS daily_trips, CAST(coalesce(h.ht, 0) AS BIGINT) AS hourly_trips,
       coalesce(d.total_revenue, 0.0) AS daily_revenue, coalesce(h.hr, 0.0) AS hourly_revenue,
       coalesce(d.total_trips, 0) = coalesce(h.ht, 0) AND coalesce(d.total_revenue, 0.0) = coalesce(h.hr, 0.0)
         AS matches
FROM daily d FULL OUTER JOIN h ON d.pickup_date = h.pickup_date"""

ARCHIVE_DUPLICATES_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM archive_trips GROUP BY ALL)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS duplicate_groups,
       CAST(sum(n - 1) AS BIGINT) AS surplus_rows
FROM g WHERE n >= 2 GROUP BY 1"""

CLEAN_OPS_SQL = _with(CLEAN_OPS_CTE) + f"""
SELECT {OPS_COLS}, pickup_date, pickup_hour, trip_duration_mins FROM clean_ops"""

OPS_DAILY_SQL = _with(CLEAN_OPS_CTE, OPS_DAILY_CTE) + "SELECT * FROM ops_daily"

OPS_HOURLY_SQL = _with(CLEAN_OPS_CTE) + f"""
SELECT pickup_date, pickup_hour, CAST(count(*) AS BIGINT) AS total_trips,
       {d_mean('fare_amount')} AS avg_fare, {d_sum('total_amount')} AS total_revenue
FROM clean_ops GROUP BY 1, 2"""

OPS_ZONE_FLOWS_SQL = _with(CLEAN_OPS_CTE) + f"""
SELECT pickup_location_id, dropoff_location_id, CAST(count(*) AS BIGINT) AS trips,
       {d_mean('trip_distance')} AS avg_distance_miles, {d_mean('fare_amount')} AS avg_fare
FROM clean_ops GROUP BY 1, 2"""

PAYMENT_MIX_SQL = _with(CLEAN_OPS_CTE) + f"""
, c AS (SELECT pickup_date, payment_type, count(*) AS trips FROM clean_ops GROUP BY 1, 2)
SELECT pickup_date, payment_type, CAST(trips AS BIGINT) AS trips,
       {d_ratio('100 * trips', 'sum(trips) OVER (PARTITION BY pickup_date)')} AS share_pct FROM c"""

TIP_RATE_SQL = _with(CLEAN_OPS_CTE) + f"""
, a AS (SELECT payment_type, count(*) AS total_trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
               sum(CAST({_dec('tip_amount')} * 1000000 AS HUGEINT))
                 FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS tip_u,
               sum(CAST({_dec('fare_amount')} * 1000000 AS HUGEINT))
                 FILTER (WHERE tip_amount IS NOT NULL AND fare_amount IS NOT NULL) AS fare_u
        FROM clean_ops GROUP BY 1)
SELECT payment_type, CAST(total_trips AS BIGINT) AS total_trips, CAST(tipped AS BIGINT) AS tipped_trips,
       {d_ratio('100 * tip_u', 'fare_u')} AS tip_pct FROM a"""

LATE_OPS_SQL = """
SELECT trip_id, CAST(pickup_datetime AS DATE) AS pickup_date, created_at,
       CAST(date_diff('day', CAST(pickup_datetime AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS days_late
FROM ops_trips
WHERE pickup_datetime IS NOT NULL AND created_at IS NOT NULL
  AND created_at >= CAST(CAST(pickup_datetime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)"""

OPS_REINSERTED_SQL = """
WITH g AS (
  SELECT trip_id,
         min(trip_id) OVER k AS original_trip_id, count(*) OVER k AS copies
  FROM ops_trips
  WINDOW k AS (PARTITION BY pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount,
               tip_amount, total_amount, payment_type, pickup_location_id, dropoff_location_id))
SELECT trip_id, original_trip_id, CAST(copies AS BIGINT) AS copies FROM g
WHERE copies >= 2 AND trip_id <> original_trip_id"""

FARE_TARIFF_SQL = _with(CLEAN_OPS_CTE) + """
, f AS (SELECT * FROM clean_ops WHERE fare_amount IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS trips,
       regr_intercept(fare_amount, trip_distance) AS base_fare,
       regr_slope(fare_amount, trip_distance) AS per_mile,
       regr_r2(fare_amount, trip_distance) AS r2
FROM f"""

LAND_DAY_SQL = f"""
SELECT {OPS_COLS}, strftime(pickup_datetime, '%Y') AS year, strftime(pickup_datetime, '%m') AS month,
       strftime(pickup_datetime, '%d') AS day
FROM ops_trips
WHERE pickup_datetime >= TIMESTAMP '2025-08-15 00:00:00' AND pickup_datetime < TIMESTAMP '2025-08-16 00:00:00'"""

BACKFILL_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS rows
FROM ops_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"""

READ_LANDED_SQL = f"""
SELECT {OPS_COLS}, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day
FROM ops_trips WHERE pickup_datetime IS NOT NULL"""



# ---- weather ---------------------------------------------------------------

_NUM = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'INTEGER', 'UINTEGER')"


def _jnum(path: str) -> str:
    return (f"CASE WHEN json_type(payload, '{path}') IN {_NUM} "
            f"THEN CAST(json_extract(payload, '{path}') AS DOUBLE) END")


def _jint(path: str) -> str:
    v = f"CAST(json_extract(payload, '{path}') AS DOUBLE)"
    return (f"CASE WHEN json_type(payload, '{path}') IN {_NUM} AND {v} = floor({v}) "
            f"THEN CAST({v} AS INTEGER) END")


def _jtext(path: str) -> str:
    return f"CASE WHEN json_type(payload, '{path}') = 'VARCHAR' THEN json_extract_string(payload, '{path}') END"


def _jopt(path: str, parent: str | None, value: str, default: str) -> str:
    parent_missing = (f"json_type(payload, '{parent}') IS NULL OR json_type(payload, '{parent}') = 'NULL' OR "
                      if parent else "")
    return f"CASE WHEN {parent_missing}json_type(payload, '{path}') IS NULL THEN {default} ELSE {value} END"


_OBJECT = "(payload IS NOT NULL AND coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT')"
_PRESENT = " AND ".join(f"({e}) IS NOT NULL" for e in [
    _jnum("$.main.temp"), _jnum("$.main.feels_like"), _jnum("$.main.humidity"), _jtext("$.weather[0].main"),
    _jtext("$.weather[0].description"), _jnum("$.wind.speed")])

FLATTEN_WEATHER_CTE = f"""
flat AS (
  SELECT strftime(fetched_at + INTERVAL 330 MINUTE - INTERVAL 1 DAY, '%Y-%m-%d') AS date,
         strftime(fetched_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS timestamp,
         city,
         {_jnum('$.main.temp')} AS temperature_f,
         {_jnum('$.main.feels_like')} AS feels_like_f,
         {_jint('$.main.humidity')} AS humidity_pct,
         {_jtext('$.weather[0].main')} AS weather_condition,
         {_jtext('$.weather[0].description')} AS weather_description,
         {_jnum('$.wind.speed')} AS wind_speed_mph,
         {_jopt('$.visibility', None, _jint('$.visibility'), '0')} AS visibility_meters,
         {_jopt('$.rain.1h', '$.rain', _jnum('$.rain.1h'), '0.0')} AS rain_1h_mm,
         {_jopt('$.snow.1h', '$.snow', _jnum('$.snow.1h'), '0.0')} AS snow_1h_mm,
         fetched_at, payload
  FROM (SELECT * FROM weather_payloads WHERE {_OBJECT}) p
  WHERE {_PRESENT}
)"""

WEATHER_FIELDS = ("date, timestamp, city, temperature_f, feels_like_f, humidity_pct, weather_condition, "
                  "weather_description, wind_speed_mph, visibility_meters, rain_1h_mm, snow_1h_mm")

FLATTEN_WEATHER_SQL = _with(FLATTEN_WEATHER_CTE) + f"SELECT {WEATHER_FIELDS} FROM flat"


def _city_key(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


INGEST_WEATHER_SQL = _with(FLATTEN_WEATHER_CTE) + f"""
, k AS (SELECT * REPLACE ({_city_key('city')} AS city) FROM flat)
SELECT {WEATHER_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY date, city ORDER BY fetched_at DESC, payload DESC) AS rn
  FROM k WHERE city IS NOT NULL AND city <> '') WHERE rn = 1"""

_PRESENT_VP = _PRESENT.replace("payload", "vp")

WEATHER_REJECTS_SQL = f"""
WITH p AS (SELECT payload, CASE WHEN {_OBJECT} THEN payload END AS vp FROM weather_payloads),
r AS (
  SELECT CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN vp IS NULL THEN 'not_json'
              WHEN {_PRESENT_VP} THEN NULL
              WHEN json_type(vp, '$.cod') IS NOT NULL
                   AND coalesce(json_extract_string(vp, '$.cod') <> '200', true) THEN 'api_error'
              ELSE 'missing_field' END AS reason
  FROM p)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM r WHERE reason IS NOT NULL GROUP BY 1"""

CITY_VARIANTS_SQL = f"""
WITH c AS (SELECT city, count(*) AS rows FROM weather_payloads WHERE city IS NOT NULL GROUP BY 1),
k AS (SELECT {_city_key('city')} AS city_key, city, rows FROM c)
SELECT city_key, city AS variant, CAST(rows AS BIGINT) AS rows FROM k
WHERE city_key IN (SELECT city_key FROM k GROUP BY 1 HAVING count(*) >= 2)"""

WEATHER_DAILY_STATS_SQL = _with(FLATTEN_WEATHER_CTE) + f"""
, k AS (SELECT * REPLACE ({_city_key('city')} AS city) FROM flat)
SELECT date, city, CAST(count(*) AS BIGINT) AS observations, min(temperature_f) AS min_temp_f,
       max(temperature_f) AS max_temp_f, {d_mean('temperature_f')} AS avg_temp_f
FROM k WHERE city IS NOT NULL AND city <> '' GROUP BY 1, 2"""

_WF_TYPES = ("date VARCHAR, timestamp VARCHAR, city VARCHAR, temperature_f DOUBLE, feels_like_f DOUBLE, "
             "humidity_pct INTEGER, weather_condition VARCHAR, weather_description VARCHAR, "
             "wind_speed_mph DOUBLE, visibility_meters INTEGER, rain_1h_mm DOUBLE, snow_1h_mm DOUBLE")


def _wfield(name: str, kind: str) -> str:
    path = f"$.{name}"
    t = f"json_type(body, '{path}')"
    v = f"CAST(json_extract(body, '{path}') AS DOUBLE)"
    if kind == "text":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(body, '{path}') END AS {name}"
    if kind == "number":
        return f"CASE WHEN {t} IN {_NUM} THEN {v} END AS {name}"
    return f"CASE WHEN {t} IN {_NUM} AND {v} = floor({v}) THEN CAST({v} AS INTEGER) END AS {name}"


_WF_KINDS = [("date", "text"), ("timestamp", "text"), ("city", "text"), ("temperature_f", "number"),
             ("feels_like_f", "number"), ("humidity_pct", "int"), ("weather_condition", "text"),
             ("weather_description", "text"), ("wind_speed_mph", "number"), ("visibility_meters", "int"),
             ("rain_1h_mm", "number"), ("snow_1h_mm", "number")]

READ_WEATHER_FILES_CTE = f"""
wf AS (
  SELECT file_path, {', '.join(_wfield(n, k) for n, k in _WF_KINDS)}
  FROM (SELECT file_path, CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                               THEN body END AS body FROM weather_files)
)"""

READ_WEATHER_FILES_SQL = _with(READ_WEATHER_FILES_CTE) + "SELECT * FROM wf"

_PARSED_DATE = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
                "THEN try_strptime(date, '%Y-%m-%d') END")

CLEAN_WEATHER_SQL = _with(READ_WEATHER_FILES_CTE) + f"""
SELECT CAST({_PARSED_DATE} AS DATE) AS pickup_date, temperature_f, feels_like_f, humidity_pct,
       weather_condition, weather_description, wind_speed_mph, rain_1h_mm, snow_1h_mm
FROM wf WHERE {_PARSED_DATE} IS NOT NULL"""

HOME_WEATHER_CTE = f"""
home AS (
  SELECT pickup_date, temperature_f, feels_like_f, humidity_pct, weather_condition, weather_description,
         wind_speed_mph, rain_1h_mm, snow_1h_mm FROM (
    SELECT *, CAST({_PARSED_DATE} AS DATE) AS pickup_date,
           row_number() OVER (PARTITION BY CAST({_PARSED_DATE} AS DATE)
                              ORDER BY timestamp DESC NULLS LAST, file_path DESC) AS rn
    FROM wf WHERE {_PARSED_DATE} IS NOT NULL AND {_city_key('city')} = 'new york') WHERE rn = 1
)"""

OPS_WEATHER_MART_CTE = f"""
joined AS (
  SELECT o.*, h.temperature_f, h.feels_like_f, h.humidity_pct, h.weather_condition, h.weather_description,
         h.wind_speed_mph, h.rain_1h_mm, h.snow_1h_mm
  FROM ops_daily o LEFT JOIN home h USING (pickup_date)
)"""

_MART_BASE = (CLEAN_OPS_CTE, OPS_DAILY_CTE, READ_WEATHER_FILES_CTE, HOME_WEATHER_CTE, OPS_WEATHER_MART_CTE)

OPS_WEATHER_MART_SQL = _with(*_MART_BASE) + "SELECT * FROM joined"

WEATHER_CONDITION_DEMAND_SQL = _with(*_MART_BASE) + f"""
SELECT weather_condition, CAST(count(*) AS BIGINT) AS days,
       {d_ratio('sum(total_trips)', 'count(*)')} AS avg_daily_trips,
       {d_mean('total_revenue')} AS avg_daily_revenue
FROM joined WHERE weather_condition IS NOT NULL GROUP BY 1"""

RAIN_VS_DRY_SQL = _with(*_MART_BASE) + f"""
SELECT CASE WHEN rain_1h_mm > 0 THEN 'rainy' WHEN rain_1h_mm = 0 THEN 'dry' ELSE 'unknown' END AS day_kind,
       CAST(count(*) AS BIGINT) AS days, {d_ratio('sum(total_trips)', 'count(*)')} AS avg_daily_trips
FROM joined GROUP BY 1"""

TEMPERATURE_BAND_SQL = _with(*_MART_BASE) + f"""
SELECT CAST(floor(temperature_f / 10) * 10 AS INTEGER) AS band_f, CAST(count(*) AS BIGINT) AS days,
       {d_ratio('sum(total_trips)', 'count(*)')} AS avg_daily_trips
FROM joined WHERE temperature_f IS NOT NULL GROUP BY 1"""

COVERAGE_GAPS_SQL = _with(*_MART_BASE) + """
SELECT coalesce(o.pickup_date, h.pickup_date) AS pickup_date, o.pickup_date IS NOT NULL AS has_trips,
       h.pickup_date IS NOT NULL AS has_weather
FROM (SELECT DISTINCT pickup_date FROM ops_daily) o
FULL OUTER JOIN (SELECT DISTINCT pickup_date FROM home) h ON o.pickup_date = h.pickup_date
WHERE (o.pickup_date IS NULL) <> (h.pickup_date IS NULL)"""

NIGHTLY_REFRESH_SQL = OPS_WEATHER_MART_SQL.replace(
    "FROM ops_trips", "FROM (SELECT * FROM ops_trips WHERE created_at < "
    "CAST(CAST(pickup_datetime AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))")

REFRESH_STAGES_SQL = _with(*_MART_BASE) + f"""
, s AS (
  SELECT 'archive_raw' AS stage, (SELECT count(*) FROM archive_trips) AS rows
  UNION ALL SELECT 'ops_raw', (SELECT count(*) FROM ops_trips)
  UNION ALL SELECT 'ops_daily', (SELECT count(*) FROM ops_daily)
  UNION ALL SELECT 'weather_raw', (SELECT count(*) FROM weather_files)
  UNION ALL SELECT 'weather_clean', (SELECT count(*) FROM wf WHERE {_PARSED_DATE} IS NOT NULL)
  UNION ALL SELECT 'joined', (SELECT count(*) FROM joined))
SELECT stage, CAST(rows AS BIGINT) AS rows FROM s"""

ASOF_WEATHER_SQL = _with(CLEAN_OPS_CTE, FLATTEN_WEATHER_CTE) + f"""
, obs AS (SELECT fetched_at, payload, temperature_f, weather_condition FROM flat
          WHERE {_city_key('city')} = 'new york'),
best AS (
  SELECT c.trip_id, o.fetched_at, o.temperature_f, o.weather_condition,
         row_number() OVER (PARTITION BY c.trip_id ORDER BY o.fetched_at DESC, o.payload DESC) AS rn
  FROM clean_ops c JOIN obs o ON o.fetched_at <= c.pickup_datetime)
SELECT c.trip_id, b.fetched_at AS obs_fetched_at, b.temperature_f, b.weather_condition
FROM clean_ops c LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (trip_id)"""

_ARCHIVE_REASON = f"""CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'bad_passenger_count'
       WHEN NOT {_ok('trip_distance')} THEN 'bad_trip_distance'
       WHEN NOT {_ok('total_amount')} THEN 'bad_total_amount'
       WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
       WHEN NOT coalesce({d_secs('tpep_pickup_datetime', 'tpep_dropoff_datetime')} > 0, false) THEN 'bad_duration'
  END"""

_OPS_REASON = f"""CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'bad_passenger_count'
       WHEN NOT {_ok('trip_distance')} THEN 'bad_trip_distance'
       WHEN NOT {_ok('total_amount')} THEN 'bad_total_amount'
       WHEN NOT coalesce({d_secs('pickup_datetime', 'dropoff_datetime')} > 0, false) THEN 'bad_duration'
  END"""

QUARANTINE_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM archive_trips GROUP BY ALL),
judged AS (SELECT {ARCHIVE_COLS}, {_ARCHIVE_REASON} AS reason FROM g),
copies AS (SELECT {ARCHIVE_COLS}, 'duplicate_copy' AS reason FROM g, range(n - 1))
SELECT * FROM judged WHERE reason IS NOT NULL UNION ALL SELECT * FROM copies"""

REJECT_COUNTS_SQL = f"""
WITH q AS ({QUARANTINE_SQL}),
o AS (SELECT {_OPS_REASON} AS reason FROM ops_trips)
SELECT 'archive' AS source, reason, CAST(count(*) AS BIGINT) AS rows FROM q GROUP BY 2
UNION ALL SELECT 'ops', reason, CAST(count(*) AS BIGINT) FROM o WHERE reason IS NOT NULL GROUP BY 2"""


ARCHIVE_PAYMENT_MIX_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, {d_sum('total_amount')} AS total_revenue,
       {d_mean('tip_amount')} AS avg_tip,
       {d_ratio('100 * count(*) FILTER (WHERE tip_amount > 0)', 'count(*)')} AS tipped_pct
FROM clean GROUP BY 1"""

CBD_CONGESTION_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
SELECT pickup_date, CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS charged_trips,
       coalesce(CAST(round(sum({_dec('cbd_congestion_fee')}) FILTER (WHERE cbd_congestion_fee > 0), 2) AS DOUBLE), 0.0)
         AS fee_revenue,
       {d_ratio('100 * count(*) FILTER (WHERE cbd_congestion_fee > 0)', 'count(*)')} AS charged_pct
FROM clean GROUP BY 1"""

SCAN_ARCHIVE_SQL = f"SELECT {ARCHIVE_COLS} FROM archive_trips"

REGISTERED_PARTITIONS_SQL = _with(CLEAN_ARCHIVE_CTE, DAILY_CTE, HOURLY_CTE, *_MART_BASE) + """
SELECT 'trips_daily' AS mart, CAST(pickup_month AS VARCHAR) AS partition_value, CAST(count(*) AS BIGINT) AS rows
FROM daily GROUP BY 2
UNION ALL SELECT 'trips_hourly', strftime(pickup_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT) FROM hourly GROUP BY 2
UNION ALL SELECT 'trips_with_weather', strftime(pickup_date, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM joined GROUP BY 2"""

AIRPORT_TRIPS_SQL = _with(CLEAN_ARCHIVE_CTE) + f"""
, c AS (SELECT *, coalesce(airport_fee > 0, false) AS charged FROM clean)
SELECT pickup_date, CAST(count(*) FILTER (WHERE charged) AS BIGINT) AS airport_trips,
       coalesce(CAST(round(sum({_dec('total_amount')}) FILTER (WHERE charged), 2) AS DOUBLE), 0.0) AS airport_revenue,
       coalesce(CAST(round(sum({_dec('airport_fee')}) FILTER (WHERE charged), 2) AS DOUBLE), 0.0) AS fee_revenue,
       {d_ratio('100 * count(*) FILTER (WHERE charged)', 'count(*)')} AS airport_pct
FROM c GROUP BY 1"""


def _profile(column: str, kind: str) -> str:
    """The profile of one column; NaN is one value whatever its bits, and so are 0 and -0."""
    number = kind not in ("STRING", "TIMESTAMP_NTZ")
    nan = f"coalesce(lower(CAST({column} AS VARCHAR)) LIKE '%nan%', false)" if kind == "DOUBLE" else "false"
    value = f"CASE WHEN {nan} THEN 'NaN' WHEN {column} = 0 THEN '0' ELSE CAST({column} AS VARCHAR) END" if number else column
    least, most = (f"CAST({f}({column}) FILTER (WHERE NOT {nan}) AS DOUBLE)" if number else "CAST(NULL AS DOUBLE)"
                   for f in ("min", "max"))
    return f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS null_rows,
       count(*) FILTER (WHERE {nan}) AS nan_rows, count(DISTINCT {value}) AS distinct_values,
       {least} AS min_value, {most} AS max_value
FROM archive_trips GROUP BY 1, 2"""


ARCHIVE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile(name, {"double": "DOUBLE", "string": "STRING", "timestamp_ntz": "TIMESTAMP_NTZ"}.get(kind.typeName(), "INTEGER"))
    for name, kind in ARCHIVE_COLUMNS)

UNIFIED_TRIPS_SQL = _with(CLEAN_ARCHIVE_CTE, *_MART_BASE) + """
, z AS (SELECT location_id, min(borough) AS borough, min(zone_name) AS zone FROM taxi_zones GROUP BY 1),
u AS (
  SELECT 'archive' AS source, CAST(NULL AS BIGINT) AS trip_id, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
         payment_type, pickup_location_id, dropoff_location_id, pickup_date, trip_duration_mins FROM clean
  UNION ALL
  SELECT 'ops', trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount,
         total_amount, payment_type, pickup_location_id, dropoff_location_id, pickup_date, trip_duration_mins FROM clean_ops)
SELECT u.*, p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       h.temperature_f, h.weather_condition
FROM u LEFT JOIN z p ON p.location_id = pickup_location_id LEFT JOIN z d ON d.location_id = dropoff_location_id
LEFT JOIN home h ON h.pickup_date = u.pickup_date"""
