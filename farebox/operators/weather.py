"""Weather: flatten API payloads, read landed records, pick daily snapshots
and attach them to daily trip totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import (
    business_date, json_field, json_field_or, json_node, local_time, parse_date,
    whole_json,
)
from farebox.schemas import JOINED_MART_COLUMNS, WEATHER_MEASURES, WEATHER_NAMES, WEATHER_SCHEMA

HOME_CITY = "new york"

# Fields of the flat weather record and where they come from in an API
# payload: (field, JSON path, kind).
REQUIRED_PATHS = [
    ("temperature_f", "main.temp", "number"),
    ("feels_like_f", "main.feels_like", "number"),
    ("humidity_pct", "main.humidity", "integer"),
    ("weather_condition", "weather[0].main", "text"),
    ("weather_description", "weather[0].description", "text"),
    ("wind_speed_mph", "wind.speed", "number"),
]
# Optional fields: (field, JSON path, kind, parent object, value when absent).
OPTIONAL_PATHS = [
    ("visibility_meters", "visibility", "integer", None, 0),
    ("rain_1h_mm", "rain.1h", "number", "rain", 0.0),
    ("snow_1h_mm", "snow.1h", "number", "snow", 0.0),
]


def city_key(c: str | Column) -> Column:
    """City text trimmed of surrounding white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def _checks_of(v: Column) -> tuple[Column, Column]:
    """(is one JSON object, all required fields present and well typed) of a
    parsed payload."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    present = F.lit(True)
    for _, path, kind in REQUIRED_PATHS:
        probe = "number" if kind == "integer" else kind
        present = present & json_field(v, path, probe).isNotNull()
    return is_object, present


def _payload_checks(payload: str = "payload"):
    v = whole_json(payload)
    is_object, present = _checks_of(v)
    return v, is_object, present


def _accepted(payload: str = "payload") -> Column:
    """Whether a payload is accepted, parsing it once.  Filters get no common
    subexpression elimination, so the parsed document is bound once through
    a one-element array instead of being re-parsed for every field test."""
    def test(v: Column) -> Column:
        is_object, present = _checks_of(v)
        return is_object & present
    checked = F.transform(F.array(whole_json(payload)), test)
    return F.col(payload).isNotNull() & F.coalesce(F.element_at(checked, 1), F.lit(False))


def flatten_columns(payload: str = "payload", fetched_at: str = "fetched_at",
                    city: str = "city", zone: str = "+05:30") -> tuple[Column, list[Column]]:
    """(accepted, the twelve record columns) for a table of raw payloads."""
    v = whole_json(payload)
    accepted = _accepted(payload)
    cols = [
        F.date_format(business_date(fetched_at, zone), "yyyy-MM-dd").alias("date"),
        F.date_format(local_time(fetched_at, zone), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col(city).alias("city"),
    ]
    for name, path, kind in REQUIRED_PATHS:
        cols.append(json_field(v, path, kind).alias(name))
    for name, path, kind, parent, default in OPTIONAL_PATHS:
        dtype = "int" if kind == "integer" else "double"
        cols.append(json_field_or(v, path, kind, parent, default).cast(dtype).alias(name))
    return accepted, cols


def flatten_weather(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The flat twelve-field record of every accepted payload row (repeats
    stay); payloads that are malformed or lack a required field are dropped.
    ``keep`` lists source columns to carry alongside the record."""
    accepted, cols = flatten_columns()
    extra = [F.col(c).alias(f"_{c}") for c in (keep or [])]
    return payloads.where(accepted).select(*cols, *extra)


def rejection_reason() -> Column:
    v, is_object, present = _payload_checks()
    cod = F.try_variant_get(v, "$.cod", "string")
    return (F.when(F.col("payload").isNull(), F.lit("null_payload"))
            .when(~is_object, F.lit("not_json"))
            .when(present, F.lit(None).cast("string"))
            .when(json_node(v, "cod").isNotNull() & F.coalesce(cod != "200", F.lit(True)),
                  F.lit("api_error"))
            .otherwise(F.lit("missing_field")))


def weather_rejects(payloads: DataFrame) -> DataFrame:
    """Rejected payload rows per first reason: null_payload, not_json,
    api_error or missing_field."""
    return (payloads.select(rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def latest_per_date_city(records: DataFrame, order_cols: list[str]) -> DataFrame:
    """One record per (date, normalized city), the one greatest by
    ``order_cols``; blank and null cities are dropped."""
    keyed = (records.withColumn("city", city_key("city"))
             .where(F.col("city").isNotNull() & (F.col("city") != "")))
    rec = F.struct(*[F.col(c) for c in WEATHER_NAMES])
    best = (keyed.groupBy("date", "city")
            .agg(F.max_by(rec, F.struct(*[F.col(c) for c in order_cols])).alias("r")))
    return best.select("r.*")


def ingest_weather_records(payloads: DataFrame) -> DataFrame:
    """The latest accepted record per business date and city; ties go to
    the greatest payload text."""
    flat = flatten_weather(payloads, keep=["fetched_at", "payload"])
    return latest_per_date_city(flat, ["_fetched_at", "_payload"])


def read_weather_bodies(files: DataFrame, body: str = "body") -> DataFrame:
    """Parse landed weather file bodies against the declared schema.

    A body that is not one complete JSON object gives nulls in all twelve
    fields; a mistyped value gives null in its field only.  The parsed record
    is unpacked by a generator, so later filters on its fields stay above it
    and each body is parsed once.
    """
    is_object = F.coalesce(F.schema_of_variant(whole_json(body)).startswith("OBJECT"),
                           F.lit(False))
    parsed = F.when(is_object, F.from_json(F.col(body), WEATHER_SCHEMA, {"allowNonNumericNumbers": "false"})).otherwise(
        F.lit(None).cast(WEATHER_SCHEMA))
    others = [c for c in files.columns if c != body]
    return files.select(*others, F.inline(F.array(parsed)))


def read_weather_folder(spark: SparkSession, path: str) -> DataFrame:
    """Weather records, with their ``file_path``, of a folder of JSON files.

    A file holds one object, indented or not, or one object in each line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))
    lines = F.filter(F.split("body", "[\\r\\n]+"), lambda line: F.trim(line) != "")
    bodies = F.when(whole_json("body").isNotNull(), F.array("body")).otherwise(lines)
    return read_weather_bodies(files.select("file_path", F.explode(bodies).alias("body")))


def clean_weather(records: DataFrame) -> DataFrame:
    """Records whose date parses, keyed by pickup_date, with the eight
    measures the joined mart carries; nothing is deduplicated."""
    return (records.withColumn("pickup_date", parse_date("date"))
            .where(F.col("pickup_date").isNotNull())
            .select("pickup_date", *WEATHER_MEASURES))


def home_weather_by_date(records: DataFrame, city: str = HOME_CITY) -> DataFrame:
    """One record per date for one city: per date the greatest timestamp
    text wins, ties to the greatest file path."""
    cand = (records.withColumn("pickup_date", parse_date("date"))
            .where(F.col("pickup_date").isNotNull() & (city_key("city") == F.lit(city))))
    rec = F.struct(*[F.col(c) for c in WEATHER_MEASURES])
    best = cand.groupBy("pickup_date").agg(
        F.max_by(rec, F.struct(F.col("timestamp"), F.col("file_path"))).alias("r"))
    return best.select("pickup_date", "r.*")


def join_weather(daily: DataFrame, weather_by_date: DataFrame) -> DataFrame:
    """Left join of daily trip totals to one weather record per date.
    Both sides are already one row per date; AQE picks broadcast or
    shuffle from their measured sizes."""
    return daily.join(weather_by_date, "pickup_date", "left").select(*JOINED_MART_COLUMNS)


def city_name_variants(payloads: DataFrame) -> DataFrame:
    counts = (payloads.where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("city_key", city_key("city")))
    multi = (counts.groupBy("city_key").agg(F.count(F.lit(1)).alias("_v"))
             .where(F.col("_v") >= 2).select("city_key"))
    return (counts.join(multi, "city_key", "left_semi")
            .select("city_key", F.col("city").alias("variant"), "rows"))


def weather_daily_stats(payloads: DataFrame) -> DataFrame:
    from farebox.functions.columns import exact_mean
    flat = (flatten_weather(payloads).withColumn("city", city_key("city"))
            .where(F.col("city").isNotNull() & (F.col("city") != "")))
    return flat.groupBy("date", "city").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature_f").alias("min_temp_f"),
        F.max("temperature_f").alias("max_temp_f"),
        exact_mean("temperature_f").alias("avg_temp_f"),
    )
