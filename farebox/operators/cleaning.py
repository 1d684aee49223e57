"""Trip deduplication, validation and time derivation.

One cleaner serves both trip sources; a :class:`TripSource` records how they
differ (timestamp columns, whether whole-row repeats are removed, and which
column is averaged as the fare).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import date_of, duration_minutes, hour_of, month_of, row_hash


@dataclass(frozen=True)
class TripSource:
    name: str
    pickup: str
    dropoff: str
    fare: str
    dedupe: bool
    with_month: bool


ARCHIVE = TripSource("archive", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     fare="total_amount", dedupe=True, with_month=True)
OPS = TripSource("ops", "pickup_datetime", "dropoff_datetime",
                 fare="fare_amount", dedupe=False, with_month=False)

POSITIVE_COLUMNS = ["passenger_count", "trip_distance", "total_amount"]

# Reasons a trip is rejected, in the order the rules are applied.
ARCHIVE_REASONS = ["duplicate_copy", "bad_passenger_count", "bad_trip_distance",
                   "bad_total_amount", "missing_pickup", "bad_duration"]
OPS_REASONS = ["bad_passenger_count", "bad_trip_distance", "bad_total_amount", "bad_duration"]


def is_positive(df: DataFrame, column: str) -> Column:
    """``column > 0``, with null and NaN failing."""
    c = F.col(column)
    test = c > 0
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        test = test & ~F.isnan(c)
    return F.coalesce(test, F.lit(False))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every column (null equals null,
    NaN equals NaN).  Partial aggregation collapses hot keys map-side."""
    return df.dropDuplicates()


def keep_positive(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cond = F.lit(True)
    for c in columns or POSITIVE_COLUMNS:
        cond = cond & is_positive(df, c)
    return df.where(cond)


def keep_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def add_trip_time(df: DataFrame, source: TripSource) -> DataFrame:
    """Adds pickup_date, pickup_hour, (pickup_month) and trip_duration_mins.
    A trip belongs wholly to its pickup day and hour."""
    cols = {"pickup_date": date_of(source.pickup), "pickup_hour": hour_of(source.pickup)}
    if source.with_month:
        cols["pickup_month"] = month_of(source.pickup)
    cols["trip_duration_mins"] = duration_minutes(source.pickup, source.dropoff)
    return df.withColumns(cols)


def keep_positive_duration(df: DataFrame) -> DataFrame:
    return df.where(F.coalesce(F.col("trip_duration_mins") > 0, F.lit(False)))


def clean_trips(df: DataFrame, source: TripSource) -> DataFrame:
    """Dedupe (archive only), validate and add trip time columns."""
    out = dedupe_rows(df) if source.dedupe else df
    out = keep_positive(out)
    out = keep_not_null(out, [source.pickup])
    return keep_positive_duration(add_trip_time(out, source))


def clean_archive_trips(df: DataFrame) -> DataFrame:
    return clean_trips(df, ARCHIVE)


def clean_ops_trips(df: DataFrame) -> DataFrame:
    return clean_trips(df, OPS)


def rule_reason(df: DataFrame, source: TripSource) -> Column:
    """The first validation rule a row fails, or null if it passes."""
    secs_ok = F.coalesce(duration_minutes(source.pickup, source.dropoff) > 0, F.lit(False))
    rules = [
        ("bad_passenger_count", ~is_positive(df, "passenger_count")),
        ("bad_trip_distance", ~is_positive(df, "trip_distance")),
        ("bad_total_amount", ~is_positive(df, "total_amount")),
    ]
    if source is ARCHIVE:
        rules.append(("missing_pickup", F.col(source.pickup).isNull()))
    rules.append(("bad_duration", ~secs_ok))
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def quarantine_archive_trips(df: DataFrame) -> DataFrame:
    """Every archive row the cleaning removes, with the first rule it fails.

    Of each set of identical rows one copy (the first by scan position) is
    judged by the rules and the others are ``duplicate_copy``.  The copy is
    chosen by a partial-aggregated ``min`` of a row id and matched back by
    that unique id, so a very large group of repeats never lands in one task.
    """
    cols = df.columns
    base = df.withColumn("_rid", F.monotonically_increasing_id())
    first = base.groupBy(*cols).agg(F.min("_rid").alias("_first")).select("_first")
    tagged = base.join(first, base["_rid"] == first["_first"], "left")
    reason = F.when(F.col("_first").isNull(), F.lit("duplicate_copy")).otherwise(rule_reason(df, ARCHIVE))
    return (tagged.select(*cols, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reject_counts(archive: DataFrame, ops: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes, per source and first failing rule.

    The archive is grouped once by a hash of all columns: a group of n identical
    rows gives n - 1 ``duplicate_copy`` rows, and its one judged copy is tested
    by the rules.  Tasks hold the hashes and the reason, not the rows.
    """
    rows = archive.select(row_hash(archive.columns).alias("_row"), rule_reason(archive, ARCHIVE).alias("_reason"))
    groups = rows.groupBy("_row.high", "_row.low", "_reason").agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(
        F.struct(F.lit("duplicate_copy").alias("reason"), (F.col("_n") - 1).alias("rows")),
        F.struct(F.col("_reason").alias("reason"), F.lit(1).cast("long").alias("rows")),
    )
    arch = (groups.select(F.inline(pairs))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.sum("rows").alias("rows"))
            .where(F.col("rows") > 0)
            .select(F.lit("archive").alias("source"), "reason", "rows"))
    opsr = (ops.select(rule_reason(ops, OPS).alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("ops").alias("source"), "reason", "rows"))
    return arch.unionByName(opsr)
