"""Data-quality checks over the raw trip sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import date_of, month_of, year_of


def archive_duplicate_summary(archive: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Per pickup date, groups of identical rows and the surplus copies they hold."""
    groups = archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.where(F.col("_n") >= 2)
            .groupBy(date_of(pickup).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("duplicate_groups"),
                 F.sum(F.col("_n") - 1).alias("surplus_rows")))


def late_ops_trips(ops: DataFrame) -> DataFrame:
    """Trips created on or after the day after their pickup date: the
    nightly extract of that day had already run."""
    pickup_date = F.to_date("pickup_datetime")
    cutoff = F.date_add(pickup_date, 1).cast("timestamp_ntz")
    return (ops.where(F.col("pickup_datetime").isNotNull() & F.col("created_at").isNotNull()
                      & (F.col("created_at") >= cutoff))
            .select("trip_id", pickup_date.alias("pickup_date"), "created_at",
                    F.datediff(F.to_date("created_at"), pickup_date).cast("int").alias("days_late")))


def ops_reinserted_duplicates(ops: DataFrame, ignore: tuple[str, ...] = ("trip_id", "created_at")) -> DataFrame:
    """Link each re-inserted copy (same content, new id) to the original,
    the smallest trip_id of its group.

    Groups are found by a partial aggregation and matched back to their
    members by a null-safe equi-join on the content columns; no group is
    ever gathered into one task.
    """
    keys = [c for c in ops.columns if c not in ignore]
    groups = (ops.groupBy(*keys).agg(F.min("trip_id").alias("original_trip_id"),
                                     F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    g = groups.alias("g")
    o = ops.alias("o")
    cond = [F.col(f"o.{c}").eqNullSafe(F.col(f"g.{c}")) for c in keys]
    return (o.join(g, cond, "inner")
            .where(F.col("o.trip_id") != F.col("g.original_trip_id"))
            .select(F.col("o.trip_id").alias("trip_id"), "g.original_trip_id", "g.copies"))


def column_profile(archive: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Per calendar month of pickup and column: rows, nulls, NaNs, different values, and the range of numbers.

    All NaN are one value, as are 0 and -0.  Rows without a pickup time form a
    month of their own.  The values of each column are counted first, inside
    each task before they are shuffled, so columns with few values cost little.
    """
    def cell(field: T.StructField) -> Column:
        value, number = F.col(field.name), F.lit(None).cast("double")
        if isinstance(field.dataType, T.FractionalType):
            value = F.when(value == 0, F.abs(value)).otherwise(value)
        if isinstance(field.dataType, T.NumericType):
            number = value.cast("double")
        return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), number.alias("number"))

    cells = archive.select(year_of(pickup).alias("pickup_year"), month_of(pickup).alias("pickup_month"),
                           F.inline(F.array(*[cell(f) for f in archive.schema.fields])))
    keys = ["pickup_year", "pickup_month", "column_name"]
    values = cells.groupBy(*keys, "value", "number").agg(F.count("*").alias("n"))
    number = F.when(~F.isnan("number"), F.col("number"))
    return values.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.isnull("value"), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.isnan("number"), F.col("n")).otherwise(0)).alias("nan_rows"),
        F.count("value").alias("distinct_values"), F.min(number).alias("min_value"), F.max(number).alias("max_value"))
