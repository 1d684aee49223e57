"""File sources and sinks.

Paths are any Spark-readable URI.  Writers use Spark's own overwrite modes:
landing replaces only the partitions present in the input (dynamic), marts
are replaced whole (static).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import to_micros
from farebox.schemas import ARCHIVE_REQUIRED, OPS_SCHEMA
from farebox.session import discard, scratch_path

_FAMILIES = {
    "timestamp": (T.TimestampNTZType, T.TimestampType),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "number": (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType),
}


class SchemaError(ValueError):
    """A source lacks a required column or has it with an unusable type."""


def validate_columns(df: DataFrame, required: dict[str, str] = ARCHIVE_REQUIRED) -> DataFrame:
    """Raise :class:`SchemaError` naming the first required column that is
    missing or of the wrong type family; otherwise return ``df`` unchanged."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, family in required.items():
        if name not in fields:
            raise SchemaError(f"required column {name!r} is missing")
        if not isinstance(fields[name], _FAMILIES[family]):
            raise SchemaError(f"column {name!r} has type {fields[name].simpleString()}, "
                              f"expected {family}")
    return df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path``, schema from the file footers."""
    return spark.read.parquet(path)


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """The trip archive, checked for the five columns the marts need."""
    return validate_columns(scan_parquet(spark, path))


def scan_day_partitions(spark: SparkSession, path: str,
                        schema: T.StructType = OPS_SCHEMA) -> DataFrame:
    """All landed days under ``path``; year, month and day come from the
    ``year=/month=/day=`` folder names as integers."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def day_partition_columns(date_col: str) -> dict:
    """Zero-padded ``year``, ``month`` and ``day`` texts of a date column."""
    d = F.col(date_col)
    return {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd")}


def land_parquet_days(df: DataFrame, path: str, date_col: str, fmt: str = "parquet", whole: bool = False) -> None:
    """Write rows under ``year=YYYY/month=MM/day=DD`` of ``date_col``,
    replacing only the days present in ``df``, or with ``whole`` all landed days.

    Rows are rebalanced by their day partition first: adaptive execution
    splits a very busy day over several tasks and merges quiet days, so files
    stay near the advisory partition size whatever the input partitioning.
    """
    out = df.withColumns(day_partition_columns(date_col))
    if date_col.startswith("_"):
        out = out.drop(date_col)
    out = out.hint("rebalance", "year", "month", "day")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("year", "month", "day").format(fmt).save(path))


def land_json_days(df: DataFrame, path: str, date_col: str, whole: bool = False) -> None:
    """Write records as JSON lines under ``year=/month=/day=`` of
    ``date_col``, replacing only the days present, or with ``whole`` all."""
    land_parquet_days(df, path, date_col, fmt="json", whole=whole)


def scan_json(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """JSON records against a declared schema.  ``multiline`` reads one
    (possibly indented) object per file; otherwise one object per line."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table that may not have been written yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


#: Tasks that share the folders of a mart, if there are as many cores.
MART_WRITERS = 64


def write_mart(df: DataFrame, path: str, partition_by: str, whole: bool = True) -> None:
    """Replace a mart, partitioned by one column, whole or only where ``df`` has rows.

    A mart has a few rows for each date, so what takes time is making its
    folders; several tasks share them, and each folder gets one file.
    """
    tasks = min(MART_WRITERS, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartition(tasks, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(partition_by).parquet(path))


def replace_folders(df: DataFrame, path: str, partition_by: str, replaced: Column) -> None:
    """Replace the folders of a mart for which ``replaced`` holds by the rows of ``df``.

    A folder that ``df`` has no rows for ends up empty.  Others stay as they are.
    """
    def folders(table: DataFrame) -> set:
        return {r[0] for r in table.select(partition_by).distinct().collect()}

    mart = read_stored(df.sparkSession, path)
    gone = set() if mart is None else folders(mart.where(replaced)) - folders(df)
    write_mart(df, path, partition_by, whole=False)
    for value in gone:
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_by}={value}")


def published(df: DataFrame, name: str, partition_by: str) -> DataFrame:
    """``df`` as the mart ``name`` holds it once written, in a new folder under the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    write_mart(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_nanosecond_parquet(spark: SparkSession, path: str, schema: T.StructType = OPS_SCHEMA) -> DataFrame:
    """Read Parquet files whose timestamps were stored in nanoseconds.

    Spark rejects nanosecond timestamps by default.  This turns on
    ``spark.sql.legacy.parquet.nanosAsLong`` for the session (it only
    changes how nanosecond columns are read), reads them as longs and brings
    each down to a microsecond timestamp.  Columns already in microseconds
    pass through.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    raw = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)) and \
                isinstance(stored.get(f.name), T.LongType):
            c = to_micros(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a reader of it.  This cuts the lineage like a checkpoint, but the
    plan runs only once (an RDD checkpoint of an unpersisted plan runs it
    twice), and the copy survives the loss of any executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as :func:`materialize` stores it, deleted at the end of the ``with`` block."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        discard(df.sparkSession, path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files in a folder,
    and its partition columns.  Spark lists them; no file is opened."""
    found = spark.read.format("binaryFile").load(path)
    return found.select(*[c for c in found.columns if c != "content"])


def scan_mixed_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet files whose columns and types differ, as one table of ``schema``.

    Files are read together as long as their schemas fit; where they do not,
    they are read in halves, in order of their names, so files of one form stay
    together.  Column names match whatever their case.  A column that a file
    lacks is null in its rows; a value that does not fit the type fails the job.
    """
    wanted = {f.name.lower(): f for f in schema.fields}

    def read(paths: list[str]) -> list[DataFrame]:
        try:
            table = spark.read.option("mergeSchema", "true").parquet(*paths)
        except (PySparkException, Py4JJavaError) as e:
            if len(paths) == 1 or "MERGE_SCHEMA" not in str(e):
                raise
            half = len(paths) // 2
            return read(paths[:half]) + read(paths[half:])
        return [table]

    def shaped(table: DataFrame) -> DataFrame:
        held = {c.lower(): c for c in table.columns}
        return table.select(*[(F.col(held[key]) if key in held else F.lit(None)).cast(f.dataType).alias(f.name)
                              for key, f in wanted.items()])

    # one name for each file of the archive, which comes in monthly files
    names = sorted(r["path"] for r in list_files(spark, path).select("path").collect())
    parts = [shaped(table) for table in read(names)] if names else []
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
