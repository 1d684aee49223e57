"""Marts that readers see whole or not at all.

Every build of a mart goes to a folder of its own.  A table of publications
under the mart root says which folder readers are to use; one row for each mart
is appended, in a single file, once all marts of a build are complete.  A build
that stops or fails leaves no trace there, so the last good marts stay readable.
Old folders are never deleted here; let the store expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.cleaning import clean_archive_trips, clean_ops_trips
from farebox.operators.rollups import archive_partials, daily_from_partials, hourly_from_partials, ops_daily_rollup
from farebox.operators.weather import home_weather_by_date, join_weather, read_weather_bodies
from farebox.plans.refresh import MART_LAYOUT
from farebox.sources.catalog import register_mart
from farebox.sources.files import list_files, read_stored, scan_archive, scan_parquet, stored, validate_columns, write_mart

_PUBLICATION = "number bigint, mart string, path string, inputs string"
#: The sources that each mart is built from.
MART_SOURCES = {"trips_daily": ["archive"], "trips_hourly": ["archive"], "trips_with_weather": ["ops", "weather"]}


def archive_marts(archive: DataFrame, wanted: Iterable[str] = MART_LAYOUT) -> Iterator[tuple[str, DataFrame]]:
    """The daily and the hourly mart, from one pass over the archive."""
    makers = {"trips_daily": daily_from_partials, "trips_hourly": hourly_from_partials}
    if makers.keys() & set(wanted):
        with stored(archive_partials(clean_archive_trips(validate_columns(archive))), "archive_partials") as partials:
            for name in makers.keys() & set(wanted):
                yield name, makers[name](partials)


def joined_mart(ops: DataFrame, weather: DataFrame) -> tuple[str, DataFrame]:
    """Daily operational totals with the weather of the home city; ``weather`` holds parsed records."""
    return "trips_with_weather", join_weather(ops_daily_rollup(clean_ops_trips(ops)), home_weather_by_date(weather))


def all_marts(archive: DataFrame, ops: DataFrame, weather_files: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Every mart, each made ready when it is asked for."""
    yield from archive_marts(archive)
    yield joined_mart(ops, read_weather_bodies(weather_files))


def publications(spark: SparkSession, mart_root: str) -> dict[str, dict]:
    """For each mart, its latest publication: ``number``, ``path`` and ``inputs``."""
    log = read_stored(spark, f"{mart_root.rstrip('/')}/publications")
    if log is None:
        return {}
    latest = log.groupBy("mart").agg(F.max_by(F.struct("number", "path", "inputs"), "number").alias("latest"))
    return {r["mart"]: r["latest"].asDict() for r in latest.collect()}  # one row for each mart


def publish(spark: SparkSession, mart_root: str, marts: Iterable[tuple[str, DataFrame]],
            inputs: Mapping[str, str] | None = None) -> list[str]:
    """Write ``marts`` one after the other, then switch readers to all of them at once; returns their names.

    ``inputs`` may say for each mart what it was built from.  One job at a
    time may publish under a root.
    """
    root, number = mart_root.rstrip("/"), 1 + max([p["number"] for p in publications(spark, mart_root).values()], default=0)
    folder, rows = f"{root}/builds/{number:06d}-{uuid.uuid4().hex[:8]}", []
    for name, mart in marts:
        write_mart(mart, f"{folder}/{name}", MART_LAYOUT[name][0])
        rows.append((number, name, f"{folder}/{name}", (inputs or {}).get(name)))
    if rows:
        spark.createDataFrame(rows, _PUBLICATION).coalesce(1).write.mode("append").parquet(f"{root}/publications")
    return [r[1] for r in rows]


def mart_schema(name: str) -> StructType:
    return StructType.fromDDL(MART_LAYOUT[name][1])


def read_mart(spark: SparkSession, mart_root: str, name: str) -> DataFrame:
    """The mart as last published; an error if it never was."""
    found = publications(spark, mart_root).get(name)
    if found is None:
        raise LookupError(f"no mart {name!r} has been published under {mart_root}")
    return spark.read.schema(mart_schema(name)).parquet(found["path"])


def register_published(spark: SparkSession, mart_root: str, database: str) -> None:
    """Make the published marts readable as ``database.<mart>``; the database is made if absent.

    A mart's name is a view of a table over its current folder.  Replacing a
    view never leaves the name without a mart.  Run it after each publication;
    run again, it completes a switch that stopped midway.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, found in publications(spark, mart_root).items():
        build = f"{database}.{name}_build_{found['path'].split('/')[-2].replace('-', '_')}"
        if not spark.catalog.tableExists(build):
            register_mart(spark, build, found["path"], MART_LAYOUT[name][1], MART_LAYOUT[name][0])
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {build}")


def files_digest(spark: SparkSession, path: str) -> str:
    """A text that changes if any file under ``path`` is added, removed or rewritten."""
    known = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    count, size, content = list_files(spark, path).agg(F.count("*"), F.sum("length"), F.bit_xor(known)).first()
    return f"{count} files, {size or 0} bytes, {(content or 0) & (1 << 64) - 1:016x}"


def refresh_changed(spark: SparkSession, sources: Mapping[str, str], mart_root: str) -> list[str]:
    """Rebuild the marts that were never built or whose source files have changed since; returns their names.

    ``sources`` has the folders of ``archive``, ``ops`` and ``weather`` (weather
    files with their bodies).  Other marts keep their files as they are.
    """
    digests = {name: files_digest(spark, path) for name, path in sources.items()}
    inputs = {mart: "; ".join(f"{s}: {digests[s]}" for s in needed) for mart, needed in MART_SOURCES.items()}
    known = publications(spark, mart_root)
    stale = [mart for mart in MART_SOURCES if known.get(mart, {}).get("inputs") != inputs[mart]]

    def rebuilt() -> Iterator[tuple[str, DataFrame]]:
        if "archive" in {s for mart in stale for s in MART_SOURCES[mart]}:
            yield from archive_marts(scan_archive(spark, sources["archive"]), stale)
        if "trips_with_weather" in stale:
            yield joined_mart(scan_parquet(spark, sources["ops"]), read_weather_bodies(scan_parquet(spark, sources["weather"])))
    return publish(spark, mart_root, rebuilt(), inputs)
