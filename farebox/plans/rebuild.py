"""Everything from the source systems up to one instant: raw layer, marts and catalog."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import tables as t
from farebox.plans.landing import backfill_ops_days, ingest_weather, read_landed_weather
from farebox.plans.publish import archive_marts, joined_mart, publish, register_published
from farebox.schemas import JOINED_MART_COLUMNS
from farebox.session import scratch_path
from farebox.sources.files import scan_day_partitions

LAST_RUN = dt.datetime(2025, 10, 7, 22)
log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """A step of a job failed, so the steps after it did not run."""


def run_steps(steps: Sequence[tuple[str, Callable[[], object]]]) -> None:
    """Run steps in order and stop at the first that fails."""
    for place, (name, step) in enumerate(steps, 1):
        log.info("step %d of %d: %s", place, len(steps), name)
        try:
            step()
        except Exception as e:
            raise StepFailed(f"step {place} of {len(steps)}, {name!r}, failed; later steps did not run") from e


def business_date(instant: dt.datetime) -> dt.date:
    """The date that a run at a UTC instant is for: the day before it at +05:30."""
    return (instant + dt.timedelta(hours=5, minutes=30)).date() - dt.timedelta(days=1)


def rebuild_from_sources(spark: SparkSession, archive: DataFrame, trips: DataFrame, payloads: DataFrame, raw_root: str,
                         mart_root: str, database: str, instant: dt.datetime = LAST_RUN) -> DataFrame:
    """Land what the sources held at ``instant``, rebuild all marts from it and register them; returns the joined mart.

    Trips are landed by pickup day up to the run's business date, weather
    payloads as one record for each business date and city.  Both landings
    under ``raw_root`` are replaced whole.  Readers get the new marts only once
    all are complete.  A step that fails ends the job with :class:`StepFailed`.
    """
    raw, until = raw_root.rstrip("/"), F.lit(f"{instant}").cast("timestamp_ntz")
    trips_path, weather_path = f"{raw}/trips", f"{raw}/weather"

    def land_trips() -> None:
        known = trips.where((F.to_date("pickup_datetime") <= F.lit(business_date(instant))) & (F.col("created_at") <= until))
        backfill_ops_days(known, trips_path, whole=True)

    def land_weather() -> None:
        ingest_weather(payloads.where(F.col("fetched_at") <= until), weather_path, whole=True)

    def write_marts() -> None:
        def marts():
            yield from archive_marts(archive)
            # one record for each date and city, so no file path has to decide between several
            yield joined_mart(scan_day_partitions(spark, trips_path),
                              read_landed_weather(spark, weather_path).withColumn("file_path", F.lit("")))
        publish(spark, mart_root, marts())

    run_steps([("land trips", land_trips), ("land weather", land_weather), ("write marts", write_marts),
               ("register marts", lambda: register_published(spark, mart_root, database))])
    return spark.table(f"{database}.trips_with_weather").select(*JOINED_MART_COLUMNS)


def rebuild_from_sources_query(spark: SparkSession, root: str, instant: dt.datetime = LAST_RUN) -> DataFrame:
    """A rebuild into new folders and a database of its own."""
    base = scratch_path(spark, "rebuild")
    return rebuild_from_sources(spark, t.archive(spark, root), t.ops(spark, root), t.weather_payloads(spark, root),
                                f"{base}/raw", f"{base}/marts", f"rebuilt_{base[-12:]}", instant)
