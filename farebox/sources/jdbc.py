"""JDBC source and sink for the operational trip database.

Connections are encrypted; the settings for that depend on the database and are
added for those known here.  For another one, pass them in ``options``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import OPS_NAMES

log = logging.getLogger(__name__)
#: What the database assigns itself.
ASSIGNED = ("trip_id", "created_at")
_ENCRYPTED = {
    "jdbc:postgresql:": {"sslmode": "require"},
    "jdbc:mysql:": {"sslMode": "REQUIRED"},
    "jdbc:mariadb:": {"sslMode": "trust"},
    "jdbc:sqlserver:": {"encrypt": "true"},
}


def connection_options(url: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Driver options with encryption demanded; an error if it isn't known how to and ``options`` don't say."""
    given = dict(options or {})
    for start, demanded in _ENCRYPTED.items():
        if url.startswith(start):
            return {**demanded, **given}
    if not given:
        raise ValueError(f"no encryption settings are known for {url.split('?')[0]!r}; pass them in options")
    return given


def day_slices(day: dt.date, slices: int, column: str = "pickup_datetime",
               per_minute: Mapping[int, int] | None = None) -> list[str]:
    """Half-open pickup-time ranges covering one calendar day, one per task.

    With ``per_minute``, the trips of each minute of the day, the ranges hold
    about as many trips each; otherwise they are equally long.  Ranges on the
    bare column can be served by an index on it.
    """
    start, cuts = dt.datetime.combine(day, dt.time()), [0]
    trips = dict(per_minute or {}) or dict.fromkeys(range(1440), 1)
    total, passed = sum(trips.values()), 0
    for minute in range(1440):
        share = len(cuts) * total
        if passed * slices >= share and minute > cuts[-1] and len(cuts) < slices:
            cuts.append(minute)
        passed += trips.get(minute, 0)
    times = [start + dt.timedelta(minutes=m) for m in [*cuts, 1440]]
    return [f'"{column}" >= TIMESTAMP \'{a:%Y-%m-%d %H:%M:%S.%f}\' AND "{column}" < TIMESTAMP \'{b:%Y-%m-%d %H:%M:%S.%f}\''
            for a, b in zip(times, times[1:])]


def trips_per_minute(trips: DataFrame, day: dt.date, column: str = "pickup_datetime") -> dict[int, int]:
    """How many trips each minute of a day has, 1,440 numbers at most."""
    minute = (F.hour(column) * 60 + F.minute(column)).alias("minute")
    rows = trips.where(F.to_date(column) == F.lit(day)).groupBy(minute).count().collect()
    return {r["minute"]: r["count"] for r in rows}


def extract_day(spark: SparkSession, url: str, table: str, day: dt.date, slices: int = 8,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """One pickup day of the twelve trip columns, read in ``slices`` parallel time ranges of about equal size."""
    props = {"preferTimestampNTZ": "true", **connection_options(url, options)}
    whole = spark.read.jdbc(url, table, predicates=day_slices(day, 1), properties=props)
    df = spark.read.jdbc(url, table, predicates=day_slices(day, slices, per_minute=trips_per_minute(whole, day)),
                         properties=props)
    return df.select(*[F.col(c) for c in OPS_NAMES])


def append_statement(table: str, staging: str, columns: list[str]) -> str:
    """SQL that moves a staged batch into ``table``.

    A task that is run again stages its rows again, with the same row numbers;
    each number is taken once.
    """
    names = ", ".join(f'"{c}"' for c in columns)
    return (f'INSERT INTO {table} ({names}) SELECT {names} FROM '
            f'(SELECT DISTINCT "batch_row", {names} FROM {staging}) staged')


def append_trips(trips: DataFrame, url: str | None, table: str = "taxi_trips",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    """Append a batch of trips to the operational database, all of them or none; returns the batch as appended.

    Ids and creation times are left to the database.  Tasks write to a staging
    table of the batch's own; one statement in one transaction then moves it.
    Without a ``url`` nothing is appended, which the log says.
    """
    batch = trips.select(*[c for c in OPS_NAMES if c not in ASSIGNED])
    if not url:
        log.warning("no database address: nothing was appended; the batch is returned for review")
        return batch
    from farebox.sources.files import stored
    props, staging = connection_options(url, options), f"{table}_batch_{uuid.uuid4().hex[:12]}"
    with stored(batch.withColumn("batch_row", F.monotonically_increasing_id()), "trips_to_append") as numbered:
        numbered.write.jdbc(url, staging, mode="errorifexists", properties={"batchsize": "10000", **props})
    jvm = trips.sparkSession._jvm
    settings = jvm.java.util.Properties()
    for key, value in props.items():
        settings.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        statement.executeUpdate(append_statement(table, staging, batch.columns))
        statement.executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
    finally:
        connection.close()  # without a commit, the database takes everything back
    return batch
