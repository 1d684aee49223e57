"""Command-line jobs, for ``spark-submit`` or ``python -m farebox.cli``.

    refresh         rebuild the three marts from the raw layer
    register        register the marts as catalog tables (and print the standing reports)
    rebuild         land what the sources held at one instant, rebuild all marts and register them
    land-day        land one pickup day of operational trips, from files or from the trip database
    append-trips    append a batch of trips to the trip database, all of them or none
    compact         merge the small files of landed trip days
    backfill        land every pickup day of operational trips
    ingest-weather  flatten weather payloads and land the latest record per date and city
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession


def _session(app: str, master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = (builder.master(master).config("spark.ui.enabled", "false")
                   .config("spark.ui.showConsoleProgress", "false"))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def main(argv: list[str] | None = None) -> None:
    from farebox.plans import landing, maintain, rebuild, refresh
    from farebox.sources.files import scan_archive, scan_parquet
    from farebox.sources.jdbc import append_trips

    p = argparse.ArgumentParser(prog="farebox")
    p.add_argument("--master", help="Spark master, when not launched by spark-submit")
    sub = p.add_subparsers(dest="job", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("--raw-root", required=True, help="the folder that holds the three sources")
    r.add_argument("--archive", default="archive_trips.parquet", help="archive trips, below the raw root")
    r.add_argument("--ops", default="ops_trips.parquet", help="operational trips, below the raw root")
    r.add_argument("--weather", default="weather_files.parquet", help="weather records, below the raw root")
    r.add_argument("--weather-json", action="store_true", help="the weather path is a folder of JSON files")
    r.add_argument("--mart-root", required=True)
    g = sub.add_parser("register")
    g.add_argument("--mart-root", required=True)
    g.add_argument("--database")
    g.add_argument("--reports", action="store_true", help="also print the standing reports over the marts")
    d = sub.add_parser("land-day")
    source = d.add_mutually_exclusive_group(required=True)
    source.add_argument("--ops", help="the folder of operational trips")
    source.add_argument("--url", help="the JDBC address of the trip database")
    d.add_argument("--table", default="taxi_trips", help="the table of the trip database")
    d.add_argument("--landing-root", required=True)
    d.add_argument("--day", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date(),
                   help="the pickup day, by default today (UTC)")
    n = sub.add_parser("append-trips")
    n.add_argument("--trips", required=True)
    n.add_argument("--url", help="the JDBC address of the trip database; without it nothing is appended")
    n.add_argument("--table", default="taxi_trips")
    c = sub.add_parser("compact")
    c.add_argument("--landing-root", required=True)
    c.add_argument("--journal-root", required=True, help="a folder of its own, from which a stopped run is completed")
    f = sub.add_parser("rebuild")
    for name in ("archive", "ops", "payloads", "raw-root", "mart-root", "database"):
        f.add_argument(f"--{name}", required=True)
    f.add_argument("--instant", type=dt.datetime.fromisoformat, help="UTC time of the run, by default now")
    b = sub.add_parser("backfill")
    b.add_argument("--ops", required=True)
    b.add_argument("--landing-root", required=True)
    w = sub.add_parser("ingest-weather")
    w.add_argument("--payloads", required=True)
    w.add_argument("--landing-root", required=True)
    a = p.parse_args(argv)

    spark = _session(f"farebox-{a.job}", a.master)
    if a.job == "refresh":
        res = refresh.refresh_from_root(spark, a.raw_root, a.mart_root, a.archive, a.ops, a.weather, a.weather_json)
        stages = {s: int(res.counts.get(s, 0)) for s in refresh.STAGES}
        print(json.dumps({"stages": stages, "joined_written": res.joined_written, "skipped": res.skipped}))
    elif a.job == "register":
        report = refresh.register_marts(spark, a.mart_root, a.database)
        report.show(report.count(), truncate=False)
        if a.reports:
            for name, df in refresh.mart_reports(spark, a.database).items():
                print(name)
                df.show(truncate=False)
    elif a.job == "land-day":
        if a.url:
            landing.land_day_from_database(spark, a.url, a.table, a.day, a.landing_root)
        else:
            landing.land_ops_day(scan_parquet(spark, a.ops), a.landing_root, a.day)
    elif a.job == "append-trips":
        print(json.dumps({"trips": append_trips(scan_parquet(spark, a.trips), a.url, a.table).count(), "appended": bool(a.url)}))
    elif a.job == "compact":
        report = maintain.compact_landed_days(spark, a.landing_root, a.journal_root)
        report.where("files_before > files_after").orderBy("pickup_date").show(1000, truncate=False)
    elif a.job == "rebuild":
        instant = a.instant or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rebuild.rebuild_from_sources(spark, scan_archive(spark, a.archive), scan_parquet(spark, a.ops), scan_parquet(spark, a.payloads),
                                     a.raw_root, a.mart_root, a.database, instant)
    elif a.job == "backfill":
        landing.backfill_ops_days(scan_parquet(spark, a.ops), a.landing_root)
    elif a.job == "ingest-weather":
        print(json.dumps(landing.ingest_weather(scan_parquet(spark, a.payloads), a.landing_root)))


if __name__ == "__main__":
    main()
