"""Estimates against exact answers, the network rank against a direct
power iteration, the as-of join against a brute-force scan, the incremental
mart against a full rebuild, and the models on held-out rows."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators import estimates, graph, models
from farebox.operators.asof import asof_join
from farebox.plans import analytics
from farebox.plans import tables as t
from farebox.plans.incremental import read_daily_mart, update_daily_mart
from tests.conftest import data_root


@pytest.fixture(scope="module")
def clean(spark):
    return t.clean_archive(spark, data_root("sf0.01")).cache()


def test_distinct_routes_within_five_percent(clean):
    est = {r.pickup_date: r.distinct_routes for r in estimates.approx_distinct_routes(clean).collect()}
    exact = {r.pickup_date: r.n for r in clean.groupBy("pickup_date").agg(
        F.count_distinct(F.struct("pickup_location_id", "dropoff_location_id")).alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(clean):
    got = estimates.approx_quantiles(clean, ["pickup_date"], "total_amount").collect()
    values = {}
    for r in clean.select("pickup_date", "total_amount").collect():
        values.setdefault(r.pickup_date, []).append(r.total_amount)
    for r in got:
        v = np.array(values[r.pickup_date])
        n = len(v)
        for p, q in ((0.5, r.p50_total), (0.9, r.p90_total)):
            assert q in v
            assert (v < q).sum() <= p * n + 0.01 * n and (v <= q).sum() >= p * n - 0.01 * n


def test_heavy_zones_bounds(clean):
    got = {r.pickup_location_id: r.est_trips for r in estimates.heavy_pickup_zones(clean).collect()}
    counts = {r.pickup_location_id: r.n for r in clean.groupBy("pickup_location_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for z, n in counts.items():
        if n >= 0.011 * total:
            assert z in got
        if n < 0.009 * total:
            assert z not in got
    assert all(abs(got[z] - counts[z]) <= 0.001 * total for z in got)


def test_sampled_revenue_is_near_exact(spark, clean):
    est = estimates.sampled_daily_revenue(clean, fraction=0.5).agg(F.sum("est_revenue")).first()[0]
    exact = clean.agg(F.sum("total_amount")).first()[0]
    assert abs(est - exact) < 0.05 * exact


def test_zone_rank_matches_power_iteration(spark):
    # Made-up flows: zone 4 has no outgoing trips (dangling), zone 3 loops to itself.
    edges = spark.createDataFrame([(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 4, 1.0)],
                                  "src int, dst int, w double")
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(edges).collect()}
    nodes = [1, 2, 3, 4]
    w = np.zeros((4, 4))
    for s, d, x in edges.collect():
        w[nodes.index(s), nodes.index(d)] = x
    out = w.sum(axis=1)
    r = np.full(4, 0.25)
    while True:
        dang = r[out == 0].sum()
        new = 0.15 / 4 + 0.85 * (np.array([sum(r[u] * w[u, v] / out[u] for u in range(4) if out[u] > 0)
                                           for v in range(4)]) + dang / 4)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[n] - r[i]) < 1e-9 for i, n in enumerate(nodes))


def test_asof_join_matches_brute_force(spark):
    # Made-up trips and observations, with ties, a trip before any observation and
    # trips whose latest observation lies in an earlier hour bucket.
    trips = spark.createDataFrame([
        (1, "2025-07-01 08:00:00"), (2, "2025-07-01 09:30:00"), (3, "2025-07-01 07:00:00"),
        (4, "2025-07-02 12:00:00"), (5, "2025-07-01 09:00:00")], "trip_id bigint, ts string") \
        .select("trip_id", F.col("ts").cast("timestamp_ntz").alias("ts"))
    obs = spark.createDataFrame([
        ("2025-07-01 07:30:00", "a", 1.0), ("2025-07-01 09:00:00", "b", 2.0), ("2025-07-01 09:00:00", "c", 3.0),
        ("2025-07-01 10:00:00", "d", 4.0)], "f string, tie string, v double") \
        .select(F.col("f").cast("timestamp_ntz").alias("f"), "tie", "v")
    got = {r.trip_id: r.v for r in asof_join(trips, obs, "trip_id", "ts", "f", "tie", ["v"], salts=3).collect()}
    assert got == {1: 1.0, 2: 3.0, 3: None, 4: 4.0, 5: 3.0}


def test_incremental_mart_equals_full_rebuild(spark):
    root = data_root("sf0.01")
    archive = t.archive(spark, root)
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    first = archive.where(F.col("tpep_pickup_datetime").isNull() | (F.col("tpep_pickup_datetime") < cut))
    second = archive.where(F.col("tpep_pickup_datetime") >= cut)
    base = tempfile.mkdtemp()
    state, mart = os.path.join(base, "state"), os.path.join(base, "mart")
    update_daily_mart(spark, first, state, mart)
    update_daily_mart(spark, second, state, mart)
    after = sorted(read_daily_mart(spark, mart).collect())
    assert after == sorted(t.daily(spark, root).collect())
    update_daily_mart(spark, second, state, mart)
    assert sorted(read_daily_mart(spark, mart).collect()) == after


def test_models_train_and_report(spark):
    root = data_root("sf0.01")
    tips = {r.metric: r.value for r in analytics.tip_classifier(spark, root).collect()}
    assert 0.0 <= tips["test_auc"] <= 1.0 and tips["test_rows"] > 0
    fit = analytics.fare_tariff_fit(spark, root).first()
    assert abs(fit.per_mile - 2.5) < 0.1 and fit.r2 > 0.9
    clusters = analytics.zone_demand_clusters(spark, root)
    assert clusters.select("pickup_location_id").distinct().count() == clusters.count()
    forecast = analytics.hourly_demand_forecast(spark, root)
    assert forecast.where("predicted_trips < 0").count() == 0
    flags = models.fare_anomaly_flags(t.clean_archive(spark, root))
    assert flags.where("score <= 6").count() == 0


def test_trips_are_not_gathered_by_rate_code_to_flag_their_fares(spark, clean):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = models.fare_anomaly_flags(clean)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_zone_rank_on_archive_matches_numpy(spark, clean):
    edges = graph.zone_edges(clean)
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(edges).collect()}
    rows = edges.collect()
    nodes = sorted({r.src for r in rows} | {r.dst for r in rows})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in rows:
        w[index[r.src], index[r.dst]] += r.w
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    rank = np.full(n, 1.0 / n)
    while True:
        new = 0.15 / n + 0.85 * (rank @ p + rank[out == 0].sum() / n)
        change = np.abs(new - rank).sum()
        rank = new
        if change < 1e-10:
            break
    assert set(got) == set(nodes)
    assert max(abs(got[z] - rank[index[z]]) for z in nodes) < 1e-9


def test_duration_model_spreads_trips_over_bounded_tasks(spark, monkeypatch):
    trips = spark.range(1000).repartition(2)
    assert models.in_bounded_tasks(trips).rdd.getNumPartitions() == 2
    monkeypatch.setattr(models, "TRIPS_PER_TASK", 90)
    spread = models.in_bounded_tasks(trips)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 12 and max(r["count"] for r in sizes) <= 90 and spread.distinct().count() == 1000


def test_duration_model_reports_held_out_metrics(spark):
    m = {r.metric: r.value for r in analytics.trip_duration_model(spark, data_root("sf0.01")).collect()}
    assert m["test_rows"] > 0 and m["train_rows"] > 4 * m["test_rows"] * 0.5
    assert m["test_rmse"] >= m["test_mae"] >= 0
