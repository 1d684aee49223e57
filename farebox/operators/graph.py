"""Zone flow network ranking (damped random walk, PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_edges(trips: DataFrame, src: str = "pickup_location_id", dst: str = "dropoff_location_id") -> DataFrame:
    """Weighted directed edges: trips per (from zone, to zone), self-loops kept."""
    return trips.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def zone_flow_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                   max_iter: int = 1000, broadcast_nodes: int = 1_000_000, write_every: int = 4) -> DataFrame:
    """Fixed point of r(v) = (1-d)/N + d (sum_u r(u) w(u,v)/out(u) + sum over
    dangling u of r(u)/N), from r = 1/N, until the L1 change is below ``tol``.

    Each step is a join of the ranks to the out-weight-normalised edges and a
    regroup by destination; the dangling mass and the change come from one
    aggregate per step.  Ranks are cached, and every ``write_every`` steps
    written to the shared checkpoint folder, so plans stay a few steps long
    and a lost executor replays at most those steps.
    """
    from farebox.sources.files import materialize
    spark = edges.sparkSession
    edges = materialize(edges, "zone_edges")
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out = e.groupBy("src").agg(F.sum("w").alias("out"))
    probs = materialize(e.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")),
                        "zone_edge_probs").cache()
    nodes = materialize(nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("_d")), "node", "left")
                        .select("node", F.col("_d").isNull().alias("dangling")), "zone_nodes").cache()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, rank double")
    # Rank tables hold one row per node; broadcast them only when the node
    # count, measured above, is small enough, and shuffle otherwise.
    small = n <= broadcast_nodes

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    rank = nodes.select("node", "dangling", F.lit(1.0 / n).alias("r")).cache()
    dangling_mass = rank.where("dangling").agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    for i in range(max_iter):
        flow = (probs.join(side(rank.select(F.col("node").alias("src"), "r")), "src")
                .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("in")))
        new = (nodes.join(side(flow.withColumnRenamed("dst", "node")), "node", "left")
               .select("node", "dangling",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("in", F.lit(0.0)) + F.lit(dangling_mass / n)))
                       .alias("r")))
        new = (materialize(new, "zone_rank_step") if (i + 1) % write_every == 0 else new).cache()
        stats = (new.join(side(rank.select("node", F.col("r").alias("old"))), "node")
                 .agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("change"),
                      F.coalesce(F.sum(F.when(F.col("dangling"), F.col("r"))), F.lit(0.0)).alias("dm"))
                 .first())
        rank.unpersist()
        rank = new
        dangling_mass = stats["dm"]
        if stats["change"] < tol:
            break
    return rank.select(F.col("node").cast("int").alias("location_id"), F.col("r").alias("rank"))
