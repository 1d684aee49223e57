"""Quantiles, distinct counts, heavy hitters and sampled estimates.

All are single aggregations with map-side partial aggregation: per task
buffers hold value counts or sketches, never the rows of a group, so a date
or zone holding a third of all trips still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import as_decimal


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact linearly interpolated quantiles per group (position (n-1)p of
    the sorted values).  ``percentile`` keeps a value-to-count map per group,
    merged across tasks, so its size is bounded by the distinct values."""
    q = F.percentile(F.col(value), list(probs))
    out = df.groupBy(*keys).agg(F.count(F.col(value)).alias("trips"), q.alias("_q"))
    return out.select(*keys, "trips", *[F.col("_q")[i].alias(f"p{round(p * 100)}_total")
                                        for i, p in enumerate(probs)])


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: tuple[float, ...] = (0.5, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantile estimates that are actual values of the group, with rank
    error at most n / accuracy (a mergeable quantile sketch per group)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(*keys, "trips", *[F.col("_q")[i].alias(f"p{round(p * 100)}_total")
                                        for i, p in enumerate(probs)])


def approx_distinct_routes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date, exact trips and a HyperLogLog++ estimate of distinct
    (pickup, dropoff) zone pairs (a null zone is a value of its own)."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return (df.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(route, rsd).cast("double").alias("distinct_routes")))


def heavy_pickup_zones(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Zones holding at least ``min_share`` of all trips, with their counts.

    Counting per zone is already a tiny partial aggregation (one counter per
    zone per task), so the counts are exact and the threshold uses the true
    total, computed as a scalar subquery over the zone counts.
    """
    zones = df.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("_n"))
    total = zones.agg(F.sum("_n")).scalar()
    return (zones.where(F.col("_n") >= total * F.lit(min_share))
            .select("pickup_location_id", F.col("_n").cast("double").alias("est_trips")))


def sampled_daily_revenue(df: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Daily trips and revenue estimated from a Bernoulli sample.

    A row is sampled when a hash of its content and the seed falls below
    ``fraction``, so the sample does not depend on partitioning or task
    retries.  Estimates are sample totals scaled by 1 / fraction
    (Horvitz-Thompson), with the estimator's standard error.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(1_000_000))
    sample = df.where(bucket < F.lit(int(fraction * 1_000_000)))
    amount = as_decimal("total_amount").cast("double")
    scale = 1.0 / fraction
    return sample.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        (F.count(F.lit(1)) * F.lit(scale)).alias("est_trips"),
        F.round(F.sum(amount) * F.lit(scale), 2).alias("est_revenue"),
        F.round(F.sqrt(F.sum(amount * amount) * F.lit((1 - fraction) / fraction ** 2)), 2)
        .alias("est_revenue_stderr"),
    )
