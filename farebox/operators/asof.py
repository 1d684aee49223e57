"""As-of join: attach to each row the latest observation at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_time: str,
              right_tie: str, right_cols: list[str], bucket_seconds: int = 3600, salts: int = 16) -> DataFrame:
    """For each ``left`` row, the ``right`` row with the greatest
    ``right_time`` not after ``left_time`` (ties to the greatest
    ``right_tie``), or nulls when there is none.

    Time is cut into fixed buckets.  Within a bucket, left and right rows are
    merged in one sorted window; left rows are spread over ``salts``
    sub-partitions by a hash of their key and every right row of the bucket
    is copied into each, so a very busy bucket spreads over many tasks.
    Rows with no match inside their bucket take the last right row of the
    latest earlier bucket, found by a carry-forward over the per-bucket
    maxima (one row per bucket).  No pairs are ever formed.
    """
    obs_fields = [F.col(right_time).alias("_rt"), F.col(right_tie).alias("_rtie"),
                  *[F.col(c) for c in right_cols]]

    def bucket_of(c: str):
        return F.floor(F.unix_timestamp(F.col(c)) / F.lit(bucket_seconds))

    r = right.where(F.col(right_time).isNotNull()).select(
        bucket_of(right_time).alias("_b"), F.col(right_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(right_tie).alias("_tie"), F.struct(*obs_fields).alias("_obs"),
        F.lit(None).cast(left.schema[left_key].dataType).alias("_key"))
    l = left.select(
        bucket_of(left_time).alias("_b"), F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_tie"), F.lit(None).cast(r.schema["_obs"].dataType).alias("_obs"),
        F.col(left_key).alias("_key"))
    l = l.withColumn("_s", F.pmod(F.xxhash64("_key"), F.lit(salts)).cast("int"))
    r_all = r.withColumn("_s", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    merged = l.unionByName(r_all)
    w = (Window.partitionBy("_b", "_s").orderBy("_t", "_kind", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = (merged.withColumn("_m", F.last("_obs", ignorenulls=True).over(w))
            .where(F.col("_kind") == 1).select("_key", "_b", "_m"))

    last_in_bucket = r.groupBy("_b").agg(F.max_by("_obs", F.struct("_t", "_tie")).alias("_obs"))
    left_buckets = l.select("_b").distinct().withColumn("_obs", F.lit(None).cast(r.schema["_obs"].dataType))
    carry_w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last_in_bucket.unionByName(left_buckets)
               .groupBy("_b").agg(F.max_by("_obs", F.struct("_obs._rt", "_obs._rtie")).alias("_obs"))
               .withColumn("_prev", F.last("_obs", ignorenulls=True).over(carry_w))
               .select("_b", "_prev"))
    out = same.join(carried, "_b", "left").withColumn("_r", F.coalesce("_m", "_prev"))
    return out.select(F.col("_key").alias(left_key), "_r.*")
