"""Idempotent partition-level upsert sink for micro-batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.files import read_stored, stored


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Merge rows into a Parquet table partitioned by ``partition_col``.

    Rows of ``batch`` replace stored rows with the same ``keys`` (null equals
    null); other stored rows of the touched partitions are kept, and
    untouched partitions are not rewritten.  The merged rows are
    written to the shared checkpoint folder before the overwrite, since they
    are read from the same table.  Replaying the same batch leaves the table unchanged.
    """
    spark = batch.sparkSession
    with stored(batch, "upsert_input") as batch:  # computed once, though it is read several times
        held, rows = read_stored(spark, path), batch
        if held is not None:
            touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
            known = F.col(partition_col).isin([v for v in touched if v is not None])
            old = held.select(*batch.columns).where(
                known | F.col(partition_col).isNull() if None in touched else known)
            keep = old.join(batch.select(*keys), _null_safe(old, batch.select(*keys), keys), "left_anti")
            rows = keep.unionByName(batch)
        with stored(rows, "upsert_batch") as rows:
            (rows.hint("rebalance", partition_col).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
