"""Expose written marts as catalog tables."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_mart(spark: SparkSession, name: str, path: str, schema_ddl: str, partition_col: str) -> None:
    """(Re)create an external Parquet table over ``path`` and discover its
    current partitions.  Dropping the old definition never touches the files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
              f"PARTITIONED BY ({partition_col}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
