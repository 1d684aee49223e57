"""Spark session helpers.

Library code never creates folders of its own choosing: scratch output goes
under the shared folder named by ``spark.checkpoint.dir`` so that it survives
the loss of any executor and is visible to every node of a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "farebox", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", driver_memory))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every node can reach")
    return value


_made: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder path under the shared checkpoint folder."""
    path = f"{shared_dir(spark).rstrip('/')}/farebox/{name}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discard(spark: SparkSession, *paths: str) -> None:
    """Delete scratch folders that this process made and nothing reads any more."""
    for path in paths:
        if path not in _made:
            raise ValueError(f"{path} is not a scratch folder of this process")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _made.remove(path)


def cluster_conf(shuffle_bytes: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings sized for a cluster run whose largest shuffle moves about
    ``shuffle_bytes`` (the archive deduplication moves the filtered archive
    once).  Adaptive execution coalesces small partitions and splits skewed
    ones at run time; the initial partition count only has to be large
    enough that no partition exceeds executor memory."""
    partitions = max(200, -(-shuffle_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 ** 2),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
