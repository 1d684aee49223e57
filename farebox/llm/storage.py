"""Intermediate tables that outlive the executors that wrote them, and no longer than they are read."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from farebox.session import discard, scratch_path, shared_dir

#: Tables of the ``scratch`` blocks that are open, innermost last.
_open: list[list[tuple[object, str]]] = []


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's ``spark.checkpoint.dir`` and read again.

    Only a local session may lack the setting; it then gets a folder of its own.
    """
    spark = df.sparkSession
    if not shared_dir(spark, required=False) and spark.sparkContext.master.startswith("local"):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="farebox-"))
    path = scratch_path(spark, name)
    df.write.parquet(path)
    if _open:
        _open[-1].append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Deletes at its end all tables that were materialized in the ``with`` block.

    The function it gives materializes a result that stays: it belongs to the
    block around this one, if there is any.
    """
    own: list[tuple[object, str]] = []
    depth = len(_open)
    _open.append(own)

    def kept(df: DataFrame, name: str) -> DataFrame:
        inner = _open[depth:]
        del _open[depth:]
        try:
            return materialized(df, name)
        finally:
            _open.extend(inner)

    try:
        yield kept
    finally:
        del _open[depth:]
        for spark, path in own:
            discard(spark, path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session handing texts to Python a thousand rows or 16 MB at a time to bound workers' memory."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    return df
