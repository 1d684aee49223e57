"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.mixture import random_key


def for_learning(doc_id: Column) -> Column:
    """False for the fifth of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def drawn(count: int, most: int, key: str = "doc_id") -> Column:
    """True for about ``most`` of ``count`` rows, the same ones each time; for all if there are fewer."""
    share = min(1.0, most / max(count, 1))
    return random_key(F.col(key), seed=7) <= F.lit(int(share * ((1 << 63) - 1024)))


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, the same ones each time; all rows if there are fewer."""
    return rows.where(drawn(rows.count(), most, key))


def sampled_of_each(rows: DataFrame, by: str, most: int, least: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows, and more of rare values of ``by``: about ``least`` of each, or all that there are."""
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    total, chosen = sum(counts.values()), F.lit(False)
    rare = {value: n for value, n in counts.items() if n * most < least * total}
    for value, n in rare.items():
        chosen |= (F.col(by) == F.lit(value)) & drawn(n, least, key)
    return rows.where(drawn(total, most, key) | chosen)
