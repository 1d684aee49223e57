"""Mixing sources to target weights, in DataFrame operations only.

Every document gets a hash-random key.  Within a source, documents stand in
order of their keys; sums over key ranges, then over the one range in which the
budget ends, find the document at which the source is cut.  What remains is one
row for each source, so no text is moved and a source of any size is spread
over as many tasks as it has key ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
KEY_RANGES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line ends; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE, -1)
    return F.transform(F.array(parts), lambda p: F.size(p) - (F.get(p, F.lit(0)) == "").cast("int") - (
        (F.size(p) > 1) & (F.element_at(p, -1) == "")).cast("int"))[0].cast("long")


def random_key(*columns: Column, seed: int = 42) -> Column:
    """A reproducible key, uniform over the non-negative longs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def _targets(sources: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """Targets by weight; what exceeds ``most`` times a source goes to the others by weight.

    Works on one row for each source.  With sources in order of limit over
    weight, a source is at its limit if an even level over it and those after
    it would reach that limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    full = F.col("full")
    return (sources
            .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("full", F.col("limit") / F.col("weight") <= level)
            .withColumn("left", F.col("budget") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything))
            .withColumn("open", F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everything))
            .withColumn("target", F.when(full, F.col("limit")).otherwise(
                F.col("left") * F.col("weight") / F.col("open")))
            .select("source", "source_size", "target"))


def plan_mix(sized: DataFrame, share: float = 1.5, weights: Sequence[float] = WEIGHTS,
             most: float = 2.0) -> DataFrame:
    """How much each source gives, one row for each ``source``.

    ``sized`` has ``source``, ``size`` and ``key`` for each document.  A source
    gives every document ``epochs`` times, those with a key below ``cut_key``
    once more, and ``cut_size`` of the document at the key.  Identical rows
    share a key and what is left there.  Sources are weighed in order of their
    names, null last, with ``weights`` repeating; ``share`` times all sizes is
    handed out, at most ``most`` times a source's own size to each.
    """
    width = (1 << 63) // KEY_RANGES
    ranged = sized.withColumn("range", F.floor(F.col("key") / F.lit(width)))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    planned = (_targets(sources, share, weights, most)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
                           .otherwise(0).cast("long"))
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))

    def cut(rows: DataFrame, by: str, rest: str) -> DataFrame:
        """The row of each source in which the running sum passes ``rest``."""
        running = F.sum("words").over(Window.partitionBy("source").orderBy(by))
        return (rows.withColumn("before", running - F.col("words"))
                .where((F.col("before") <= F.col(rest)) & (F.col(rest) < F.col("before") + F.col("words"))))

    rests = planned.select(F.col("source").alias("of"), "rest")
    at_range = (cut(ranges.join(rests, F.col("source").eqNullSafe(F.col("of"))), "range", "rest")
                .select("of", F.col("range").alias("at"), (F.col("rest") - F.col("before")).alias("inner")))
    inside = (ranged.join(at_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
              .groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("alike"),
                                            F.first("inner").alias("inner")))
    at_key = (cut(inside, "key", "inner")
              .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"),
                      F.floor((F.col("inner") - F.col("before")) / F.col("alike")).alias("cut_size")))
    return (planned.join(at_key, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "epochs", "cut_key", "cut_size"))


def with_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``taken``: what the mix takes of each row, repeats counted."""
    plan = plan.withColumnRenamed("source", "plan_source")
    extra = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
             .when(F.col("key") == F.col("cut_key"), F.col("cut_size")).otherwise(0))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left")
            .withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long"))
            .drop("plan_source", "epochs", "cut_key", "cut_size", "key"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    parts = F.split(text, SPACE, (n + 1 + text.rlike("^" + SPACE).cast("int")).cast("int"))
    rest = F.length(F.element_at(parts, -1))
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - rest))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``key`` of each document."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       random_key(F.col("doc_id"), F.col("text")).alias("key"))


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as often as the plan takes each; the last time may hold a text's first words only.

    Texts without words are not taken.
    """
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "source",
                        word_count(F.col("text")).alias("size"), random_key(F.col("doc_id"), F.col("text")).alias("key"))
    taken, size = F.col("taken"), F.col("size")
    rest = taken % size
    times = F.concat(F.array_repeat(F.lit(None).cast("long"), F.floor(taken / size).cast("int")),
                     F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    part = (with_taken(whole, plan).where("taken > 0").select("doc", F.explode(times).alias("words")))
    text = F.when(F.col("words").isNull(), F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("words")))
    return part.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
