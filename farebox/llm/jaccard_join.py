"""Near-duplicate texts by the Jaccard similarity of their word shingles.

PartEnum signatures find the candidates.  Sets are banded by size; a set that
can have similar ones in the next band is in that one too.  For each band the
hash domain is cut into more parts than two similar sets can differ in
elements, so one part at least is the same in both; a set's signatures are its
first filled parts, one more than it can differ in from a similar set.  The few
sets that fill too few parts give single elements too, as many as two similar
sets cannot all miss.  Similar sets therefore always share a signature, and
each pair is then verified on the whole sets.

Passages that many texts share make signatures that many sets share.  So sets
that share any are looked at again, with the parts that were common put last:
any order of the parts finds all similar sets if it is the same for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.shingles import mixed, shingle_sets
from farebox.llm.storage import materialized, scratch, small_batches

WORDS = 5
PERCENT = 80
#: Different members that the sets of a group of signatures are compared with first.
FIRST_PIVOTS = 8
#: Members of a signature that are compared with all others in the next round, and how much more in each later one.
PIVOTS, MORE = 16, 16
#: Sets that share a signature which is taken last when they are looked at again.
COMMON = 4
#: Bits of the filters that spare reading sets without a candidate.
FILTER_BITS = 1 << 25
SKETCH_BITS = 512
_PART_BITS = 32768  # bits in one value of Spark's bitmap functions


class BitFilter:
    """A bitmap of hashed numbers whose size does not grow with the data; it may know too many, never too few."""

    def __init__(self, numbers: DataFrame):
        """From the one column of ``numbers``; the bits are set on the executors."""
        bit = F.pmod(F.col(numbers.columns[0]), F.lit(FILTER_BITS))
        parts = (numbers.select(bit.alias("bit"))
                 .groupBy(F.floor(F.col("bit") / _PART_BITS).cast("int").alias("part"))
                 .agg(F.bitmap_construct_agg((F.col("bit") % _PART_BITS).cast("long")).alias("bits")).collect())
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for part, bits in parts:
            self.bits[part * _PART_BITS // 8:(part + 1) * _PART_BITS // 8] = np.frombuffer(bits, np.uint8)

    def knows(self, numbers: np.ndarray) -> np.ndarray:
        bit = numbers.view(np.uint64) % np.uint64(FILTER_BITS)
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def signatures(elements: np.ndarray, percent: int, common: BitFilter | None = None) -> np.ndarray:
    """The signatures of a sorted set of hashes; those of ``common`` parts are taken last."""
    size, found = len(elements), []
    own, largest = size.bit_length(), size * 100 // percent  # the largest set that can be similar
    for band in (own, own + 1):
        limit = (1 << band) - 1
        if band > own and largest < 1 << own:
            break
        differ = (size + min(largest, limit)) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # similar sets are equal
        salt = np.uint64(band * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        parts = np.uint64(2 * limit * (100 - percent) // (100 + percent) * 5 // 4 + 3)
        part = (elements >> np.uint64(32)) * parts >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        if common is None and len(starts) > differ + 1:
            part, starts = part[:starts[differ + 1]], starts[:differ + 1]
        filled = mixed(np.add.reduceat(elements[:len(part)], starts) + part[starts] + salt)
        if len(filled) > differ + 1:
            filled = filled[np.argsort(common.knows(filled), kind="stable")[:differ + 1]]
        found.append(filled)
        if len(filled) <= differ:
            some = size - -(-percent * size // 100) + 1
            found.append(mixed(elements[:some] ^ ~salt))
    return np.concatenate(found) if found else elements[:0]


def _set_id(elements: np.ndarray) -> int:
    return int(mixed(elements.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _new_sets(batches: Iterator[pa.RecordBatch], words: int,
              wanted: BitFilter | None = None) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The (wanted) sets that this task has not met, so that copies cost nothing further on."""
    met: set[int] = set()
    for batch in batches:
        fresh = []
        for elements in shingle_sets(batch.column(0), words):
            if len(elements) and (key := _set_id(elements)) not in met:
                met.add(key)
                if wanted and not wanted.knows(np.array([key]))[0]:
                    continue
                fresh.append((key, elements))
                if len(fresh) == 500:
                    yield fresh
                    fresh = []
        if len(met) > 1_000_000:
            met.clear()
        yield fresh


def text_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Adds ``n_shingles`` and ``set_id``, equal for equal sets, to the ids in ``docs`` (``doc_id``, ``text``)."""
    def rows(batches):
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in shingle_sets(batch.column(1), words)]
            n, ids = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(rows, f"doc_id {kind}, n_shingles bigint, set_id bigint")


def _members(docs: DataFrame, words: int, percent: int, wanted: BitFilter | None = None,
             common: BitFilter | None = None) -> DataFrame:
    """``signature``, ``set_id``, one such id as ``pivot`` and the number of rows, where sets share a signature."""
    filters = docs.sparkSession.sparkContext.broadcast((wanted, common))

    def rows(batches):
        wanted, common = filters.value
        for fresh in _new_sets(batches, words, wanted):
            if not fresh:
                continue
            found = [signatures(elements, percent, common) for _, elements in fresh]
            ids = np.repeat(np.array([key for key, _ in fresh], np.int64), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], ["signature", "set_id"])

    group = Window.partitionBy("signature")
    # sets that share many signatures get a few different pivots, the same in many signatures
    order = F.xxhash64("set_id", F.pmod("signature", F.lit(FIRST_PIVOTS)))
    return (small_batches(docs.select("text")).mapInArrow(rows, "signature bigint, set_id bigint")
            .withColumn("pivot", F.min(F.struct(order.alias("order"), "set_id")).over(group)["set_id"])
            .withColumn("low", F.min("set_id").over(group)).withColumn("high", F.max("set_id").over(group))
            .withColumn("many", F.count("*").over(group))
            .where("low < high").select("signature", "set_id", "pivot", "many").distinct())


def _sketch(elements: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` classes of elements, whether their number is odd.

    Two sets differ in as many elements as in bits, or more.
    """
    odd = np.bincount((elements % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _read_sets(docs: DataFrame, ids: DataFrame, words: int, column: str, made) -> DataFrame:
    """``set_id``, ``n`` and what ``made`` gives for the sets in ``ids`` (and a few more), from the texts."""
    wanted = docs.sparkSession.sparkContext.broadcast(BitFilter(ids))

    def rows(batches):
        for kept in _new_sets(batches, words, wanted.value):
            if kept:
                values = [made(elements).view(np.int64) for _, elements in kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for key, _ in kept], pa.int64()), pa.array([len(e) for _, e in kept], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()),
                                              pa.array(np.concatenate(values)))], ["set_id", "n", column])

    return (small_batches(docs.select("text")).mapInArrow(rows, f"set_id bigint, n bigint, {column} array<bigint>")
            .dropDuplicates(["set_id"]))


def _sided(sets: DataFrame, side: str) -> DataFrame:
    return sets.select(*[F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in sets.columns])


def _may_be_similar(percent: int) -> Column:
    """False for sets ``a`` and ``b`` that differ too much by size or sketch."""
    differ = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i))))
                  for i in range(SKETCH_BITS // 64)), F.lit(0))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    return ((F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
            & (differ * (100 + percent) <= (n_a + n_b) * (100 - percent)))


def _links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, compared element by element."""
    with scratch() as kept:
        ids = pairs.select("a").union(pairs.select("b"))
        elements = materialized(_read_sets(docs, ids, words, "elements", lambda e: e), "elements")
        shared = F.size(F.array_intersect("elements_a", "elements_b"))
        return kept(pairs.join(_sided(elements, "a"), "a").join(_sided(elements, "b"), "b")
                    .where(shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b"), "links")


def set_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``node`` and ``component`` for each set that is similar to another one.

    Members of a signature are first compared with one of them.  As that is not
    the same one in all signatures, each set meets several others, which joins
    most copies.  Then members of different components are compared, rarer
    components first: a few members with all others in the first round, more in
    each later one, until the members left of every signature are in one
    component.  Sketches spare most comparisons.  No link between components is
    missed.
    """
    group = Window.partitionBy("signature")
    with scratch() as kept:
        sharing = materialized(_members(docs, words, percent), "members")
        members = kept(_members(docs, words, percent, BitFilter(sharing.select("set_id")),
                                BitFilter(sharing.where(F.col("many") >= COMMON).select("signature"))), "members")
    sketches = materialized(_read_sets(docs, members.select("set_id"), words, "sketch", _sketch), "sketches")
    pairs = (members.where("set_id != pivot")
             .select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct()
             .join(_sided(sketches, "a"), "a").join(_sided(sketches, "b"), "b")
             .where(_may_be_similar(percent)).select("a", "b"))
    links = _links(docs, materialized(pairs, "pairs"), words, percent)
    joined = connected_components(links)

    def with_component(rows: DataFrame) -> DataFrame:
        return (rows.join(joined, F.col("set_id") == F.col("node"), "left")
                .withColumn("component", F.coalesce("component", "set_id")).drop("node"))

    def mixed_only(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("first", F.min("component").over(group)).withColumn("last", F.max("component").over(group))
                .where("first < last").drop("first", "last"))

    ranked = (mixed_only(with_component(members.select("signature", "set_id")))
              .withColumn("many", F.count("*").over(Window.partitionBy("signature", "component")))
              .withColumn("rank", F.row_number().over(group.orderBy("many", "component", "set_id")))
              .select("signature", "set_id", "rank"))
    ranked = materialized(ranked.join(sketches, "set_id"), "ranked")
    done, pivots = 0, PIVOTS
    while True:
        left = materialized(mixed_only(with_component(ranked.where(F.col("rank") > done))), "open")
        if left.isEmpty():
            return joined
        sides = [left.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in left.columns if c != "signature"])
                 for side in "ab"]
        pairs = (sides[0].where(F.col("rank_a") <= done + pivots).join(sides[1], "signature")
                 .where((F.col("rank_b") > F.col("rank_a")) & (F.col("component_a") != F.col("component_b"))
                        & _may_be_similar(percent))
                 .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")))
        pairs = materialized(pairs.distinct(), "pairs")
        found = None if pairs.isEmpty() else _links(docs, pairs, words, percent)
        if found is not None and not found.isEmpty():
            links = links.union(found)
            joined = connected_components(links)
        done, pivots = done + pivots, pivots * MORE


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of distinct shingles of ``words``
    words are at least ``percent`` per cent similar; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  A text with fewer words is one
    shingle.  A null or blank text has none and is linked with nothing.
    """
    with scratch() as kept:
        sets = materialized(text_sets(docs, words), "sets")
        firsts = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
        joined = set_components(docs, words, percent)
        linked = joined.join(firsts, F.col("node") == F.col("set_id")).select("set_id", "component", "first_id")
        lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest"))
        linked = linked.join(lowest, "component").select(F.col("set_id").alias("node"), "lowest")
        classes = (firsts.join(linked, F.col("set_id") == F.col("node"), "left")
                   .select(F.col("set_id").alias("class"), F.coalesce("lowest", "first_id").alias("component_id")))
        return kept(sets.join(classes, (F.col("set_id") == F.col("class")) & (F.col("n_shingles") > 0), "left")
                    .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
