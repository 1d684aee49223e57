"""Near-duplicate vectors by spherical-cap filters.

Directions are sums of one code word from each half of a rotated space, so a
vector finds all directions it is close to from two short lists of scores.
Vectors that share a direction are compared in double precision.  The more
vectors there are, the narrower the directions, and the more often two similar
vectors share none.  Several independent codes make up for that: so many are
drawn that two vectors with the wanted cosine meet with a chance of ``RECALL``,
whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.storage import materialized

COSINE = 0.9
#: Chance that two vectors with exactly the wanted cosine are compared; for closer ones it is higher.
RECALL = 0.999
#: Directions of one code that a vector is close to, on average.
DIRECTIONS = 10
#: Pairs of random vectors that show how often a code misses one.
TRIALS = 500
#: Shorter vectors are filled up with zeros, as halves of very few dimensions have too few directions.
LEAST_SIZE = 16
#: Vectors that share a direction by chance, on average.
CHANCE = 100
#: Members of a direction that are compared at once; larger groups are compared block by block.
BLOCK = 2000


def _least_cosine(size: int, share: float) -> float:
    """The cosine with a fixed direction that this share of all directions in ``size`` dimensions exceeds."""
    cosines = np.linspace(1, 0, 200_001)
    above = np.cumsum((1 - cosines ** 2) ** ((size - 3) / 2))
    return float(np.interp(share, above / above[-1] / 2, cosines))


def _pairs(size: int, cosine: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at the given cosine."""
    one, other = rng.normal(size=(2, TRIALS, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + math.sqrt(1 - cosine ** 2) * other


class CapFilters:
    """Random product codes for ``size`` dimensions, fitted to the number of vectors and the wanted cosine."""

    def __init__(self, size: int, rows: int, cosine: float = COSINE, seed: int = 5):
        rng = np.random.default_rng(seed)
        space = max(size, LEAST_SIZE)
        share = min(0.1, CHANCE / max(rows, 1))
        self.words = max(4, math.ceil(math.sqrt(DIRECTIONS / share)))
        # a direction is the sum of two unit vectors at right angles
        self.least = _least_cosine(space, share) * math.sqrt(2)
        self.codes: list[tuple[np.ndarray, np.ndarray]] = []
        missed = 1.0
        while missed > 1 - RECALL:
            code = self._code(space, rng)
            one, other = (self._near(x, code) for x in _pairs(space, min(cosine, 1.0), rng))
            apart = sum(not np.intersect1d(a, b, assume_unique=True).size for a, b in zip(one, other))
            missed *= (apart + 1) / (TRIALS + 2)
            self.codes.append((code[0][:size], code[1][:size]))

    def _code(self, space: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """The code words of both halves of a randomly rotated space, one in each column."""
        rotation = np.linalg.qr(rng.normal(size=(space, space)))[0]
        halves = []
        for axes in (rotation[:, :space // 2], rotation[:, space // 2:]):
            words = rng.normal(size=(axes.shape[1], self.words))
            halves.append(axes @ (words / np.linalg.norm(words, axis=0)))
        return halves[0], halves[1]

    def _near(self, vectors: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        left, right = vectors @ code[0], vectors @ code[1]
        order = np.argsort(-right, axis=1)
        out = []
        for a, b, by in zip(left, right, order):
            counts = np.searchsorted(-b[by], a - self.least, "right")
            first = np.repeat(np.arange(len(a)), counts)
            second = by[np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)]
            found = np.append(first * self.words + second, int(a.argmax()) * self.words + int(b.argmax()))
            out.append(np.unique(found))
        return out

    def near(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The sorted directions that each unit vector is close to; always the closest one of each code."""
        found = [self._near(vectors, code) for code in self.codes]
        return [np.concatenate([x + k * self.words ** 2 for k, x in enumerate(own)]) for own in zip(*found)]


def _distinct(vectors: DataFrame) -> DataFrame:
    """One row for each different usable vector: its smallest id, how often it is there, and its numbers."""
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    values = F.transform("embedding", lambda x: x.cast("double"))
    return (usable.select("vec_id", values.alias("vector")).groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select("first_id", "copies", "vector"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """For a block of vectors near one direction: how many links each has, and the smallest vector it leads to.

    A link is counted only at the lowest direction that both vectors are near.
    """
    group = group.combine_chunks()
    ids, copies = group["first_id"].to_numpy(), group["copies"].to_numpy()
    direction, left, right = (group[c][0].as_py() for c in ("direction", "low", "high"))
    vectors = _unit(np.array(group["vector"].combine_chunks().flatten()).reshape(len(ids), -1))
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if left != right:  # two blocks: pairs within one are compared elsewhere
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None]
    some = np.flatnonzero(linked.any(1))
    linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
    least = np.where(linked, ids[None], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
    root = np.minimum(ids, least)
    while len(ids):
        moved = np.minimum(root, np.where(linked, root[None], np.iinfo(np.int64).max).min(1))
        if (moved == root).all():
            break
        root = moved
    lists = [np.array(x.as_py()) for x in group["directions"].take(some)]
    lists = [x[x < direction] for x in lists]
    flat = np.concatenate([*lists, np.zeros(0, np.int64)])
    names, place = np.unique(flat, return_inverse=True)
    near = np.zeros((len(ids), len(names)), np.float32)
    near[np.repeat(np.arange(len(ids)), [len(x) for x in lists]), place] = 1
    links = np.where(linked & (near @ near.T < 0.5), copies[None], 0).sum(1)
    return pa.table({"first_id": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64()),
                     "root": pa.array(root, pa.int64())})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Rows are linked when the cosine of their vectors is at least ``cosine``.
    Vectors that are null, zero, or hold null or non-finite numbers are linked
    with nothing; vectors of different sizes neither.  Equal vectors are looked
    at once, with the number of their copies.
    """
    distinct = materialized(_distinct(vectors), "vectors")
    total = distinct.count()
    sizes = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    codes = {size: CapFilters(size, total, cosine) for size in sizes}
    shared = vectors.sparkSession.sparkContext.broadcast(codes)

    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                rows = _unit(np.array(part.column(2).flatten()).reshape(part.num_rows, size))
                near = [x for i in range(0, len(rows), 1000) for x in shared.value[size].near(rows[i:i + 1000])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(near, pa.list_(pa.int64()))],
                                                 [*part.schema.names, "directions"])

    near = materialized(distinct.mapInArrow(
        directions, "first_id bigint, copies bigint, vector array<double>, directions array<bigint>"), "directions")
    size = F.size("vector").alias("dimensions")
    spread = near.select("*", size, F.explode("directions").alias("direction"))
    blocks = (near.select(size, F.explode("directions").alias("direction")).groupBy("dimensions", "direction")
              .count().where("count > 1")
              .select("dimensions", "direction", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    pairs = (spread.join(blocks, ["dimensions", "direction"])
             .withColumn("block", F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = materialized(
        pairs.groupBy("dimensions", "direction", "low", "high")
        .applyInArrow(lambda group: _compare(group, cosine), "first_id bigint, links bigint, root bigint"), "compared")
    joined = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "first_id", "left").join(joined, F.col("first_id") == F.col("node"), "left")
               .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id")))
    values = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.select("vec_id", values.alias("vector")).join(classes, F.col("vector") == F.col("same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
