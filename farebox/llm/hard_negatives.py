"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor, its positives are the vectors of its own label that score
highest with it.  The hard negatives of a positive are vectors of other labels
that score almost as high as it does.

Vectors are dealt out in slices, anchors in blocks, and each block meets each
slice.  A slice has its rows sorted by every dimension.  An anchor reads these
lists from the end that its sign in the dimension favours, and scores each row
it meets for the first time on all dimensions.  No unseen row can score more
than the values last read in the lists do, so it stops once that threshold
falls below everything that it still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import materialized

#: Vectors are scored as whole numbers of this part of one.
SCALE = 256
#: Rows of a slice: few while there are few slices, so that all tasks are busy, then up to the most.
SLICE_ROWS, MANY_SLICES, MOST_SLICE_ROWS = 4096, 64, 131_072
BLOCK_ANCHORS = 65_536
FIRST_STEP = 8


def whole_numbers(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors of equal length as a matrix of whole numbers, exact as doubles."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return np.floor(flat.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, dims)


class SortedLists:
    """The rows of a matrix in order of each of its columns."""

    def __init__(self, values: np.ndarray):
        self.values, self.order = values, np.argsort(values, axis=0, kind="stable").astype(np.int32)
        self.largest = float(np.abs(values).max(initial=0))

    def fits_doubles(self, anchor: np.ndarray) -> bool:
        return self.largest * float(np.abs(anchor).max(initial=0)) * max(len(anchor), 1) < 2 ** 53

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        if self.fits_doubles(anchor):
            return (self.values[rows] @ anchor).astype(np.int64)
        exact = [[int(v) for v in row] for row in (anchor, *self.values[rows])]
        return np.array([sum(map(int.__mul__, exact[0], row)) for row in exact[1:]], np.int64)

    def search(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows not seen before, their scores, and what an unseen row can score at most; ever further down the lists."""
        n, dims = self.values.shape
        up = anchor >= 0
        columns, seen = np.arange(dims), np.zeros(n, bool)
        depth, step, exact = 0, FIRST_STEP, self.fits_doubles(anchor)
        while depth < n:
            reach = min(n, depth + step)
            met = seen.copy()
            met[self.order[n - reach:n - depth, up]] = True
            met[self.order[depth:reach, ~up]] = True
            fresh, seen = np.flatnonzero(met & ~seen), met
            last = np.where(up, self.order[n - reach], self.order[reach - 1])
            # a threshold that is not exact stops nothing
            yield fresh, self.scores(fresh, anchor), float(self.values[last, columns] @ anchor) if exact else np.inf
            depth, step = reach, step * 4


def _kth(scores: np.ndarray, k: int) -> float:
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else -np.inf


def best_rows(lists: SortedLists, anchor: np.ndarray, useful: np.ndarray, windows: list[tuple[float, float]],
              k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, rows and scores that hold its ``k`` highest ``useful`` ones, ties included."""
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for fresh, found, threshold in lists.search(anchor):
        wanted = useful[fresh]
        rows, scores = np.append(rows, fresh[wanted]), np.append(scores, found[wanted])
        if all(threshold < max(low, _kth(scores[(scores >= low) & (scores <= high)], k)) for low, high in windows):
            break
    out = []
    for low, high in windows:
        inside = (scores >= low) & (scores <= high)
        held = inside & (scores >= _kth(scores[inside], k))
        out.append((rows[held], scores[held]))
    return out


def _first(ids: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((keys, ids, -scores))[:k]


def _meet(anchors: DataFrame, vectors: DataFrame, blocks: int, slices: int,
          search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` over each block of anchors with each slice of the vectors of the same length."""
    def dealt(rows: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return rows.withColumns({"dims": F.size("vector"), own: F.pmod(F.xxhash64("key"), F.lit(own_count)),
                                 other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1)))})

    keys = ["dims", "block", "slice"]
    return (dealt(anchors, "block", blocks, "slice", slices).groupBy(*keys)
            .cogroup(dealt(vectors, "slice", slices, "block", blocks).groupBy(*keys))
            .applyInArrow(search, schema))


def _dims(table: pa.Table) -> int:
    return table["dims"][0].as_py() if len(table) else 0


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores for the anchors among ``rows``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  A score is the inner
    product of two vectors in whole 256ths, rounded down; higher ones come
    first, ties by smaller ``vec_id``.  The negatives of a positive score at
    least ``least_percent`` of what it does and no more than it.  Rows take no
    part if any of the three is null, a component is null or not finite, or there is none.
    Vectors of different lengths do not meet.  Repeated rows count as rows of
    their own.  Scores must fit into 64 bits.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = materialized(
        rows.select(F.monotonically_increasing_id().alias("key"), "vec_id", "label", F.col("embedding").alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
               & (F.size("vector") > 0) & sound), "vectors")
    count, asked = vectors.agg(F.count("*"), F.count_if("anchor")).first()
    slices = max(1, min(-(-count // SLICE_ROWS), max(MANY_SLICES, -(-count // MOST_SLICE_ROWS))))
    blocks = max(1, -(-asked // BLOCK_ANCHORS))
    anchors, vectors = vectors.where("anchor").drop("anchor"), vectors.drop("anchor")

    def find_positives(asking: pa.Table, slice_: pa.Table) -> pa.Table:
        dims, found = _dims(asking), [[], [], [], []]
        if len(slice_) and len(asking):
            ids, keys = slice_["vec_id"].to_numpy(), slice_["key"].to_numpy()
            values = whole_numbers(slice_["vector"], dims)
            labels, own = (np.array(t["label"].to_pylist(), object) for t in (slice_, asking))
            asking_keys, wanted = asking["key"].to_numpy(), whole_numbers(asking["vector"], dims)
            for label in set(own):
                alike = np.flatnonzero(labels == label)
                lists = SortedLists(values[alike])
                for a in np.flatnonzero(own == label):
                    others = keys[alike] != asking_keys[a]
                    ((at, scores),) = best_rows(lists, wanted[a], others, [(-np.inf, np.inf)], positives)
                    first = _first(ids[alike[at]], keys[alike[at]], scores, positives)
                    for column, part in zip(found, (np.full(len(first), asking_keys[a]), ids[alike[at[first]]],
                                                    keys[alike[at[first]]], scores[first])):
                        column.append(part)
        return _table(found, ["anchor", "id", "key", "score"])

    order = [F.col("score").desc(), "id", "key"]
    near = _meet(anchors, vectors, blocks, slices, find_positives, "anchor bigint, id bigint, key bigint, score bigint")
    near = (near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order)))
            # scores below zero have no negatives; they come last, so the places of the others stay
            .where((F.col("place") <= positives) & (F.col("score") >= 0))
            .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    asking = materialized(anchors.join(near, F.col("key") == F.col("anchor")).drop("anchor"), "asking")

    def find_negatives(asking: pa.Table, slice_: pa.Table) -> pa.Table:
        dims, found = _dims(asking), [[], [], [], [], []]
        if len(slice_) and len(asking):
            ids, keys = slice_["vec_id"].to_numpy(), slice_["key"].to_numpy()
            lists, wanted = SortedLists(whole_numbers(slice_["vector"], dims)), whole_numbers(asking["vector"], dims)
            labels = np.array(slice_["label"].to_pylist(), object)
            for key, label, vector, near in zip(asking["key"].to_pylist(), asking["label"].to_pylist(), wanted,
                                                asking["positives"].to_pylist()):
                windows = [(-(-p["score"] * least_percent // 100), p["score"]) for p in near]
                for p, (at, scores) in zip(near, best_rows(lists, vector, labels != label, windows, negatives)):
                    first = _first(ids[at], keys[at], scores, negatives)
                    for column, part in zip(found, (np.full(len(first), key), np.full(len(first), p["place"]),
                                                    ids[at[first]], keys[at[first]], scores[first])):
                        column.append(part)
        return _table(found, ["anchor", "place", "id", "key", "score"])

    hard = _meet(asking, vectors, blocks, slices, find_negatives,
                 "anchor bigint, place bigint, id bigint, key bigint, score bigint")
    hard = (hard.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "place").orderBy(*order)))
            .where(F.col("rank") <= negatives))
    positive = F.element_at("positives", F.col("place").cast("int"))
    return (hard.select("anchor", "place", "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score"))
            .join(asking.select("key", F.col("vec_id").alias("anchor_id"), "positives"), F.col("anchor") == F.col("key"))
            .select("anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    "negative_id", positive["score"].alias("positive_score"), "negative_score"))


def _table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64), pa.int64())
                     for n, c in zip(names, columns)})
