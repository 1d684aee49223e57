"""Hard negatives against a plain search over all pairs, on small made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from farebox.llm import hard_negatives as hn


def expected(rows, k=5):
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v, label) in enumerate(sound):
        if i % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), j, other) for m, (j, w, other) in enumerate(sound)
                        if m != n and len(v) == len(w))
        for positive, j, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive][:k]
            out += [(i, j, rank, other, -positive, -score) for rank, (score, other, _) in enumerate(near, 1)]
    return sorted(out)


def vectors(rng, count, dims=6, labels=3, digits=None):
    def value():
        x = rng.gauss(0, 0.4)
        return x if digits is None else round(x, digits)
    return [(i, [value() for _ in range(dims)], rng.randrange(labels)) for i in range(count)]


def odd_rows():
    rng = random.Random(3)
    rows = vectors(rng, 60, digits=0)  # many ties and zero vectors
    return rows + rows[:12] + [
        (None, [0.1] * 6, 1), (200, None, 1), (210, [0.1] * 6, None), (220, [0.1] * 5 + [None], 1),
        (230, [0.1] * 5 + [math.nan], 1), (240, [math.inf] + [0.1] * 5, 1), (250, [0.5, 0.5], 1), (251, [0.5, 0.4], 1),
        (252, [0.5, 0.4], 2), (260, [], 1), (261, [], 2), (270, [3e6] * 6, 1), (271, [2.9e6] * 6, 1), (272, [2.8e6] * 6, 0)]


@pytest.mark.parametrize("rows", [vectors(random.Random(1), 400), odd_rows(), []], ids=["usual", "odd", "none"])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, rows):
    for name, value in {"SLICE_ROWS": 90, "BLOCK_ANCHORS": 15, "FIRST_STEP": 2}.items():
        monkeypatch.setattr(hn, name, value)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3)
    table = table.withColumns({"key": F.lit("x"), "anchor": F.lit(None), "score": F.lit(1)})  # names used inside
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_search_stops_before_the_end_of_the_lists(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    values = np.floor(rng.normal(size=(5000, 3)) * 256)
    anchor = np.array([300.0, -200.0, 0.0])
    read = 0
    for fresh, _, threshold in hn.SortedLists(values).search(anchor):
        read += len(fresh)
        unseen_most = threshold
        if read > 500:
            break
    assert read < 5000
    scores = np.sort(values @ anchor)[::-1]
    assert scores[read:].max(initial=-np.inf) <= unseen_most
