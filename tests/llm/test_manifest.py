"""The Merkle manifest against a plain recursive construction, on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from farebox.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The top of ``nodes`` and the siblings on the way up from each."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            way += [n for i, n in enumerate(nodes) if i // 2 == place // 2 and i != place]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], ways


def expected(rows):
    """(leaf, subroot, root, digest of siblings) for each row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    found, tops = [], []
    for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in groups[lang])
        leaves = [leaf for *_, leaf in leaves]
        top, ways = tree(leaves)
        found.append((leaves, top, ways))
        tops.append(top)
    root, above = tree(tops)
    return sorted((leaf, top, root, digest(*way, *up)) for (leaves, top, ways), up in zip(found, above)
                  for leaf, way in zip(leaves, ways))


def made_rows(count, seed=1):
    rng = random.Random(seed)
    return [(i, rng.choice(["en"] * 9 + ["de", "é", "", None]), f"text {rng.random()}") for i in range(count)]


@pytest.mark.parametrize("rows", [
    made_rows(1), made_rows(37), [(1, "a", "x"), (2, "b", None)],
    [(1, None, None), (None, None, None), (1, None, None), (None, "a", ""), (5, "a", "y" * 100_000), (5, "a", "z")],
], ids=["one", "some", "two groups", "nulls and repeats"])
def test_manifest_equals_the_plain_tree(spark, monkeypatch, rows):
    for name, value in {"LEVELS": 1, "DIGITS": 2, "BASE": 2, "BLOCK": 4}.items():  # several tiers of blocks
        monkeypatch.setattr(manifest, name, value)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3)
    # columns whose names the operator uses itself
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(*COLUMNS).alias("leaf"), F.lit(1).alias("rank"),
                         F.lit("x").alias("root"), F.lit("y").alias("hash"), F.lit(None).alias("part"))
    proved = manifest.with_proofs(leaves, "lang", "doc_id")
    assert proved.columns == ["doc_id", "lang", "leaf", "rank", "hash", "part", "subroot", "root", "path"]
    found = proved.select("leaf", "subroot", "root", manifest.siblings_digest(F.col("path")),
                          manifest.folded(F.col("leaf"), F.col("path")) == F.col("root"),
                          manifest.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r[4] and not r[5] for r in found)


def test_blocks_of_usual_height(spark):
    rows = made_rows(3000, seed=2)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(5)
    proved = manifest.with_proofs(docs.select("doc_id", "lang", manifest.leaf_digest(*COLUMNS).alias("leaf")), "lang", "doc_id")
    found = proved.select("leaf", "subroot", "root", manifest.siblings_digest(F.col("path"))).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "doc_id bigint, lang string, leaf string")
    assert manifest.with_proofs(leaves, "lang", "doc_id").count() == 0
