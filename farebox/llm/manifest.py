"""Merkle manifest of a dataset: a digest for the whole, and a proof for every row.

Rows are leaves, ranked within their group.  The digits of a rank name the way
from the top of the tree to the leaf.  Grouping by all digits but the last nests
the leaves of one small tree in its top, grouping by all but the last two nests
those tops in theirs, and so on, up to the top of a block of bounded size.
The tops of the blocks are the leaves of the next tier.  Down again, each block
gets the way from its top to the root as one more row of its group, and its
nested children unfold into rows that know the siblings they passed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import materialized

#: Nodes under one parent.
FANOUT = 2
#: Levels of the tree that one digit of a rank stands for, and digits within a block: 1,024 leaves at most.
LEVELS = 5
DIGITS = 2
BASE = FANOUT ** LEVELS
BLOCK = BASE ** DIGITS
_STEP = "struct<before:string,after:string>"


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put one after the other."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """A digest of values that differs if any of them does, nulls and empty texts told apart."""
    def framed(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(framed, columns))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(path: Column) -> Column:
    """A digest of the siblings on the way up, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def _ranked(nodes: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Adds ``rank`` within ``part``, from 0, and ``size``, the rows of the part.

    Rows are sorted by ranges, so a part of any size is spread over many tasks;
    only the counts of each task's rows are summed up in order.
    """
    placed = materialized(nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
                          .withColumn("at", F.monotonically_increasing_id()), "ranked")
    task, whole = F.shiftright("at", 33).alias("task"), Window.partitionBy("part")
    runs = (placed.groupBy("part", task).agg(F.min("at").alias("first"), F.count("*").alias("many"))
            .withColumn("size", F.sum("many").over(whole))
            .withColumn("shift", F.sum("many").over(whole.orderBy("task")) - F.col("many") - F.col("first")))
    return (placed.withColumn("task", task).join(runs.select("part", "task", "size", "shift"), ["part", "task"])
            .select(*nodes.columns, (F.col("at") + F.col("shift")).alias("rank"), "size"))


def _levels_up(hashes: Column, size: Column, digit: int) -> Column:
    """The nodes of ``LEVELS`` levels over ``hashes``, lowest first, and the top.

    A node that is the only one left of its part, of ``size`` leaves, stays as it is.
    """
    def next_level(levels: Column, level: Column) -> Column:
        nodes = F.element_at(levels, -1)
        parents = F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT)), lambda i: F.sha2(
            F.array_join(F.slice(nodes, i, F.lit(FANOUT)), "").cast("binary"), 256))
        return F.concat(levels, F.array(F.when(_several(size, level), parents).otherwise(nodes)))
    return F.aggregate(_level_numbers(digit), F.array(hashes), next_level)


def _level_numbers(digit: int) -> Column:
    return F.sequence(F.lit(digit * LEVELS), F.lit((digit + 1) * LEVELS - 1))


def _several(size: Column, level: Column) -> Column:
    """Whether a part of ``size`` leaves has more than one node at ``level``."""
    return size > F.pow(F.lit(float(FANOUT)), level)


def _steps(levels: Column, place: Column, size: Column, digit: int) -> Column:
    """The siblings of node ``place`` and of those above it, in order, up to the top of ``levels``."""
    def step(level: Column, above: Column) -> Column:
        nodes, own = levels[above], F.floor(place / F.pow(F.lit(float(FANOUT)), above)).cast("int")
        earlier = own % FANOUT
        return F.when(_several(size, level), F.struct(
            F.array_join(F.slice(nodes, own - earlier + 1, earlier), "").alias("before"),
            F.array_join(F.slice(nodes, own + 2, FANOUT - 1 - earlier), "").alias("after")))
    return F.filter(F.transform(_level_numbers(digit), step), lambda s: s.isNotNull())


def _rolled_up(nodes: DataFrame, carried: Sequence[str] = (), above: DataFrame | None = None) -> DataFrame:
    """One row for each block of ``nodes``: its top ``hash``, and with ``carried`` columns its nested ``children``.

    ``above`` has rows ``part``, ``block`` and ``way``; the way ends up in the row of its block.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    rows = nodes.select("part", F.floor(F.col("rank") / BLOCK).alias("block"), "size", "hash", *carried,
                        *[(F.floor(F.col("rank") / BASE ** i) % BASE).cast("int").alias(d) for i, d in enumerate(digits)])
    way = []
    if above is not None:
        zeros = [F.lit(0).alias(d) for d in digits]
        rows = rows.unionByName(above.select("part", "block", "way", *zeros), allowMissingColumns=True)
        way = [F.first("way", ignorenulls=True).alias("way")]
    rows, nested = rows.repartition("part", "block"), list(carried)
    for i, digit in enumerate(digits):
        child = F.when(F.col("hash").isNotNull(), F.struct(digit, "hash", *nested))
        rows = (rows.groupBy("part", "block", *digits[i + 1:])
                .agg(F.sort_array(F.collect_list(child)).alias("children"), F.max("size").alias("size"), *way)
                .withColumn("levels", _levels_up(F.col("children.hash"), F.col("size"), i))
                .withColumn("hash", F.element_at("levels", -1)[0]))
        nested = ["children", "levels"] if carried else []
    return rows


def _unfolded(blocks: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The nodes nested in ``blocks``, each with its ``path`` of siblings up to the root."""
    rows = blocks.withColumn("path", F.col("way.path"))
    for i in reversed(range(DIGITS)):
        inner = ["hash", *(["children", "levels"] if i else carried)]

        def child(node: Column, place: Column) -> Column:
            path = F.concat(_steps(F.col("levels"), place, F.col("size"), i), F.col("path"))
            return F.struct(path.alias("path"), *[node[c].alias(c) for c in inner])

        rows = rows.select("part", "size", "way", F.inline(F.transform("children", child)))
    return rows


def _tree(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of a forest with a tree for each part, from ``nodes`` to the single tops."""
    tiers = [nodes]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = _rolled_up(tiers[-1]).select(
            "part", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash")
        tiers.append(materialized(tops, "tops"))
    return tiers


def _ways_down(tiers: list[DataFrame], ways: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The lowest tier with the ``way`` and ``path`` of each node, from the ``ways`` (``part``, ``way``) of the tops."""
    above = ways.withColumn("block", F.lit(0).cast("bigint"))
    for tier in reversed(tiers[1:-1]):
        nodes = _unfolded(_rolled_up(tier, ["rank"], above), ["rank"])
        above = materialized(nodes.select("part", F.col("rank").alias("block"),
                                          F.struct("path", "way.subroot", "way.root").alias("way")), "ways")
    return _unfolded(_rolled_up(tiers[0], carried, above), carried)


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings on the way from the leaf to the root.

    Leaves of a ``group`` stand in order of the column ``order``, nulls first
    and ties by digest.  Two nodes in a row become the digest of both, a last
    one alone that of itself, until one is left: the group's subroot.  Subroots
    in order of their groups, null first and texts by their bytes, become the
    root in the same way.  Repeated rows are leaves of their own.  A table
    without rows has no root and gives no rows.  Columns named like the new
    ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = leaves.select(named.alias("part"), F.col(leaf).alias("hash"), F.struct(*kept).alias("item"))
    nodes = materialized(nodes, "digests")  # ranking reads its rows twice, which are not to be made twice
    lower = _tree(materialized(_ranked(nodes, [F.col("item")[order], "hash"]), "leaves"))
    groups = lower[-1].select(F.lit("").alias("part"), "hash", F.struct(F.col("part").alias("named")).alias("item"))
    upper = _tree(materialized(_ranked(groups, ["item"]), "subroots"))
    nothing = F.array().cast(f"array<{_STEP}>").alias("path")
    top = upper[-1].select("part", F.struct(nothing, F.lit("").alias("subroot"), F.col("hash").alias("root")).alias("way"))
    ways = materialized(_ways_down(upper, top, ["item"]).select(
        F.col("item.named").alias("part"), F.struct("path", F.col("hash").alias("subroot"), "way.root").alias("way")), "ways")
    return _ways_down(lower, ways, ["item"]).select(
        *[F.col("item")[c].alias(c) for c in kept], "way.subroot", "way.root", "path")
