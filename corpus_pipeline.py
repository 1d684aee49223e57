"""From raw documents to encoded training text, in five stages.

Each stage works on the whole output of the one before it, which is written as
Parquet in between.  ``run`` takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, jaccard_join, language, mixture, toxicity
from farebox.llm.queries import CATEGORIES, table, toxicity_labels
from farebox.llm.storage import materialized, scratch

#: A text that resembles no language more than this is not in any of them.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without text, without letters, or in no language that ``lang`` names.

    If ``lang`` names none, all with letters stay.
    """
    net = language.train(docs)
    if net is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    judged = language.identify(docs, net)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(
        *docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not; none if no label says what is toxic."""
    chain = toxicity.train(docs, toxicity_labels(spark, sf_dir), CATEGORIES)
    return toxicity.judge_toxicity(docs, chain).where("p_toxic <= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of each group of near-duplicates.

    Ids may be missing or repeated, so rows are named by id and text together,
    missing ids last.  Of rows that are alike in both, one stays.
    """
    columns = [F.col(c) for c in docs.columns]
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    with scratch() as kept:
        groups = jaccard_join.near_duplicates(docs.select(name.alias("doc_id"), "text"))
        first = kept(groups.where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(F.count("*").alias("rows"))
                     .select(F.struct("doc_id", "rows").alias("first of group")), "first-of-groups")
    chosen = docs.join(first, F.col("first of group.doc_id") == name)
    once = F.col("first of group.rows") == 1
    repeated = chosen.where(~once).groupBy("first of group").agg(F.min(F.struct(*columns)).alias("row"))
    return chosen.where(once).select(*columns).union(repeated.select("row.*"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source as often as its weight asks for."""
    with scratch() as kept:
        plan = kept(mixture.plan_mix(materialized(mixture.sized(docs), "mix-sizes")), "mix-plan")
    return mixture.mix_documents(docs, plan)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text that they decode to."""
    coded = bpe.encode_texts(docs, bpe.vocabulary_path())
    return coded.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded mix."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
