"""The corpus operators applied to whole tables, one function for each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (bpe, cap_filters, jaccard_join, language, mixture, packing, personal_data, sampling,
                         toxicity, url_filter)
from farebox.llm.storage import materialized

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Toxic texts are often of low quality too, so that is predicted first.
CATEGORIES = ["low_quality", "toxic"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sized = materialized(mixture.sized(table(spark, root, "documents")), "mix-sizes")
    plan = materialized(mixture.plan_mix(sized), "mix-plan")
    return mixture.with_taken(sized, plan).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that has not seen a fifth of them."""
    docs = table(spark, root, "documents")
    learned = sampling.for_learning(F.col("doc_id"))
    net = language.train(docs.where(learned))
    return language.identify(docs.select("doc_id", "text", (~learned).alias("held_out")), net, ["doc_id", "held_out"])


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by rules on its url."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES, keep=["page_id"])


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return cap_filters.near_vectors(table(spark, root, "embeddings"))


def _hex(data: Column) -> Column:
    return F.sha2(data, 256)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every encoded document and of what it decodes to."""
    coded = bpe.encode_texts(table(spark, root, "documents"), bpe.vocabulary_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        _hex(F.col("ids")).alias("ids_sha256"), _hex(F.col("decoded")).alias("decoded_sha256"))


def toxicity_labels(spark: SparkSession, root: str) -> DataFrame:
    """``labels`` with the categories that the chain predicts."""
    return table(spark, root, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxic"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of low quality and that it is toxic.

    The fifth of the documents that ``held_out`` marks is not learned from.
    Without labels every chance is one half, which makes no document toxic.
    """
    docs = table(spark, root, "documents")
    learned = sampling.for_learning(F.col("doc_id"))
    chain = toxicity.train(docs, toxicity_labels(spark, root).where(learned), CATEGORIES)
    judged = toxicity.judge_toxicity(docs.select("doc_id", "text", (~learned).alias("held_out")), chain,
                                     ["doc_id", "held_out"])
    return judged.withColumn("toxic", F.col("p_toxic") > 0.5)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of 2,048 token ids, ready for training."""
    return packing.pack_documents(table(spark, root, "documents"), bpe.vocabulary_path())


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data.

    ``n_<kind>`` and ``base_sha256`` are of what patterns find; ``spans`` also
    has what the learnt field adds, ``n_added`` of them.
    """
    docs = table(spark, root, "documents")
    judged = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.train(docs), ["doc_id"])
    found, added = F.col("found"), F.col("added")
    return judged.select(
        "doc_id", *[personal_data.counted(found, k).alias(f"n_{k}") for k in personal_data.KINDS],
        _hex(personal_data.written(found).cast("binary")).alias("base_sha256"),
        personal_data.written(F.concat(found, added)).alias("spans"), F.size(added).cast("long").alias("n_added"))
