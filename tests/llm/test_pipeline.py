"""Stages of the corpus pipeline on small made-up rows."""

import os
import random

import corpus_pipeline
from farebox.llm import bpe
from farebox.session import shared_dir


def words(rng, count):
    return " ".join(f"w{rng.randrange(400)}" for _ in range(count))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(1)
    a, b, c, d, e = (words(rng, 40) for _ in range(5))
    rows = [(7, a), (1, a), (1, a), (None, b), (None, b), (2, c), (2, a), (None, d), (3, d), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == ["doc_id", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (None, e)], key=str)


def test_missing_labels_drop_no_clean_document(spark, tmp_path):
    rng = random.Random(2)
    # "badword" stands for an insult
    docs = spark.createDataFrame([(i, words(rng, 30) + " badword" * (i % 4 == 0)) for i in range(400)],
                                 "doc_id bigint, text string")
    kept = {}
    for name, rows in {"none": [], "no quality": [(i, None, int(i % 4 == 0)) for i in range(400)]}.items():
        spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        kept[name] = {r.doc_id for r in corpus_pipeline.not_toxic(spark, docs, f"{tmp_path}/{name}").collect()}
    assert kept == {"none": set(range(400)), "no quality": {i for i in range(400) if i % 4}}


def test_without_languages_all_texts_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 34", None), (4, "", None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_mixed_sources_meet_their_targets(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, words(rng, 20), "ab"[i % 2]) for i in range(200)],
                                 "doc_id bigint, text string, source string")
    taken = {"a": 0, "b": 0}
    for row in corpus_pipeline.mixed(spark, docs, "").collect():
        taken[row.source] += len(row.text.split())
    # 6,000 words by weights 5 and 2, of which a source gives twice its 2,000 at most
    assert taken == {"a": 4000, "b": 2000}


def test_whole_run_encodes_the_documents_that_stay(spark, tmp_path):
    rng = random.Random(4)
    texts = [words(rng, 60) for _ in range(60)]
    # "badword" stands for an insult; the last rows copy others, hold no letters or nothing
    rows = [(i, x + " badword" * 3 * (i % 3 == 0), "en", "s", len(x)) for i, x in enumerate(texts)]
    rows += [(100 + i, texts[3 * i + 1], "en", "s", 9) for i in range(5)] + [(200, "1 2 3", "en", "s", 5), (201, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.collect()} == {i for i in range(60) if i % 3}
    assert found.where("n_tokens < 1 or octet_length(ids) != 4 * n_tokens").count() == 0
    assert os.path.exists(bpe.vocabulary_path())


def test_stages_leave_no_large_tables_behind(spark):
    docs = spark.createDataFrame([(i, f"{'same words here now and then ' * 3}{i % 7}") for i in range(50)], "doc_id bigint, text string")
    folder = f"{shared_dir(spark)}/farebox"
    corpus_pipeline.one_of_each_group(spark, docs, "").count()
    left = {name: len(os.listdir(f"{folder}/{name}")) for name in ("members", "sets", "sketches", "elements", "edges", "pairs")}
    assert set(left.values()) == {0}
