"""Personal data in small made-up texts; all names, numbers and addresses are invented."""

import random
import re

import pytest
from pyspark.sql import functions as F

from farebox.llm import personal_data as pd

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def expected(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and pd.passes_luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def card(rng):
    digits = "".join(str(rng.randrange(10)) for _ in range(15))
    return next(digits + str(d) for d in range(10) if pd.passes_luhn(digits + str(d)))


def piece(rng, kind):
    return [f"ann.{rng.randrange(99)}@post{rng.randrange(9)}.example.org", ".".join(str(rng.randrange(256)) for _ in range(4)),
            card(rng), f"+{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"][kind]


def sentence(rng, *inside):
    words = ["".join(rng.choice("abcdeorst") for _ in range(rng.randrange(2, 9))) for _ in range(12)]
    for text in inside:
        words.insert(rng.randrange(1, 11), text)
    return " ".join(words) + "."


def test_luhn():
    assert pd.passes_luhn("4111111111111111") and not pd.passes_luhn("4111111111111112")


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    texts = ["".join(rng.choice("a1.@- +()2٣é") for _ in range(60)) for _ in range(3000)]
    texts += ["a@b.c@d.e@f.g", "1.2.3.4.5.6.7.8.9", "0001.2.3.256", "4111 1111-1111 1111 7", "4111111111111111", "", "+1 234 567 890 "]
    assert [pd.pattern_spans(t) for t in texts] == [expected(t) for t in texts]


def test_very_long_texts_take_little_time():
    for text in ("1" * 500_000, "a" * 500_000, "a.b" * 200_000, "1.2." * 100_000 + "x", "+1 " * 100_000, "@" * 300_000):
        pd.pattern_spans(text)


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, *[piece(rng, i % 4)] * (i % 3 > 0), *[f"{rng.randrange(10 ** 9)}"] * (i % 5 == 0)))
            for i in range(900)]
    return pd.train(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_other_ways_of_writing_are_found(spark, field):
    rng, texts, wanted = random.Random(3), [], []
    for i in range(200):
        new = pd.rewritten(piece(rng, i % 4), i % 4, rng)
        texts.append(sentence(rng, new))
        wanted.append((pd.KINDS[i % 4], texts[-1].index(new), texts[-1].index(new) + len(new)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pd.find_personal_data(docs, field).orderBy("doc_id").collect()
    caught = sum(want in [tuple(s) for s in r.found + r.added] for r, want in zip(rows, wanted))
    assert caught >= 190


def test_clean_texts_stay_clean(spark, field):
    rng = random.Random(4)
    texts = [sentence(rng, rng.choice(["3.14", "version 4.0.1", "2024-05-06", "in 1999", "a@b", f"id {rng.randrange(10 ** 8)}"]))
             for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pd.find_personal_data(docs, field).collect()
    assert not any(r.found for r in rows) and sum(bool(r.added) for r in rows) <= 3


def test_odd_rows_and_columns(spark, field):
    long = "x" * 100_000 + " mail ann@post.example.org " + "7 " * 20_000
    rows = [(None, None, 1), (1, "", 2), (1, "é 10.0.0.7", 3), (1, "é 10.0.0.7", 3), (2, long, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found int").withColumn("searched text", F.lit(0))
    out = pd.find_personal_data(docs, field)
    assert out.columns == ["doc_id", "text", "searched text", "found", "added"]
    found = sorted((r.w or "" for r in out.select(pd.written(F.col("found")).alias("w")).collect()))
    assert found == ["", "", "email:100006:100026", "ip:2:10", "ip:2:10"]


def test_written_spans_and_counts(spark):
    spans = spark.createDataFrame([([("phone", 5, 9), ("email", 7, 9), ("card", 5, 8)],)], f"s {pd.SPANS}")
    row = spans.select(pd.written(F.col("s")), pd.counted(F.col("s"), "card"), pd.counted(F.col("s"), "ip")).first()
    assert tuple(row) == ("card:5:8,phone:5:9,email:7:9", 1, 0)


def test_nothing_to_learn_from_adds_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    docs = spark.createDataFrame([(1, "ann (at) post.example.org and 10.0.0.7")], "doc_id bigint, text string")
    (row,) = pd.find_personal_data(docs, pd.train(empty)).collect()
    assert len(row.found) == 1 and row.added == []
