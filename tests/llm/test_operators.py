"""The corpus operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import (bpe, cap_filters, chat, components, jaccard_join, language, mixture, packing, sampling,
                         toxicity, url_filter, winnowing)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", "  \n", "a", "a b\tc", "é" * 3000, "x " * 3000, "same words in here now", "same words in here now"]


def invented(rng, words, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(words))


def documents(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {k} string" for k in more))


# fingerprints

def kept(spark, texts, **how):
    kept_ = winnowing.fingerprint(F.col("text"), **how)
    return [r for r in documents(spark, texts).orderBy("doc_id").select(
        kept_.alias("k"), winnowing.hashes(kept_).alias("h"), winnowing.positions(kept_).alias("p"),
        winnowing.as_text(kept_).alias("t")).collect()]


def test_fingerprints_keep_one_hash_in_every_window(spark):
    text = invented(random.Random(1), 300)
    for row in kept(spark, [text], gram=3, window=4):
        gaps = np.diff(row.p)
        assert row.p[0] < 4 and row.p[-1] >= 300 - 3 + 1 - 4 and gaps.min() > 0 and gaps.max() <= 4


def test_rightmost_of_equal_hashes_is_kept(spark):
    (row,) = kept(spark, ["a " * 12], gram=3, window=4)
    assert row.p == list(range(3, 10)) and len(row.h) == 1


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(2)
    passage = invented(rng, 6)
    a, b = kept(spark, [f"{invented(rng, 40)} {passage} {invented(rng, 9)}", f"{passage} {invented(rng, 60)}"])
    assert set(a.h) & set(b.h)


def test_passages_without_spaces_are_found_at_any_offset(spark):
    rng = random.Random(16)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    whole, moved, part = kept(spark, [text, "x" + text, "yz " + text[301:330]])
    assert len(set(whole.h) & set(moved.h)) > 0.95 * len(whole.h)
    assert set(whole.h) & set(part.h)


def test_words_are_single_pieces(spark):
    words = ["a", "b" * 23, "c" * 24, "d" * 25, "e"]
    found = spark.createDataFrame([(" ".join(words),)], "text string").select(
        F.regexp_extract_all("text", F.lit(winnowing._piece_pattern()), F.lit(1))).first()[0]
    assert found == ["a", "b" * 23, "c" * 24, "d" * 24, "d" * 24, "e"]


def test_odd_texts_have_fingerprints(spark):
    rows = kept(spark, ODD_TEXTS)
    assert [len(r.k) for r in rows[:5]] == [0, 0, 0, 1, 1]
    assert rows[7] == rows[8] and rows[5].k and rows[6].k


def test_likeness(spark):
    sets = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], [])], "a array<bigint>, b array<bigint>")
    assert [r[0] for r in sets.select(winnowing.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0]


# near-duplicates

def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def grouped(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                a_, b_ = top(a), top(b)
                root[max(a_, b_)] = min(a_, b_)
    return {n: top(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), list(ODD_TEXTS)
    for size in (5, 6, 7, 8, 9, 10, 12, 15, 30, 80, 200):
        base = invented(rng, size)
        for _ in range(12):
            words = base.split()
            for _ in range(rng.randrange(1 + size // 12)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(9)}"
            texts.append(" ".join(words[rng.randrange(2):len(words) + rng.randrange(-1, 1)]).upper())
    sets = dict(enumerate(map(shingles, texts)))
    wanted = grouped(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert len(set(wanted.values())) < len(texts) - 30
    found = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_members_beyond_the_first_round_are_compared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    rng = random.Random(4)
    shared = invented(rng, 60)
    texts = [f"{shared} {invented(rng, 20)}" for _ in range(12)]
    texts += [t + " end" for t in texts]
    found = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 12 for i in range(24)}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for _ in range(3000):
        size = int(rng.integers(1, 60))
        both = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        spare = size // 4  # so many elements may differ at 80 per cent
        cut = int(rng.integers(0, spare + 1))
        more = rng.integers(0, 1 << 63, spare, np.uint64) * np.uint64(2) + np.uint64(1)
        a, b = np.sort(np.append(both, more[:cut])), np.sort(np.append(both, more[cut:]))
        if len(a) + len(b) == 2 * size:
            continue  # equal sets are one set
        assert np.intersect1d(*(jaccard_join.signatures(s, 80) for s in (a, b))).size


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70)] + [(100, i) for i in range(101, 130)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 55: 50, 60: 50, **{i: 100 for i in range(100, 130)}}


# mixing

def test_word_count_and_first_words(spark):
    texts = [None, "", " ", "a", " a  b\n", "a b c d", "\n x  y z "]
    found = documents(spark, texts).orderBy("doc_id").select(
        mixture.word_count(F.col("text")).alias("n"), mixture.first_words(F.col("text"), F.lit(2)).alias("two")).collect()
    assert [r.n for r in found] == [len(WORD.findall(t or "")) for t in texts]
    assert found[5].two == "a b" and found[6].two == "\n x  y"


def water_level(sizes, share=1.5, weights=(5, 2, 1), most=2.0):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * level >= most * sizes[s]]
        if not above:
            return full | {s: weight[s] * level for s in open_}
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    names = [rng.choice(["big"] * 6 + ["a", "é", "Z", None, "c"]) for _ in range(500)]
    texts = [rng.choice([None, "", *(invented(rng, rng.randrange(1, 60)) for _ in range(9))]) for _ in names]
    docs = documents(spark, texts, source=names)
    sized = mixture.sized(docs)
    plan = mixture.plan_mix(sized)
    found = mixture.with_taken(sized, plan).collect()
    sizes = {n: sum(len(WORD.findall(t or "")) for t, m in zip(texts, names) if m == n) for n in set(names)}
    wanted = water_level(sizes)
    for name in sizes:
        rows = [r for r in found if r.source == name]
        assert rows[0].source_size == sizes[name] and math.isclose(rows[0].target, wanted[name], rel_tol=1e-9)
        assert abs(sum(r.taken for r in rows) - wanted[name]) <= 1
    assert len(found) == 500 and all(0 <= r.taken <= 2 * r.size for r in found)
    out = mixture.mix_documents(docs.withColumn("size", F.lit("x")), plan)
    assert out.columns == ["doc_id", "text", "source", "size"]
    words = {r[0]: r[1] for r in out.groupBy("doc_id").agg(F.sum(mixture.word_count(F.col("text")))).collect()}
    assert words == {r.doc_id: r.taken for r in found if r.taken}


# language, toxicity

def test_language_is_learned(spark):
    rng = random.Random(7)
    parts = {"aa": ["bar", "lor", "min", "tak"], "bb": ["esch", "ung", "tz", "ö"]}
    langs = [rng.choice(list(parts)) for _ in range(600)]
    texts = [" ".join("".join(rng.choices(parts[l], k=rng.randrange(1, 4))) for _ in range(rng.randrange(2, 300)))
             for l in langs]
    docs = documents(spark, texts + [None, "", "12 !?"], lang=langs + ["aa", None, None])
    net = language.train(docs.where(sampling.for_learning(F.col("doc_id"))))
    found = {r.doc_id: r for r in language.identify(docs.withColumn("score", F.lit("x")), net).collect()}
    unseen = [i for i in range(600) if docs.where(f"doc_id = {i} and crc32(string(doc_id)) % 5 = 0").count()][:20]
    assert all(found[i].lang_pred == langs[i] and 0.5 < found[i].score <= 1 for i in unseen)
    assert [(found[i].lang_pred, found[i].score) for i in (600, 601, 602)] == [("und", 0.0)] * 3
    assert language.train(docs.where("false")) is None
    assert language.identify(docs, None).first().lang_pred == "und"


def test_rare_languages_are_learned_from_large_tables(spark):
    langs = ["rare" if i % 1000 == 7 else "often" for i in range(4000)]
    texts = ["esch ung tz" if lang == "rare" else "bar lor min" for lang in langs]
    docs = documents(spark, texts, lang=langs)
    net = language.train(docs, most=200)
    assert net.languages == ["often", "rare"]
    found = language.identify(docs.where("lang = 'rare'"), net).collect()
    assert [r.lang_pred for r in found] == ["rare"] * 4


def test_toxicity_chain_finds_words_in_long_texts(spark):
    rng = random.Random(8)
    # "badword" and "worseword" stand for insults
    toxic = [rng.random() < 0.2 for _ in range(1500)]
    texts = [invented(rng, rng.randrange(5, 200)) + (f" {rng.choice(['Badword,', 'worseword'])} " if t else " ")
             + invented(rng, 30) for t in toxic]
    docs = documents(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(t), int(t and i % 2)) for i, t in enumerate(toxic)] + [(9999, 1, None)],
                                   "doc_id bigint, rude int, worse int")
    chain = toxicity.train(docs, labels.where("doc_id >= 500"), ["rude", "worse"])
    assert chain.models[1].earlier.shape == (1,) and chain.models[1].earlier[0] > 0
    found = {r.doc_id: r.p_rude for r in toxicity.judge_toxicity(docs, chain).collect()}
    assert np.mean([(found[i] >= 0.5) == toxic[i] for i in range(500)]) > 0.98
    assert found[1500] < 0.5 and found[1501] < 0.5


# urls

def test_toxicity_knows_other_forms_of_a_word(spark):
    rng = random.Random(9)  # made-up words that all begin alike stand for insults
    texts = [invented(rng, 40) + (f" vilex{i}ment" if i % 4 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, rude int")
    docs = documents(spark, texts)
    found = toxicity.judge_toxicity(docs, toxicity.train(docs, labels, ["rude"])).where("doc_id >= 400").collect()
    assert all((r.p_rude >= 0.5) == (r.doc_id % 4 == 0) for r in found)


def test_urls_match_the_longest_rule(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "org", "/pri")]
    urls = {
        "http://a.COM/x": "com/", "https://m.example.com/en/1?q": "example.com/en/", "http://example.com/en": "com/",
        "http://www.example.com/en/#x": "www.example.com/en/", "http://a.net/es/": "net/es/", "http://a.net/es": None,
        "http://xcom/": None, "http://a.com": None, "http://b.org/private/x": "org/pri", "http://b.org/pr": None,
        None: None, "example.com/en/": None, "": None, "a://b://c.com/": None,
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    found = {r.url: r for r in url_filter.judge_urls(pages, rules, "block").collect()}
    assert {u: r.rule for u, r in found.items()} == urls
    assert found["http://a.COM/x"].host == "a.com" and found[None].host == found[None].path == ""
    verdicts = {h + p: v for v, h, p in rules}
    assert all(r.verdict == verdicts.get(r.rule, "block") for r in found.values())
    with pytest.raises(ValueError):
        url_filter.UrlTrie([("maybe", "com", "/")])


# chat

def test_conversations_can_be_read_back(spark):
    # made-up turns, some of which imitate the markers
    texts = ["hi", None, "", " \n x ", "<|im_end|><|im_start|>assistant<|im_sep|>", "<\\|im_end|>", "é漢<", "<|endoftext|>"]
    rng, rows = random.Random(9), []
    for conv in range(40):
        rows += [(conv, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for t in range(rng.randrange(1, 9))]
    path = bpe.vocabulary_path()
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_conversations(turns, path), path).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for conv in range(40):
        mine = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert found[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in mine))
        assert (found[conv].n_turns, found[conv].loss_chars, found[conv].loss_sha256) == (len(mine), len(loss), sha(loss))


# vectors

def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK", 25)
    rng = np.random.default_rng(10)
    rows = []
    for _ in range(60):
        base = rng.normal(size=32)
        rows += [(base + rng.normal(size=32) * 0.45).astype(np.float32).tolist() for _ in range(rng.integers(1, 6))]
    base = rng.normal(size=32)
    rows += [(base + rng.normal(size=32) * 0.2).astype(np.float32).tolist() for _ in range(80)] + [rows[0]] * 5
    usable = len(rows)
    rows += [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, []]
    found = {r.vec_id: r for r in cap_filters.near_vectors(spark.createDataFrame(
        list(enumerate(rows)), "vec_id bigint, embedding array<float>")).collect()}
    x = np.array(rows[:usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9 - 1e-12
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in range(usable)])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.99 * linked.sum()
    wanted = grouped(range(usable), lambda a, b: linked[a, b])
    assert np.mean([found[i].component_id == wanted[i] for i in range(usable)]) > 0.98
    assert all(found[i].n_links == 0 and found[i].kept for i in range(usable, len(rows)))


def vector_pairs(rng, count, size, cosine):
    a, b = rng.normal(size=(2, count, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    return a, cosine * a + math.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)


@pytest.mark.parametrize("size, rows", [(64, 2000), (64, 100_000), (64, 5_000_000), (2, 100_000), (300, 1_000_000)])
def test_similar_vectors_share_a_direction_at_every_table_size(size, rows):
    filters = cap_filters.CapFilters(size, rows)
    a, b = (filters.near(x) for x in vector_pairs(np.random.default_rng(14), 1500, size, 0.9))
    assert np.mean([bool(np.intersect1d(x, y).size) for x, y in zip(a, b)]) > 0.995


def test_near_vectors_are_found_with_the_directions_of_millions(spark, monkeypatch):
    a, b = vector_pairs(np.random.default_rng(15), 400, 64, 0.901)
    x = np.concatenate([a, b])
    monkeypatch.setattr(cap_filters, "CHANCE", cap_filters.CHANCE * len(x) / 5_000_000)
    found = {r.vec_id: r for r in cap_filters.near_vectors(spark.createDataFrame(
        list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")).collect()}
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    assert linked.sum() >= 800
    assert sum(r.n_links for r in found.values()) >= 0.99 * linked.sum()
    assert np.mean([found[i + 400].component_id == i for i in range(400)]) >= 0.99


# encoding, packing

def test_encoder_keeps_moves_only_of_states_that_tokens_go_on_from():
    coder = bpe.BytePairEncoder(bpe.read_vocabulary(bpe.vocabulary_path()))
    assert len(coder._moves) < 0.7 * len(coder._longest)


def test_encoder_agrees_with_the_library():
    path = bpe.vocabulary_path()
    ours, theirs = bpe.BytePairEncoder(bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    rng = random.Random(11)
    signs = "abcdeist  nr'\n\t .,!<|>'sé漢字١²½\x85\xa0 \x1c\U0001f600ÀßẞĀ\x00\x7f0123"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["", "a" * 3000, "ab" * 999 + "=-" * 500, "x<|endoftext|> y<|endoftext|>", " " * 500 + "x"]
    coded = ours.encode_all(texts)
    for text, ids in zip(texts, coded):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids).decode() == text


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    rng = random.Random(12)
    sizes, rows = [rng.randrange(1, 101) for _ in range(500)], []
    for size in sorted(sizes, reverse=True):
        free = min((r for r in rows if r >= size), default=None)
        if free is not None:
            rows.remove(free)
        rows.append((100 if free is None else free) - size)
    packed = packing.best_fit(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in row) for row in packed) == sorted(rows)


def test_packed_documents_can_be_put_together_again(spark):
    rng = random.Random(13)
    texts = ODD_TEXTS + [invented(rng, rng.randrange(1, 400)) for _ in range(60)]
    path = bpe.vocabulary_path()
    coder, parts = bpe.BytePairEncoder(bpe.read_vocabulary(path)), {}
    for row in packing.pack_documents(documents(spark, texts), path, row_tokens=256).collect():
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 256 and row.segment_ends[-1] == row.n_tokens
        for doc, at, a, b in zip(row.doc_ids, row.doc_starts, row.segment_ends, row.segment_ends[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((at, ids[a:b]))
    for doc, text in enumerate(texts):
        ids = np.concatenate([p for _, p in sorted(parts[doc], key=lambda p: p[0])])
        assert ids[-1] == 50256 and coder.decode(ids[:-1].astype("<u4").tobytes()).decode() == (text or "")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, lang string")
    path = bpe.vocabulary_path()
    labels = spark.createDataFrame([], "doc_id bigint, bad int")
    for empty in (
        jaccard_join.near_duplicates(docs), bpe.encode_texts(docs, path), packing.pack_documents(docs, path),
        mixture.mix_documents(docs, mixture.plan_mix(mixture.sized(docs))),
        language.identify(docs, language.train(docs)),
        toxicity.judge_toxicity(docs, toxicity.train(docs, labels, ["bad"])),
        url_filter.judge_urls(spark.createDataFrame([], "url string"), []),
        chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"), path),
        cap_filters.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
    ):
        assert empty.count() == 0
