"""Toxicity by a chain of linear classifiers over hashed words.

The categories are predicted one after the other.  Each model sees which words
a text holds, and the probabilities of the categories before its own.  For
learning, those come from models that did not see the text (out of fold), so a
later model trusts earlier ones no more than they deserve.  Weights are sparse:
a word that does not help is worth nothing, however long the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from farebox.llm.sampling import drawn
from farebox.llm.shingles import text_chunks, word_hashes
from farebox.llm.storage import small_batches

SLOTS = 1 << 20
SAMPLE = 6000
FOLDS = 3
#: A word must be in so many of the sampled texts to count.
LEAST_TEXTS = 4
#: First bytes of a word that count like a word, so that its other forms are known too.
BEGINNINGS = (5,)
_STRIPPED = np.zeros(256, bool)
_STRIPPED[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def text_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts, the slots of every word and its beginnings, and where each text's start.

    Punctuation counts as white space, so a word is known in any sentence.
    """
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(np.where(_STRIPPED[data], np.uint8(0x20), data), offsets, BEGINNINGS)
        yield (words % np.uint64(SLOTS)).astype(np.int32), first


@dataclass
class _Texts:
    """Which columns each row has: ``columns[starts[i]:starts[i + 1]]``."""

    columns: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> _Texts:
        parts = [self.columns[self.starts[i]:self.starts[i + 1]] for i in rows]
        return _Texts(np.concatenate([*parts, self.columns[:0]]), np.cumsum([0, *map(len, parts)]))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.append(0.0, np.cumsum(weights[self.columns]))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """Weights of words, of earlier categories, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float = 0.0

    def chances(self, sums: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _chance(sums + earlier @ self.earlier + self.constant)


def fit_linear(texts: _Texts, earlier: np.ndarray, wanted: np.ndarray, size: int, steps: int = 150,
               penalty: float = 0.0002) -> Linear:
    """Logistic regression with an absolute penalty on the word weights, by accelerated proximal steps."""
    model, n = Linear(np.zeros(size), np.zeros(earlier.shape[1])), len(wanted)
    if not len(wanted):
        return model
    row = np.repeat(np.arange(len(wanted)), np.diff(texts.starts))
    many = np.bincount(texts.columns, minlength=size)
    # each weight moves by the step that its own word's frequency allows
    pace = 4.0 / (1 + many / n * 40)
    ahead, before, speed = model.words.copy(), model.words, 1.0
    for _ in range(steps):
        wrong = _chance(texts.dot(ahead) + earlier @ model.earlier + model.constant) - wanted
        slope = np.bincount(texts.columns, wrong[row], size) / n
        moved = ahead - pace * slope
        now = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, before, speed = now + (speed - 1) / faster * (now - before), now, faster
        model.earlier -= earlier.T @ wrong / n
        model.constant -= float(wrong.mean())
    model.words = before
    return model


@dataclass
class ToxicityChain:
    """One model for each category, over the words in ``slots`` (sorted)."""

    categories: list[str]
    slots: np.ndarray
    models: list[Linear]

    def judge(self, column: pa.Array) -> np.ndarray:
        """A row of probabilities, in order of the categories, for each text."""
        place = np.full(SLOTS, -1, np.int32)
        useful = np.any([m.words != 0 for m in self.models], axis=0) if self.models else np.zeros(0, bool)
        place[self.slots[useful]] = np.flatnonzero(useful)
        out = []
        for words, first in text_words(column):
            found = np.flatnonzero(place[words] >= 0)
            row = np.searchsorted(first, found, "right") - 1
            pair = np.unique(row.astype(np.int64) << 32 | place[words[found]])
            row, word = pair >> 32, pair & ((1 << 32) - 1)
            chances = np.zeros((len(first) - 1, len(self.models)))
            for k, model in enumerate(self.models):
                sums = np.bincount(row, model.words[word], len(chances))
                chances[:, k] = model.chances(sums, chances[:, :k])
            out.append(chances)
        return np.concatenate(out) if out else np.zeros((0, len(self.models)))


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = SAMPLE) -> ToxicityChain:
    """A chain for the 0/1 columns ``categories`` of ``labels``, in their order.

    Learns each category from about ``most`` documents that have its label.
    Labels and documents are matched by ``doc_id``; of several labels the
    highest counts.  Without any, every chance is exactly one half.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    counts = known.agg(*[F.count(c).alias(c) for c in categories]).first()
    useful = F.lit(False)
    for category in categories:
        useful |= F.col(category).isNotNull() & drawn(counts[category], most)
    chosen = known.where(useful)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(words[a:b]) for words, first in text_words(batch.column(0))
                    for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.list_(pa.int32())), *batch.columns[1:]], ["words", *batch.schema.names[1:]])

    # the sample is bounded by ``most`` rows of a few numbers each
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "doc_id", *categories)
             .mapInArrow(rows, StructType([StructField("words", ArrayType(IntegerType())), *chosen.schema])).toArrow())
    found = found.take(np.argsort(found["doc_id"].to_numpy(), kind="stable"))
    lists = found["words"].combine_chunks()
    columns, starts = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    many = np.bincount(columns, minlength=SLOTS)
    slots = np.flatnonzero(many >= LEAST_TEXTS)
    place = np.full(SLOTS, -1, np.int32)
    place[slots] = np.arange(len(slots))
    kept = place[columns] >= 0
    texts = _Texts(place[columns][kept], np.append(0, np.cumsum(kept))[starts])
    folds = np.arange(len(lists)) % FOLDS
    earlier, models = np.zeros((len(lists), 0)), []
    for category in categories:
        wanted = found[category].to_numpy().astype(float)
        labelled = ~np.isnan(wanted)
        learn = np.flatnonzero(labelled)
        models.append(fit_linear(texts.take(learn), earlier[learn], wanted[learn], len(slots)))
        unseen = np.zeros(len(lists))
        for fold in range(FOLDS if category != categories[-1] else 0):
            learn, test = np.flatnonzero(labelled & (folds != fold)), np.flatnonzero(folds == fold)
            model = fit_linear(texts.take(learn), earlier[learn], wanted[learn], len(slots))
            unseen[test] = model.chances(texts.take(test).dot(model.words), earlier[test])
        earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(list(categories), slots, models)


def judge_toxicity(docs: DataFrame, chain: ToxicityChain, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep`` of it) with a column ``p_<category>`` for each category.

    The whole text counts; a null or empty one has no words and gets what the
    constants say.  Columns of these names are replaced.
    """
    new = [f"p_{c}" for c in chain.categories]
    kept = [n for n in (docs.columns if keep is None else keep) if n not in new]
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.judge(batch.column(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, chances.T)],
                                             [*batch.schema.names[1:], *new])

    schema = StructType([*docs.select(*kept).schema, *(StructField(n, DoubleType()) for n in new)])
    return small_batches(docs.select(F.col("text").alias("judged text"), *kept)).mapInArrow(rows, schema)
