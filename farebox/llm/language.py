"""Language identification with a byte convolutional network.

Filters of several widths slide over windows of a fixed number of bytes; the
highest response of each filter goes into a softmax layer.  The network is
trained in numpy on a bounded sample of labelled texts.  A text is judged by
all its windows: its score for a language is the mean over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from farebox.llm.mixture import random_key
from farebox.llm.sampling import sampled_of_each
from farebox.llm.shingles import text_chunks
from farebox.llm.storage import small_batches

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE = 6000
#: Texts of each language to learn from at least, if there are so many.
LEAST_TEXTS = 100
SAMPLE_CHARS = 1024
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text with ASCII and Latin-1 letters in lower case."""
    data = _LOWER[data]
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    return data


class ByteConvNet:
    """One weight for each filter, place in the filter and byte; then a dense layer over the languages."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.dense_bias = np.zeros(len(languages), np.float32)
        self._pairs: list[list[np.ndarray]] | None = None

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        out = np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.004,
            seed: int = 0) -> ByteConvNet:
        """Adam on the cross-entropy, rare languages weighing as much as frequent ones."""
        rng = np.random.default_rng(seed)
        weight = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)[labels]
        weight = (weight / weight.mean()).astype(np.float32)
        values = [*self.filters, self.bias, self.dense, self.dense_bias]
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for some in (order[i:i + batch] for i in range(0, len(order), batch)):
                x = windows[some]
                tops, bests = [], []
                for f, w in zip(self.filters, WIDTHS):
                    out = sum(f[j][x[:, j:WINDOW - w + 1 + j]] for j in range(w))
                    bests.append(out.argmax(1))
                    tops.append(np.take_along_axis(out, bests[-1][:, None], 1)[:, 0])
                pooled = np.concatenate(tops, 1)
                chance = self._softmax(pooled)
                chance[np.arange(len(some)), labels[some]] -= 1
                wrong = chance * weight[some, None] / len(some)
                hidden = np.maximum(pooled + self.bias, 0)
                back = (wrong @ self.dense.T) * (hidden > 0)
                slopes = []
                for k, (f, w) in enumerate(zip(self.filters, WIDTHS)):
                    slope = np.zeros_like(f)
                    part = back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(w):
                        seen = np.take_along_axis(x, bests[k] + j, 1)
                        np.add.at(slope[j], (seen, np.arange(FILTERS)[None]), part)
                    slopes.append(slope)
                slopes += [back.sum(0), hidden.T @ wrong, wrong.sum(0)]
                step += 1
                for v, s, a, b in zip(values, slopes, first, second):
                    a += 0.1 * (s - a)
                    b += 0.001 * (s * s - b)
                    v -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
        return self

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """A row of probabilities for each window.  Filters answer byte pairs from tables made once."""
        if self._pairs is None:
            self._pairs = [[(f[j][:, None] + f[j + 1][None]).reshape(1 << 16, FILTERS) if j + 1 < w else f[j]
                            for j in range(0, w, 2)] for f, w in zip(self.filters, WIDTHS)]
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        tops = []
        for tables, w in zip(self._pairs, WIDTHS):
            n, out = WINDOW - w + 1, None
            for j, table in zip(range(0, w, 2), tables):
                part = np.take(table, (pairs if j + 1 < w else windows)[:, j:j + n], axis=0)
                out = part if out is None else np.add(out, part, out=out)
            tops.append(out.max(1))
        return self._softmax(np.concatenate(tops, 1))


def _crops(texts: list[str], rng: np.random.Generator) -> np.ndarray:
    """One window from each text, half of them cut short as the ends of texts are."""
    out = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(out, texts):
        data = lowered(np.frombuffer(text.encode(), np.uint8))
        at = int(rng.integers(0, max(len(data) - WINDOW // 2, 1)))
        size = WINDOW if rng.random() < 0.5 else int(rng.integers(4, WINDOW))
        part = data[at:at + size]
        row[:len(part)] = part
    return out


def train(labelled: DataFrame, most: int = SAMPLE) -> ByteConvNet | None:
    """A network for the values of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Learns from about ``most`` texts, and from more of rare languages, so that
    none is missing; ``SAMPLE_CHARS`` characters from anywhere in each.  Rows with null text or language are left out; without any other
    row there is no network.
    """
    rows = sampled_of_each(labelled.where("text is not null and lang is not null"), "lang", most, LEAST_TEXTS)
    span = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    at = (random_key(F.col("doc_id"), seed=3) % span + 1).cast("int")
    found = rows.select(F.substring("text", at, F.lit(SAMPLE_CHARS)).alias("text"), "lang").collect()
    texts = [(r["text"], r["lang"]) for r in found if r["text"].strip()]
    if not texts:
        return None
    languages = sorted({lang for _, lang in texts})
    rng = np.random.default_rng(1)
    windows = np.concatenate([_crops([t for t, _ in texts], rng) for _ in range(2)])
    labels = np.array([languages.index(lang) for _, lang in texts] * 2)
    return ByteConvNet(languages).fit(windows, labels)


def _has_letter(column: pa.Array) -> np.ndarray:
    out = []
    for _, data, offsets in text_chunks(column):
        ascii_letters = np.append(0, np.cumsum((_LOWER[data] >= 97) & (_LOWER[data] <= 122)))
        out.append(ascii_letters[offsets[1:]] > ascii_letters[offsets[:-1]])
    found = np.concatenate(out) if out else np.zeros(0, bool)
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found


def identify(docs: DataFrame, net: ByteConvNet | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep`` of it) with ``lang_pred`` and its ``score`` (0 to 1), from all windows of ``text``.

    A null text and one without a letter get ``und`` with score 0, as does
    every text if there is no network.  Columns of these names are replaced.
    """
    kept = [n for n in (docs.columns if keep is None else keep) if n not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def judged(column: pa.Array) -> tuple[list[str], np.ndarray]:
        net, means = shared.value, []
        if net is None:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        for _, data, offsets in text_chunks(column):
            data = lowered(data) if len(data) else data
            counts = np.maximum(-(-np.diff(offsets) // WINDOW), 1)
            first = np.cumsum(counts) - counts
            windows = np.zeros((int(counts.sum()), WINDOW), np.uint8)
            row = np.repeat(np.arange(len(counts)), np.diff(offsets))
            windows.reshape(-1)[np.arange(len(data)) - offsets[row] + first[row] * WINDOW] = data
            chances = np.concatenate([net.chances(windows[i:i + 256]) for i in range(0, len(windows), 256)])
            # a short last window weighs as much as it holds
            held = np.count_nonzero(windows, axis=1)[:, None] + 1e-6
            means.append(np.add.reduceat(chances * held, first) / np.add.reduceat(held, first))
        mean = np.concatenate(means) if means else np.zeros((0, len(net.languages)))
        letters, best = _has_letter(column), mean.argmax(1) if len(mean) else []
        return ([net.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
                np.where(letters, mean.max(1, initial=0), 0.0).clip(0, 1))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = judged(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])

    schema = StructType([*docs.select(*kept).schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return small_batches(docs.select(F.col("text").alias("judged text"), *kept)).mapInArrow(rows, schema)
