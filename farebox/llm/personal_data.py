"""Personal data in texts: what patterns find, and what a semi-Markov random field adds.

Patterns find addresses, card and phone numbers in their usual forms.  People
also write them in other ways: ``name (at) example.com``, ``10[.]0[.]0[.]7``, a
phone number without its plus sign.  A semi-Markov conditional random field
scores whole stretches of tokens as one piece of personal data, by what they
hold as a whole, and a dynamic program over stretches of bounded length chooses
boundaries and kinds together.  It learns from what the patterns find in the
corpus: as it stands, written in such other ways, and replaced by dates,
amounts and other numbers that are nobody's.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.llm.mixture import random_key
from farebox.llm.sampling import drawn
from farebox.llm.storage import small_batches

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Texts that windows to learn from are looked for in, and windows learnt from with and without a find.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 20_000, 600
#: Characters looked at around a digit or an at sign, and tokens of the longest piece of personal data.
AROUND, MOST_TOKENS = 40, 24
LEAST_DIGITS = 7

# The domain is looked for first and the name before it, and numbers start where
# a run of digits does, so that no text takes time with the square of its length.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9]+|@|[(\[{]at[)\]}]", re.IGNORECASE)
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[\r\n]+|\s+|.", re.DOTALL)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start``, place among ``KINDS`` and ``end`` of what the patterns find, sorted.

    Kinds are looked for apart, so spans of different kinds may overlap.  A
    match that fails its test is dropped, and nothing shorter is tried in it.
    """
    found, before = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > before and text[start - 1] in _NAME:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            before = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m.group())) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs that could hold personal data."""
    start = end = digits = 0
    for m in _SIGNS.finditer(text):
        if m.start() - AROUND > end:
            if digits >= LEAST_DIGITS:
                yield start, end
            start, digits = m.start() - AROUND, 0
        start, end = max(start, 0), min(m.end() + AROUND, len(text))
        digits += m.end() - m.start() if m.group()[0].isdigit() else LEAST_DIGITS
    if digits >= LEAST_DIGITS:
        yield start, end


# What a token is; brackets around the word "at" make it an at sign.
_DIGIT, _LETTER, _BLANK, _LINE, _DOT, _DASH, _PLUS, _OPEN, _CLOSE, _AT, _SPELT_AT, _OTHER = range(12)
_MARKS = {".": _DOT, "-": _DASH, "+": _PLUS, "(": _OPEN, "[": _OPEN, "{": _OPEN, ")": _CLOSE, "]": _CLOSE, "}": _CLOSE,
          "@": _AT}


def _kind(token: str) -> int:
    if token[0] in "0123456789":
        return _DIGIT
    if token in _MARKS:
        return _MARKS[token]
    if token.isspace():
        return _LINE if token[0] in "\r\n" else _BLANK
    return _LETTER if token[0].isalpha() else _OTHER


@dataclass
class Stretches:
    """Stretches of tokens that could be personal data, and what each is like as a whole.

    ``window`` is the number of its text, ``first`` and ``last`` its tokens
    within it (``last`` excluded), ``start`` and ``end`` its characters.
    """

    window: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    traits: np.ndarray


#: The number of values of each trait, in order of their making in ``stretches``.
_SIZES = [60, 50, 8, 36, 6, 36, 20, 12, 12, 9, 25]
_OFFSETS = np.cumsum([0, *_SIZES])


def stretches(texts: list[str]) -> Stretches:
    """All stretches of ``texts`` that begin and end like personal data and hold enough digits or an at sign."""
    kinds, sizes, small, starts, owner, firsts, digits = [], [], [], [], [], [0], []
    for number, text in enumerate(texts):
        at = len(kinds)
        for m in _TOKEN.finditer(text):
            token = m.group()
            kind = _kind(token)
            kinds.append(kind)
            sizes.append(len(token))
            starts.append(m.start())
            small.append(kind == _DIGIT and len(token) <= 3 and int(token) <= 255)
            if kind == _DIGIT:
                digits.append(token)
            elif kind == _CLOSE and len(kinds) > at + 2 and kinds[-3] == _OPEN and text[starts[-2]:m.start()].lower() == "at":
                kinds[-2] = _SPELT_AT
        owner += [number] * (len(kinds) - at)
        firsts.append(len(kinds))
    n = len(kinds)
    kinds, sizes, starts, owner = (np.array(x, np.int64) for x in (kinds, sizes, starts, owner))

    def running(values) -> np.ndarray:
        return np.append(0, np.cumsum(values, dtype=np.int64))

    counts = {k: running(kinds == k) for k in range(12)}
    digit_count, small_count = running(np.where(kinds == _DIGIT, sizes, 0)), running(np.array(small, bool))
    # check sums of digits with every other one doubled, from either parity
    figures = np.frombuffer("".join(digits).encode(), np.uint8).astype(np.int64) - 48
    twice = np.where(figures > 4, figures * 2 - 9, figures * 2)
    odd = np.arange(len(figures)) % 2 == 1
    sums = np.stack([running(np.where(odd, figures, twice)), running(np.where(odd, twice, figures))])

    begins = np.isin(kinds, [_DIGIT, _LETTER, _PLUS, _OPEN])
    ends = np.isin(kinds, [_DIGIT, _LETTER])
    a, b = [], []
    for length in range(1, min(MOST_TOKENS, n) + 1):
        i = np.flatnonzero(begins[:n - length + 1] & ends[length - 1:])
        j = i + length
        ats = counts[_AT][j] - counts[_AT][i] + counts[_SPELT_AT][j] - counts[_SPELT_AT][i]
        held = ((owner[i] == owner[j - 1]) & (counts[_LINE][j] == counts[_LINE][i])
                & ((ats > 0) | (digit_count[j] - digit_count[i] >= LEAST_DIGITS)))
        a.append(i[held])
        b.append(j[held])
    i, j = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b))

    def count(kind: int, most: int) -> np.ndarray:
        return np.minimum(counts[kind][j] - counts[kind][i], most)

    digit = digit_count[j] - digit_count[i]
    length = np.searchsorted([1, 4, 7, 8, 10, 12, 14, 16, 17, 20], digit, "right") % 10 if len(i) else digit
    groups, every_small = count(_DIGIT, 5), small_count[j] - small_count[i] == counts[_DIGIT][j] - counts[_DIGIT][i]
    parity = digit_count[j] % 2
    check = (sums[parity, digit_count[j]] - sums[parity, digit_count[i]]) % 10 == 0 if len(figures) else groups > 9
    inner = np.append(kinds, _BLANK)
    edge = np.array(firsts)
    before = np.where(np.isin(i, edge), _BLANK, inner[i - 1])
    after = np.where(np.isin(j, edge), _BLANK, inner[np.minimum(j, n)])
    ats = count(_AT, 2) * 3 + count(_SPELT_AT, 2)
    traits = [length * 6 + groups, count(_DOT, 4) * 10 + groups % 5 * 2 + every_small, count(_OTHER, 3) * 2 + every_small,
              np.minimum(ats, 8) * 4 + count(_LETTER, 3), count(_BLANK, 5), inner[i] * 3 + np.minimum(sizes[i] if n else i, 3) - 1,
              length * 2 + check, before, after, count(_OPEN, 2) * 3 + count(_CLOSE, 2),
              count(_DASH, 4) * 5 + count(_DOT, 4)]
    return Stretches(owner[i] if n else i, i - edge[owner[i]] if n else i, j - edge[owner[i]] if n else j,
                     starts[i] if n else i, starts[j - 1] + sizes[j - 1] if n else j,
                     np.stack(traits, 1) + _OFFSETS[:-1] if len(i) else np.zeros((0, len(_SIZES)), np.int64))


@dataclass
class RandomField:
    """Weights of every trait for every kind; a token outside personal data scores zero."""

    weights: np.ndarray

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text, the ``start``, kind and ``end`` of the spans that score highest together."""
        found = stretches(texts)
        scores = self.weights[found.traits].sum(1)
        kind, score = scores.argmax(1), scores.max(1, initial=-np.inf)
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        good = np.flatnonzero(score > 0)  # others never beat leaving their tokens out
        good = good[np.lexsort((found.last[good], found.window[good]))]
        for rows in np.split(good, np.flatnonzero(np.diff(found.window[good])) + 1) if len(good) else ():
            best, ends = [(0.0, None)], [0]  # best choice among stretches that end at a token or earlier
            for r in rows:
                at = int(np.searchsorted(ends, found.first[r], "right")) - 1
                total = best[at][0] + score[r]
                if total > best[-1][0]:
                    best.append((total, (r, best[at][1])))
                    ends.append(int(found.last[r]))
            chosen = best[-1][1]
            while chosen:
                r, chosen = chosen
                out[found.window[r]].append((int(found.start[r]), int(kind[r]), int(found.end[r])))
        return [sorted(spans) for spans in out]


def fit(texts: list[str], spans: list[list[tuple[int, int, int]]], steps: int = 100, pace: float = 0.2,
        penalty: float = 0.002) -> RandomField:
    """The field under which the given spans of the texts are likeliest, with a penalty on large weights."""
    found, size = stretches(texts), int(_OFFSETS[-1])
    field = RandomField(np.zeros((size, len(KINDS))))
    wanted = {(w, start, end): kind for w, own in enumerate(spans) for start, kind, end in own}
    true = np.zeros((len(found.window), len(KINDS)))
    for s, place in enumerate(zip(found.window.tolist(), found.start.tolist(), found.end.tolist())):
        if place in wanted:
            true[s, wanted[place]] = 1
    if not true.any():
        return field
    longest, n = int(found.last.max()), len(texts)
    alike, likeness = np.unique(found.traits, axis=0, return_inverse=True)
    by_end, by_start = (np.split(np.argsort(x, kind="stable"), np.searchsorted(np.sort(x), np.arange(1, longest + 1)))
                        for x in (found.last, found.first))
    mean, spread = np.zeros_like(field.weights), np.zeros_like(field.weights)
    for step in range(1, steps + 1):
        worth = np.exp(np.clip(field.weights[alike].sum(1), -40, 40))[likeness]
        total = worth.sum(1)
        # sums over all ways to divide the tokens before and after each place
        ahead, behind = np.ones((longest + 1, n)), np.ones((longest + 1, n))
        for t in range(1, longest + 1):
            s = by_end[t]
            ahead[t] = ahead[t - 1] + np.bincount(found.window[s], ahead[found.first[s], found.window[s]] * total[s], n)
        for t in range(longest - 1, -1, -1):
            s = by_start[t]
            behind[t] = behind[t + 1] + np.bincount(found.window[s], behind[found.last[s], found.window[s]] * total[s], n)
        chance = worth * (ahead[found.first, found.window] * behind[found.last, found.window]
                          / ahead[longest, found.window])[:, None]
        slope = penalty * field.weights / len(KINDS)
        for k, wrong in enumerate((chance - true).T / n):
            wrong = np.bincount(likeness, wrong, len(alike))
            for column in alike.T:
                slope[:, k] += np.bincount(column, wrong, size)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        field.weights -= pace * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return field


def rewritten(text: str, kind: int, rng: random.Random) -> str:
    """Personal data of ``kind`` as people write it to escape patterns, or out of habit."""
    if KINDS[kind] == "email":
        name, domain = text.split("@", 1)
        at = rng.choice(["(at)", "[at]", " (at) ", " [at] ", "{at}"])
        return name + at + domain.replace(".", rng.choice([".", ".", "[.]", "(dot)", "[dot]"]))
    if KINDS[kind] == "ip":
        return text.replace(".", rng.choice(["[.]", "(.)", "[dot]"]))
    digits = _digits(text)
    if KINDS[kind] == "card":
        return rng.choice([".", "/", "_", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    country, area, middle, end = digits[:-9], digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {middle}-{end}", f"{area}-{middle}-{end}", f"{area}.{middle}.{end}",
                       f"00{country[:-1] or 1} {area} {middle} {end}"])


def lookalike(rng: random.Random) -> str:
    """A date, amount, number, version or name that resembles personal data but is none."""
    day, time = f"{rng.randrange(1900, 2100)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 32):02}", f"{rng.randrange(24)}:{rng.randrange(60):02}"
    number = str(rng.randrange(1, 10 ** rng.randrange(7, 20)))
    return rng.choice([
        day, f"{day} {time}:{rng.randrange(60):02}", day.replace("-", "/"), ".".join(reversed(day.split("-"))),
        f"{day} - {rng.randrange(2100)}", number, number, f"{number}.{rng.randrange(100):02}", f"{int(number):,}", f"{int(number):x}",
        f"978-{number[:1]}-{number[1:4]}-{number[4:9]}-{number[-1]}", f"{rng.randrange(99)}.{rng.randrange(999)}.{rng.randrange(9999)}",
        f"@name{number[:3]}", f"name@host{number[:2]}", f"{number[:4]} {number[3:7]}", f"({number[:4]}) {time}"])


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def train(docs: DataFrame, key: str = "doc_id") -> RandomField:
    """A field that knows what the patterns find in ``docs``, also when written in other ways.

    Learns from at most ``SAMPLE_WINDOWS`` windows for each combination of
    kinds found in one, and as many without a find, out of about
    ``SAMPLE_TEXTS`` whole texts.  Where patterns find nothing, it adds nothing.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [text[a:b] for text in _texts(batch.column(0)) for a, b in windows(text)]
            kinds = [",".join(KINDS[k] for k in sorted({k for _, k, _ in pattern_spans(w)})) for w in cut]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string()), pa.array(kinds, pa.string())], ["window", "kinds"])

    sample = small_batches(docs.where(F.coalesce(drawn(docs.count(), SAMPLE_TEXTS, key), F.lit(False))).select("text"))
    place = F.row_number().over(Window.partitionBy("kinds").orderBy(random_key(F.col("window")), "window"))
    cut = (sample.mapInArrow(rows, "window string, kinds string").distinct().withColumn("place", place)
           .where((F.col("place") <= SAMPLE_WINDOWS) & (F.length("window") <= 20 * AROUND)))
    texts = sorted(r["window"] for r in cut.select("window").collect())
    rng, learnt, spans = random.Random(5), [], []
    for text in texts:
        found = pattern_spans(text)
        if any(a[2] > b[0] for a, b in zip(found, found[1:])):
            continue  # a token has one kind only
        learnt.append(text)
        spans.append(found)
        for change in (rewritten, None) if found else ():
            parts, own, at, length = [], [], 0, 0
            for start, kind, end in found:
                new = change(text[start:end], kind, rng) if change else lookalike(rng)
                parts += [text[at:start], new]
                length += start - at + len(new)
                own.append((length - len(new), kind, length))
                at = end
            learnt.append("".join(parts) + text[at:])
            # a number made up at random can be in a usual form after all
            spans.append(own if change else pattern_spans(learnt[-1]))
    return fit(learnt, spans)


def find_personal_data(docs: DataFrame, field: RandomField, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep`` of it) with ``found`` by patterns and ``added`` by the field.

    Both are lists of ``kind``, ``start`` and ``end`` (excluded) in characters
    of the whole text, in order.  Nothing is added where a pattern found
    something.  A null or empty text holds nothing.  Columns of these names
    are replaced.
    """
    kept = [n for n in (docs.columns if keep is None else keep) if n not in ("found", "added")]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def as_list(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own] for own in spans], pa.list_(kind))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column(0))
            found, added = [pattern_spans(t) for t in texts], [[] for _ in texts]
            places = [(row, a, b) for row, text in enumerate(texts) for a, b in windows(text)]
            for part in (places[i:i + 1000] for i in range(0, len(places), 1000)):
                for (row, shift, _), spans in zip(part, shared.value.spans([texts[r][a:b] for r, a, b in part])):
                    for start, kind, end in ((a + shift, k, b + shift) for a, k, b in spans):
                        if not any(a < end and start < b for a, _, b in found[row]):
                            added[row].append((start, kind, end))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], as_list(found), as_list(added)],
                                             [*batch.schema.names[1:], "found", "added"])

    schema = StructType([*docs.select(*kept).schema,
                         *docs.sparkSession.createDataFrame([], f"found {SPANS}, added {SPANS}").schema])
    searched = F.col("text").alias("text" + "".join(kept))  # longer than any other column's name
    return small_batches(docs.select(searched, *kept)).mapInArrow(rows, schema)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind in its usual order, with commas between."""
    order = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
