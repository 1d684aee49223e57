"""Byte-pair encoding by backtracking, and decoding through an offset table.

An Aho-Corasick pass finds the longest token that ends at every byte.  From the
end of a piece, the encoder takes it if it is compatible with the token after
it, that is if merging the bytes of both gives just these two tokens; else it
tries the next shorter one, and steps back when none is left.  A sequence in which all neighbours are
compatible is the one that the merges give, so no text needs the merges
themselves, and the work grows with the length of the text only.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from farebox.llm.storage import small_batches

#: Unicode white space, as a character class.
_WHITE = r"\t-\r \x85\xa0  -     　"
#: Pieces that are encoded apart: contractions, letters, digits, other signs and white space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: White space and what follows up to the next white space; no piece reaches over its end.
SPANS = re.compile(rf"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Encoded spans that a worker remembers before it starts afresh.
REMEMBERED = 300_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _automaton(tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[bytes, int]]:
    """Aho-Corasick over the tokens: moves, each state's row of them, failure links, the longest token that ends in a state, and states.

    A state that no longer token goes on from moves as its failure link does, so it has no row of its own.
    """
    states = {b"": 0}
    for token in tokens:
        for n in range(1, len(token) + 1):
            states.setdefault(token[:n], 0)
    for n, known in enumerate(sorted(states, key=len)):
        states[known] = n
    above = np.array([states[s[:-1]] for s in states], np.int32)
    order = np.array(list(states.values()))
    parent, byte, depth = (np.zeros(len(states), np.int32) for _ in range(3))
    parent[order], byte[order], depth[order] = above, [s[-1] if s else 0 for s in states], [len(s) for s in states]
    last = np.full(len(states), -1, np.int32)
    for token, i in tokens.items():
        last[states[token]] = i
    inner = np.isin(np.arange(len(states)), parent)
    row = np.cumsum(inner, dtype=np.int32) - 1
    moves, fail = np.zeros((row[-1] + 1, 256), np.int32), np.zeros(len(states), np.int32)
    for level in range(depth.max() + 1):
        here, below = np.flatnonzero(depth == level), np.flatnonzero(depth == level + 1)
        own, other = here[inner[here]], here[~inner[here]]
        moves[row[own]] = moves[row[fail[own]]]
        row[other] = row[fail[other]]
        last[here] = np.where(last[here] < 0, last[fail[here]], last[here])
        if level:
            fail[below] = moves[row[fail[parent[below]]], byte[below]]
        moves[row[parent[below]], byte[below]] = below
    return moves, row, fail, last, states


class BytePairEncoder:
    """Encodes and decodes as a byte-level vocabulary file says; made from the file's text."""

    def __init__(self, vocabulary: str):
        said = json.loads(vocabulary)
        letters = _byte_letters()
        plain = {t: bytes(letters[c] for c in t) for t in said["model"]["vocab"] if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in said["added_tokens"]}
        ids = {plain[t]: i for t, i in said["model"]["vocab"].items() if t in plain and t not in self.special}
        self._special_at = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        size = max([*ids.values(), *self.special.values()]) + 1

        #: When the merges make a token (-1: a byte) and of which two, by id; the same by pair, in order of pairs.
        self.made, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        merges = [m.split(" ") if isinstance(m, str) else m for m in said["model"]["merges"]]
        pairs = np.array([(ids[plain[a]], ids[plain[b]], ids[plain[a] + plain[b]]) for a, b in merges]).reshape(-1, 3)
        self.made[pairs[:, 2]] = np.arange(len(pairs))
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self._rank_order = np.argsort(keys)
        self._rank_keys = np.append(keys[self._rank_order], 1 << 62)
        self._rank_order = np.append(self._rank_order, len(pairs))
        #: Pairs whose compatibility is known, each in the one place that its hash gives.
        self._pair_keys, self._pair_fits = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

        self._moves, self._row, fail, self._longest, states = _automaton(ids)
        self._shorter = np.full(size, -1, np.int32)  # the longest token that is a proper end of this one
        for token, i in ids.items():
            self._shorter[i] = self._longest[fail[states[token]]]
        self._spans: dict[str, bytes] = {}
        known = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        parts = [known.get(i, b"") for i in range(size)]
        self.token_ends = np.cumsum([0, *map(len, parts)])
        self.token_bytes = np.frombuffer(b"".join(parts), np.uint8)
        self._sizes = np.diff(self.token_ends)

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave each two tokens as they are side by side.

        Takes the merges at their boundary back, latest first.  Had the two
        parts that then meet a merge of their own before the one just taken
        back, it would have joined them.  Of equal merges the left one is first.
        """
        fits, until = np.ones(len(left), bool), np.full(len(left), len(self.made), np.int64)
        at = np.arange(len(left))
        while len(at):
            key = left << 32 | right
            found = np.searchsorted(self._rank_keys, key)
            joined = (self._rank_keys[found] == key) & (self._rank_order[found] < until)
            fits[at[joined]] = False
            of_left, of_right = self.made[left], self.made[right]
            go = ~joined & ((of_left >= 0) | (of_right >= 0))
            from_left = of_left > of_right
            until = np.where(from_left, of_left, of_right + 1)[go]
            left, right = (np.where(from_left, self.right[left], left)[go],
                           np.where(from_left, right, self.left[right])[go])
            at = at[go]
        return fits

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_compatible`` through the table of known pairs."""
        key = left.astype(np.int64) << 32 | right
        place = (key * 0x9E3779B97F4A7C1 >> 30) & (len(self._pair_keys) - 1)
        new = np.flatnonzero(self._pair_keys[place] != key)
        fits = self._pair_fits[place]
        if len(new):
            fits[new] = self._compatible(left[new].astype(np.int64), right[new].astype(np.int64))
            self._pair_keys[place[new]] = -1
            self._pair_fits[place[new]] = fits[new]
            self._pair_keys[place[new]] = key[new]
            mine = self._pair_keys[place[new]] == key[new]  # of several new pairs in a place, one stays
            self._pair_fits[place[new[mine]]] = fits[new[mine]]
        return fits

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where each piece's ids end; many pieces are encoded side by side.

        Tokens are found from the end of a piece: the automaton gives the
        longest one that ends at a byte, its links the next shorter ones.
        """
        sizes = np.array([len(p) for p in pieces], np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        states = np.zeros(len(data), np.int32)
        order = np.argsort(-sizes, kind="stable")
        longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(int(sizes.max(initial=0))), "right")
        at, state = starts[order], np.zeros(len(sizes), np.int32)
        for step, n in enumerate(longer.tolist()):
            here = at[:n] + step
            state = self._moves[self._row[state[:n]], data[here]]
            states[here] = state
        longest = self._longest[states]

        after = np.full(len(data) + 1, -1, np.int32)  # the token that starts at a place, while it holds
        dead = np.zeros(len(data) + 1, bool)
        place, begin, finish, next_ = ends.copy(), starts, ends, np.full(len(sizes), -1, np.int32)
        token = longest[place - 1]
        while len(place):
            start = place - self._sizes[token]
            good = ~dead[start] | (start == begin)
            check = np.flatnonzero(good & (next_ >= 0))
            good[check] = self.fits(token[check], next_[check])
            after[start[good]] = token[good]
            other = self._shorter[token]
            back = np.flatnonzero(~good & (other < 0))  # nothing fits before the next token: shorten that one
            place, next_ = np.where(good, start, place), np.where(good, token, next_)
            token = np.where(good, longest[place - 1], other)
            while len(back):
                dead[place[back]] = True
                last = next_[back]
                place[back] += self._sizes[last]
                token[back] = self._shorter[last]
                # a piece's end has no next token: the next piece's first one may be noted there
                next_[back] = np.where(place[back] == finish[back], -1, after[place[back]])
                back = back[token[back] < 0]
            on = place > begin
            place, begin, finish, next_, token = place[on], begin[on], finish[on], next_[on], token[on]
        # of the noted tokens, those count that follow one another from the start
        ids, owner, at, row = [], [], starts, np.arange(len(sizes))
        while len(at):
            found = after[at]
            ids.append(found)
            owner.append(row)
            at = at + self._sizes[found]
            on = at < ends[row]
            at, row = at[on], row[on]
        row = np.concatenate(owner) if owner else np.zeros(0, np.int64)
        out = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return out[np.argsort(row, kind="stable")].astype("<u4"), np.cumsum(np.bincount(row, minlength=len(sizes)))

    def _encode_spans(self, spans: list[str]) -> dict[str, bytes]:
        pieces, counts = [], []
        for span in spans:
            if span.isalpha() or span[0] == " " and span[1:].isalpha():
                pieces.append(span.encode())
                counts.append(1)
            else:
                some = PIECES.findall(span)
                pieces += [p.encode() for p in some]
                counts.append(len(some))
        ids, ends = self.encode_pieces(pieces)
        data, ends = ids.tobytes(), [0, *(4 * ends[np.cumsum(counts) - 1]).tolist()]
        return {span: data[a:b] for span, a, b in zip(spans, ends, ends[1:])}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; special tokens in it keep their ids."""
        parts = [[text] for text in texts]
        for special in self.special:
            for i, text in enumerate(texts):
                if special in text:
                    parts[i] = [t for t in self._special_at.split(text) if t]
        spans = [[t if t in self.special else SPANS.findall(t) for t in some] for some in parts]
        new = {s for some in spans for part in some if part.__class__ is list for s in part}.difference(self._spans)
        if len(self._spans) + len(new) > REMEMBERED:
            self._spans.clear()
            new = {s for some in spans for part in some if part.__class__ is list for s in part}
        if new:
            self._spans |= self._encode_spans(list(new))
        known = self._spans.__getitem__
        out = [b"".join([np.array([self.special[part]], "<u4").tobytes() if part.__class__ is str
                         else b"".join(map(known, part)) for part in some]) for some in spans]
        for long in [s for s in new if len(s) > 200]:
            del self._spans[long]
        return out

    def forget(self) -> None:
        """Frees what was remembered of earlier texts."""
        self._spans.clear()

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes of ids, special tokens included."""
        at = np.frombuffer(ids, "<u4")
        starts = self.token_ends[at]
        sizes = self.token_ends[at + np.uint32(1)] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.token_bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(total)].tobytes()


_encoders: dict[str, BytePairEncoder] = {}


def shared_encoder(vocabulary: str) -> BytePairEncoder:
    """The encoder of this worker, kept from task to task."""
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = BytePairEncoder(vocabulary)
    return _encoders[name]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit) and ``decoded`` (UTF-8 of the ids) of each row.

    A null text is encoded as an empty one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary.value)
        for batch in batches:
            for some in range(0, batch.num_rows, 256):
                part = batch.slice(some, 256)
                ids = encoder.encode_all([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])
        encoder.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInArrow(rows, f"doc_id {kind}, ids binary, decoded binary")
