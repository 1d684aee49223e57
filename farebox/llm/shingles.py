"""Hashed words and shingles of whole text columns, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes; one longer text is a group of its own.
CHUNK_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def text_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of groups of consecutive texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and where each text's words start among them.

    Words are runs of bytes other than space and ASCII line breaks and tabs;
    A-Z count as a-z.  After each word come its first bytes, as many as each
    of ``beginnings`` says; those of a shorter word are the word itself.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.ones(n + 1, bool)
    np.take(_SPACE, data, out=edge[1:])
    inside = ~edge[1:]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    before = edge[1:].copy()
    before[offsets[1:-1][offsets[1:-1] > 0] - 1] = True
    before[-1] = True
    ends = np.flatnonzero(inside & (before | np.append(~inside[1:], True))) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power("up", _STEP, n), dtype=np.uint64, out=sums[1:])
    before, scale = sums[starts], _power("down", _BACK, n)[starts]
    hashes = [mixed((sums[stop] - before) * scale)
              for stop in (ends, *(np.minimum(ends, starts + size) for size in beginnings))]
    first = np.searchsorted(starts, offsets)
    return (np.column_stack(hashes).reshape(-1), first * len(hashes)) if beginnings else (hashes[0], first)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A shorter text is one run; a text without words has none.
    """
    weights = mixed(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for j, w in enumerate(weights):
            runs += words[j:j + len(runs)] * w
        runs = mixed(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                found = np.sort(runs[a:b - size + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                yield mixed(np.array([(words[a:b] * weights[:b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield runs[:0]
