"""Packing encoded documents into rows of equal length for training.

Each task packs what it reads in pools of a bounded number of tokens, so
nothing is shuffled.  Longer documents are cut into pieces that say where they
start, so every document can be put together again.  Pieces go, longest first,
to the row with the least room that still fits them; a segment tree over the
free places finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farebox.llm.bpe import read_vocabulary, shared_encoder
from farebox.llm.storage import small_batches

ROW_TOKENS = 2048
POOL_TOKENS = 1 << 22


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Indexes of the pieces in each row, by best fit in order of decreasing size."""
    leaves = 1 << room.bit_length()
    filled = [0] * (2 * leaves)  # rows below each node, by free places
    by_room: list[list[int]] = [[] for _ in range(leaves)]
    rows: list[list[int]] = []

    def count(free: int, change: int) -> None:
        node = free + leaves
        while node:
            filled[node] += change
            node >>= 1

    def least_room(size: int) -> int:
        """The smallest number of free places, ``size`` at least, that a row has; or -1."""
        node = size + leaves
        while not filled[node]:
            while node & 1:  # a right child: go on from its parent
                node >>= 1
            if not node:
                return -1
            node += 1
        while node < leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        return node - leaves

    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = least_room(sizes[piece])
        if free < 0:
            rows.append([])
            row, free = len(rows) - 1, room
        else:
            row = by_room[free].pop()
            count(free, -1)
        rows[row].append(piece)
        by_room[free - sizes[piece]].append(row)
        count(free - sizes[piece], 1)
    return rows


SCHEMA = ("row_id string, n_tokens int, input_ids binary, position_ids binary, segment_ends array<int>, "
          "doc_ids array<bigint>, doc_starts array<bigint>")


def pack_documents(docs: DataFrame, path: str, row_tokens: int = ROW_TOKENS, end_id: int = 50256) -> DataFrame:
    """Rows of ``row_tokens`` ids from ``docs`` (``doc_id``, ``text``).

    Every document is followed by ``end_id``, which also fills the rows.
    ``input_ids`` and ``position_ids`` are little-endian unsigned 16-bit
    integers; positions start at 0 in every segment.  ``segment_ends`` starts
    with 0 and gives the cumulative lengths; ``doc_ids`` and ``doc_starts`` say
    which token of which document each segment starts with.  A null or empty
    text is its end token alone.
    """
    if not 1 < row_tokens <= 1 << 16:
        raise ValueError("a row holds 2 to 65,536 tokens")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def packed(pool: list[tuple[int, int, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
        counting = np.arange(row_tokens, dtype="<u2")
        rows = best_fit([len(ids) for _, _, ids in pool], row_tokens)
        for some in range(0, len(rows), 1000):
            out = []
            for n, row in enumerate(rows[some:some + 1000], some):
                parts = [pool[i][2] for i in row]
                ends = np.cumsum([0, *map(len, parts)])
                fill = row_tokens - int(ends[-1])
                out.append((f"{name}-{n}", int(ends[-1]),
                            np.concatenate([*parts, np.full(fill, end_id, "<u2")]).tobytes(),
                            np.concatenate([*(counting[:len(p)] for p in parts), counting[:fill]]).tobytes(),
                            ends.tolist(), [pool[i][0] for i in row], [pool[i][1] for i in row]))
            kinds = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()),
                     pa.list_(pa.int64())]
            names = ["row_id", "n_tokens", "input_ids", "position_ids", "segment_ends", "doc_ids", "doc_starts"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, pools = shared_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        if len(encoder.token_ends) - 1 > 1 << 16:
            raise ValueError("ids of this vocabulary do not fit 16 bits")
        pool, held = [], 0
        end = np.array([end_id], "<u2")
        for batch in batches:
            for some in range(0, batch.num_rows, 256):
                part = batch.slice(some, 256)
                found = encoder.encode_all([t or "" for t in part.column(1).to_pylist()])
                for doc, ids in zip(part.column(0).to_pylist(), found):
                    ids = np.append(np.frombuffer(ids, "<u4").astype("<u2"), end)
                    pool += [(doc, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                    held += len(ids)
                    if held >= POOL_TOKENS:
                        yield from packed(pool, f"{task}-{pools}")
                        pool, held, pools = [], 0, pools + 1
        if pool:
            yield from packed(pool, f"{task}-{pools}")
        encoder.forget()

    return small_batches(docs.select("doc_id", "text")).mapInArrow(rows, SCHEMA)
