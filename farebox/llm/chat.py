"""Chat formatting with a loss mask over tokens.

A conversation is rendered as one text, ``<|im_start|>role<|im_sep|>text<|im_end|>``
for each turn, and encoded once with the offsets of its tokens.  The markers are
tokens of their own, so no token reaches over the edge of a text.  A binary
search over the sorted token offsets finds the tokens of each assistant text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from farebox.llm.bpe import read_vocabulary
from farebox.llm.storage import small_batches

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.S)
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """The text with a backslash more inside every ``<|``, so that it holds no marker."""
    return _OPENING.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def chat_tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with the markers added behind it."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (START, SEPARATOR, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the sorted spans in it that the loss is for."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        parts += [head, body, END]
        if role == trained and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for the tokens (rows of start and end, sorted) that share characters with a span."""
    edges = np.zeros(len(offsets) + 1, np.int64)
    if spans:
        starts, ends = np.array(spans).T
        np.add.at(edges, np.searchsorted(offsets[:, 1], starts, "right"), 1)
        np.add.at(edges, np.searchsorted(offsets[:, 0], ends, "left"), -1)
    return np.cumsum(edges[:-1]) > 0


def read_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_texts(tokenizer: Tokenizer, ids: np.ndarray, mask: np.ndarray) -> list[str]:
    """The text of each run of tokens under the mask."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
            for a, b in edges.reshape(-1, 2)]


def format_conversations(turns: DataFrame, path: str, trained: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted``, ``input_ids`` and ``loss_mask`` for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text is empty.  Rows stand by turn, null first; equal turns by role and
    text.  Only the texts of role ``trained`` are under the mask.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary.value)
        for batch in batches:
            out = []
            for found in batch.column(1):
                formatted, spans = render([(t["role"], t["text"]) for t in found.as_py()], trained)
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                out.append((formatted, encoded.ids, loss_mask(np.array(encoded.offsets).reshape(-1, 2), spans)))
            columns = zip([*zip(*out)] or [()] * 3, (pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in columns)],
                                             ["conv_id", "formatted", "input_ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return small_batches(whole).mapInArrow(rows, f"conv_id {kind}, formatted string, input_ids array<int>, loss_mask array<boolean>")


def chat_digests(formatted: DataFrame, path: str) -> DataFrame:
    """What formatted conversations hold, read back from their tokens.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` are of the texts under the loss mask.
    """
    import hashlib

    vocabulary = formatted.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary.value)
        for batch in batches:
            out = []
            for ids, mask in zip(batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                text = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
                turns, loss = read_turns(text), "".join(masked_texts(tokenizer, ids, mask))
                out.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                            len(loss), digest(loss), len(text)))
            kinds = pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip([*zip(*out)] or [()] * 5, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        rows, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")
