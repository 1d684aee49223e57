"""Allow and block rules for urls, matched in a broadcast trie.

The trie goes over the labels of the host from the last to the first, then over
the segments of the path.  The rule with the most host labels decides, then the
one with the longest path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Rules go to every executor whole.
MOST_RULES = 1_000_000
_UPPER = {c: c + 32 for c in range(65, 91)}
_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_SEGMENT = re.compile(r"[^/]*/|[^/]+", re.S)


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class _Node:
    __slots__ = ("below", "paths", "rule", "starts")

    def __init__(self):
        self.below: dict[str, _Node] = {}  # next host label, or next whole path segment
        self.paths: _Node | None = None  # for a host: where its paths start
        self.rule: tuple[str, str] | None = None
        self.starts: dict[str, tuple[str, str]] = {}  # rules that end within a segment


class UrlTrie:
    """Rules ``(verdict, host, path)``; a block rule replaces an allow rule for the same place."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        if len(rules) > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        self.root = _Node()
        for verdict, host, path in sorted(rules):
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            host, node = host.translate(_UPPER), self.root
            for label in reversed(host.split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node, said = node.paths, (host + path, verdict)
            parts = _SEGMENT.findall(path)
            rest = parts.pop() if parts and not parts[-1].endswith("/") else ""
            for part in parts:
                node = node.below.setdefault(part, _Node())
            if rest:
                node.starts[rest] = said
            else:
                node.rule = said

    @staticmethod
    def _by_path(node: _Node, path: str) -> tuple[str, str] | None:
        best = node.rule
        for part in _SEGMENT.findall(path):
            best = next((node.starts[part[:n]] for n in range(len(part), 0, -1) if part[:n] in node.starts), best) \
                if node.starts else best
            node = node.below.get(part)
            if node is None:
                break
            best = node.rule or best
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Rule and verdict of the longest rule that fits, or None."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.paths:
                best = self._by_path(node.paths, path) or best
        return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow",
               keep: list[str] | None = None) -> DataFrame:
    """``pages`` (or the columns ``keep`` of it) with ``host``, ``path``, ``rule`` and ``verdict`` of ``url``.

    A url that no rule fits, such as a null one, gets a null rule and the
    verdict ``otherwise``.  Columns of these names are replaced.
    """
    new = ["host", "path", "rule", "verdict"]
    kept = [n for n in (pages.columns if keep is None else keep) if n not in new]
    shared = pages.sparkSession.sparkContext.broadcast(list(rules))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = UrlTrie(shared.value)
        for batch in batches:
            places = [split_url(url) for url in batch.column(0).to_pylist()]
            found = [trie.match(*place) or (None, otherwise) for place in places]
            columns = [*zip(*places)] + [*zip(*found)] if places else [()] * 4
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *(pa.array(c, pa.string()) for c in columns)],
                                             [*batch.schema.names[1:], *new])

    schema = StructType([*pages.select(*kept).schema, *(StructField(n, StringType()) for n in new)])
    return pages.select(F.col("url").alias("judged url"), *kept).mapInArrow(rows, schema)
