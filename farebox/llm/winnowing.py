"""Document fingerprints by winnowing, in SQL functions only.

A text becomes a sequence of pieces: words, and in longer runs without a space
the ``PIECE_CHARS`` characters from every character on, so that pieces do not
depend on where a run starts.  Every
``gram`` pieces are hashed, and each window of ``window`` neighbouring hashes
keeps its smallest one, the rightmost on ties.  Two texts that share
``gram + window - 1`` pieces in a row therefore share a kept hash, and the kept
positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_CHARS = 24
GRAM = 3
WINDOW = 4
#: The low bits of a packed entry count down from here, so that the smallest entry is the rightmost.
_LAST = (1 << 31) - 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _windows(entries: Column, window: int) -> Column:
    """The smallest entry of every window; a shorter sequence is one window."""
    full = F.transform(F.sequence(F.lit(0), F.size(entries) - window),
                       lambda i: F.least(*[F.get(entries, i + j) for j in range(window)]))
    return F.when(F.size(entries) > window, full).otherwise(F.array(F.array_min(entries)))


def _entries(pieces: Column, gram: int) -> Column:
    """Hash and position of every gram, packed; fewer pieces than a gram are one gram."""
    def packed(gram_hash: Column, at: Column) -> Column:
        high = F.shiftleft(F.shiftrightunsigned(gram_hash, 32), 31)
        return high.bitwiseOR(F.lit(_LAST).cast("long") - at)

    grams = F.transform(
        F.sequence(F.lit(0), F.size(pieces) - gram),
        lambda i: packed(F.xxhash64(*[F.get(pieces, i + j) for j in range(gram)]), i))
    return F.when(F.size(pieces) >= gram, grams).otherwise(F.array(packed(F.xxhash64(pieces), F.lit(0))))


def _piece_pattern() -> str:
    """Finds the pieces of a text as its first group: whole shorter words, or a piece at every character."""
    char = "[^\\x20\\x09-\\x0D]"
    rest = f"{char}{{1,{PIECE_CHARS - 1}}}+(?!{char})"
    return f"(?=((?<!{char}){rest}|{char}{{{PIECE_CHARS}}}))(?:{rest}|{char})"


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text in order of position, packed with their positions.

    Letter case and white space do not matter.  A null, empty or blank text has
    an empty fingerprint; equal texts have equal ones.
    """
    if gram < 1 or window < 2:
        raise ValueError("gram must be at least 1 and window at least 2")
    pieces = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_piece_pattern()), F.lit(1))
    kept = _let(pieces, lambda p: F.when(
        F.size(p) > 0,
        _let(_entries(p, gram), lambda e: F.array_distinct(_windows(e, window)))))
    return F.coalesce(kept, F.array().cast("array<bigint>"))


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 31)))


def positions(kept: Column) -> Column:
    """The piece at which each kept gram starts."""
    return F.transform(kept, lambda x: F.lit(_LAST).cast("long") - x.bitwiseAND(F.lit(_LAST).cast("long")))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: ``hash@position`` for each kept gram."""
    last = F.lit(_LAST).cast("long")
    return F.array_join(F.transform(kept, lambda x: F.concat(
        F.shiftright(x, 31).cast("string"), F.lit("@"),
        (last - x.bitwiseAND(last)).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of the hashes of two hash sets that both have, 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(left, right))
    return _let(shared, lambda both: F.when(
        (F.size(left) + F.size(right)) == 0, F.lit(1.0)).otherwise(
        both / (F.size(left) + F.size(right) - both)))
