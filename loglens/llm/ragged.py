"""Numpy helpers for many texts at once, held as one flat array of characters.

A batch of texts becomes one array of code points (or bytes) in which texts
stand one after the other with a blank between them.  Words are given by
their start and end in that array, so that finding, hashing and counting them
needs no Python loop over words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

SPACE, LETTER, NUMBER, OTHER, MARKER = range(5)
#: Codes from here on stand for whole marker strings, not for characters.
FIRST_MARKER = sys.maxunicode + 1
#: Characters to work on at once where memory counts: each takes up to a hundred bytes, and workers keep most of what they once had.
FEW_CHARACTERS = 250_000
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def slices(texts: Sequence[str], limit: int = 1_000_000) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``limit`` characters; a longer text stands alone."""
    begin = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def as_text(values) -> list[str]:
    """Texts of a pandas column; null becomes the empty text."""
    return [v if isinstance(v, str) else "" for v in values]


def characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a blank after each, and where each text begins (one entry more than texts)."""
    flat = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return flat, np.cumsum([0, *(len(t) + 1 for t in texts)])


def utf8(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """As ``characters``, in UTF-8 bytes."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8), np.cumsum([0, *(len(t) + 1 for t in encoded)])


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other; markers follow."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(FIRST_MARKER)), np.uint8, FIRST_MARKER)
    table[WHITE_SPACE] = SPACE
    return np.append(table, np.full(16, MARKER, np.uint8))


@lru_cache(maxsize=1)
def combining() -> np.ndarray:
    """Marks characters that belong to the letter before them, such as vowel signs and accents."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "M" for c in range(FIRST_MARKER)), bool, FIRST_MARKER)


@lru_cache(maxsize=1)
def unassigned() -> np.ndarray:
    """Marks code points that Python's Unicode tables don't know; newer tables may call them letters or digits."""
    return np.fromiter((c < FIRST_MARKER and unicodedata.category(chr(c)) == "Cn" for c in range(FIRST_MARKER + 16)), bool, FIRST_MARKER + 16)


def runs(kind: np.ndarray, single: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one kind other than white space; kinds in ``single`` never form runs."""
    cut = np.empty(len(kind) + 1, bool)
    cut[0] = cut[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    for k in single:
        cut[:-1] |= kind == k
        cut[1:] |= kind == k
    edges = np.flatnonzero(cut)
    full = kind[edges[:-1]] != SPACE
    return edges[:-1][full], edges[1:][full]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p, dtype=np.uint64))
    return both[0], both[1]


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same for equal spans wherever they stand.

    Prefix sums of a polynomial give all spans at once: the difference of two
    sums is the span's polynomial, shifted back to position 0.
    """
    power, back = _powers(1 << int(len(flat)).bit_length())
    value = (flat.astype(np.uint64) + np.uint64(1)) * _MIX
    value ^= value >> np.uint64(29)
    value *= power[: len(flat)]
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return scramble((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every window of ``n`` neighbouring 64-bit values."""
    out = np.zeros(max(0, len(values) - n + 1), np.uint64)
    for j in range(n):
        out = scramble(out + np.uint64(j + 1)) + values[j : j + len(out)]
    return scramble(out)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of the given ranges, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(before - starts, lengths)
