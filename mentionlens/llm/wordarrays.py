"""Texts as numpy arrays: code points, runs of like characters, and 64-bit hashes of those runs.

Splitting and hashing words one by one in Python costs about a microsecond a
word.  Here the texts of a batch are laid end to end as one array of code points
and every step is a numpy operation over all of them.  Callers feed slices of at
most a few million characters (``text_slices``), so memory does not depend on the
batch; one text longer than that makes a slice of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np

SLICE_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))

SPACE, WORD, SYMBOL = 0, 1, 2


def text_slices(texts: Sequence[str | None], chars: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` slices of at most ``chars`` characters; a missing text counts as empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > chars:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array, each followed by a line break, and where each begins (with the end at last)."""
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)), out=starts[1:])
    return points, starts


def _table(value: Callable[[str], int], kind: type) -> np.ndarray:
    return np.fromiter((value(chr(c)) for c in range(sys.maxunicode + 1)), kind, sys.maxunicode + 1)


@lru_cache(maxsize=None)
def letters() -> np.ndarray:
    """By code point: 1 for a letter."""
    return _table(str.isalpha, np.uint8)


@lru_cache(maxsize=None)
def lowered() -> np.ndarray:
    """By code point: its lower-case code point (itself where that is not one character)."""
    return _table(lambda c: ord(low) if len(low := c.lower()) == 1 else ord(c), np.uint32)


@lru_cache(maxsize=None)
def kinds() -> np.ndarray:
    """By code point: SPACE, WORD for letters and digits, SYMBOL for the rest."""
    return _table(lambda c: SPACE if c.isspace() or c < " " else WORD if c.isalnum() else SYMBOL, np.uint8)


@lru_cache(maxsize=None)
def ascii_visible() -> np.ndarray:
    """By code point: 0 for space and the controls from tab to carriage return, 1 for the rest."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


def lower_ascii(points: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, all else as it is."""
    return np.where((points >= 65) & (points <= 90), points + np.uint32(32), points)


def runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of one class other than 0."""
    edges = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    starts = np.concatenate(([0], edges))
    ends = np.concatenate((edges, [len(classes)]))
    held = classes[starts] != 0
    return starts[held], ends[held]


def rows_of(positions: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Which text each position lies in."""
    return np.searchsorted(text_starts, positions, side="right") - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a fixed one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(max(n, 2 * SLICE_CHARS) + 1, base, np.uint64)
            table[0] = 1
            made.append(np.cumprod(table, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def run_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the characters of each run; equal runs have equal hashes wherever they stand."""
    powers, inverses = _power_tables(len(points))
    prefix = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(scramble(points.astype(np.uint64) + np.uint64(1)) * powers[:len(points)], out=prefix[1:])
    return scramble((prefix[ends] - prefix[starts]) * inverses[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive word hashes."""
    count = max(len(words) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = scramble(total + words[i:i + count] + np.uint64(i + 1))
    return total
