"""Words and byte windows of UTF-8 texts as 64-bit codes, computed over whole Arrow buffers.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Codes are polynomial sums modulo 2^64 over
random byte values, mixed at the end: equal strings have equal codes wherever
they stand, and unequal ones share a code with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 20)
        for key, step in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, step, np.uint64)
            row[0] = 1
            _powers[key] = np.multiply.accumulate(row)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about max_bytes together: first row, bytes, and offsets of the rows in them.

    A null counts as an empty text; a text longer than max_bytes comes alone and whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        own = offsets[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def prefix_codes(data: np.ndarray, folded: bool = False) -> np.ndarray:
    """Running sums from which span_codes() takes the code of any span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if folded else _BYTES)[data] * powers(len(data))[0], out=total[1:])
    return total


def span_codes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((total[ends] - total[starts]) * powers(len(total))[1][starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words, and for each text the index of its first word, with the total at the end."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.ones(n + 1, bool)
    edge[1:n] = _SPACE[data[:-1]]
    edge[offsets] = True
    inside = ~_SPACE[data]
    starts = np.flatnonzero(inside & edge[:n])
    edge[1:n] = _SPACE[data[1:]]
    edge[offsets] = True
    return starts, np.flatnonzero(inside & edge[1:]) + 1, np.searchsorted(starts, offsets)


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words (A-Z as a-z), and for each text the index of its first word, with the total at the end."""
    starts, ends, first = word_spans(data, offsets)
    return span_codes(prefix_codes(data, folded=True), starts, ends), first
