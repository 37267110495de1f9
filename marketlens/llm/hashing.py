"""Vectorised 64-bit hashes of words and word windows, for use inside Arrow tasks.

Hashes depend on the text alone, so any task on any executor gives the same
value. Words are runs of bytes other than ASCII white space, with A-Z lowered.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a fixed bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_LETTERS = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def _power(kind: str, factor: int, count: int) -> np.ndarray:
    """The first powers of an odd factor; the table grows to the longest text seen by the task."""
    table = _powers.get(kind)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 16), factor, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = table = np.multiply.accumulate(table)
    return table[:count]


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values start and end."""
    edges = np.zeros(len(inside) + 2, dtype=np.int8)
    edges[1:-1] = inside
    change = np.diff(edges)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of bytes, the same wherever the span stands."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    running = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[raw] * _power("up", _BASE, len(raw)), out=running[1:])
    return mix((running[ends] - running[starts]) * _power("down", _INVERSE, len(raw))[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    raw = np.frombuffer(data, dtype=np.uint8)
    return span_hashes(raw, *spans(~_SPACE[raw]))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` words; a shorter text is one window."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct window hashes of a text; empty for a null or blank text."""
    return np.unique(window_hashes(word_hashes((text or "").encode("utf-8", "surrogatepass")), size))
