"""Word shingles of texts as sets of 64-bit numbers."""

from __future__ import annotations

import numpy as np

_DRAW = np.random.default_rng(20_240_229)
_PLACE = _DRAW.integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, hashed and sorted.

    Words are runs without space, tab, line feed, vertical tab, form feed or
    carriage return, with A-Z in lower case. A text of fewer words has its whole
    sequence as one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else np.concatenate(
        [np.zeros(starts[0], np.int64), np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    weight = _PLACE[place & 4095] * ((place >> 12) * 2 + 1).astype(np.uint64)
    words = mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * weight * letter, starts))
    count = min(width, len(words))
    windows = len(words) - count + 1
    total = np.full(windows, count, np.uint64)
    for i in range(count):
        total = mixed(total + words[i : i + windows])
    return np.unique(total)
