"""Hashes of the words of many texts at once, for work inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are worked on together up to this many bytes, which bounds a task's memory.
SLICE_BYTES = 4_000_000

_rng = np.random.default_rng(7)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_ascii = np.arange(256, dtype=np.uint8)
LOWER = np.where((_ascii >= 65) & (_ascii <= 90), _ascii + 32, _ascii).astype(np.uint8)
# Separators: ASCII white space, or all of ASCII but digits and letters.
WHITE_SPACE = np.isin(_ascii, np.frombuffer(b" \t\n\v\f\r", np.uint8))
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.multiply.accumulate(np.full(n, base, np.uint64))
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of up to ``most`` bytes together, with the first one's place."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, texts[first:]


def words(texts: list[bytes], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z lower-cased, and the number of words of each text."""
    data = LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    inside = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    before, last = edges[0::2], edges[1::2]
    sums = np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)))
    hashes = (sums[last] - sums[before]) * _powers_of(_BASE_INVERSE, len(data))[before]
    ends = np.cumsum([len(text) + 1 for text in texts])
    return mix(hashes), np.diff(np.searchsorted(before, ends), prepend=0)
