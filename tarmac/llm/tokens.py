"""Hashing all words of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
Each word's hash is a polynomial over a random value per byte, modulo 2^64: the
prefix sums over a whole batch give every word by one subtraction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_VALUES = np.random.default_rng(11).integers(1, 2 ** 64, 256, dtype=np.uint64)[_LOWER]
# An odd base has an inverse modulo 2^64, which shifts a sum back to the start of its word.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64; kept for the next batch."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS.get(base, np.zeros(0, np.uint64))[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in a row, and where each text starts and ends; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else \
        np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each word, and the number of words before each of the texts' ``bounds``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    step = inside[1:] != inside[:-1]
    # A text's end also ends its last word.
    joined = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]] if len(bounds) > 2 else bounds[:0]
    joined = np.unique(joined)
    edges = np.flatnonzero(step)
    if len(joined):
        edges = np.sort(np.concatenate((edges, joined, joined)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, np.searchsorted(starts, bounds)


# Texts are hashed in groups of about this many bytes, which bounds the arrays that takes.
GROUP_BYTES = 2 << 20


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES):
    """Slices ``(first row, row count)`` of a string column with about ``group_bytes`` of text each."""
    lengths = np.asarray(column.cast(pa.large_binary()).fill_null(b"").to_pandas().map(len), np.int64)
    group = np.cumsum(lengths) // group_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    yield from zip(starts.tolist(), np.diff(starts, append=len(column)).tolist())
