"""Sorting suffixes of a text whose comparisons take logarithmic time.

Prefix sums of a polynomial hash give the hash of any substring at once.  The
length that two suffixes have in common is found by binary search over such
hashes, and the byte after it decides their order.  A mergesort uses this
comparison for all suffixes of a level together.
"""

from __future__ import annotations

import numpy as np

from tarmac.llm.tokens import mix, powers

_VALUES = np.random.default_rng(5).integers(1, 2 ** 64, 256, dtype=np.uint64)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes that are hashed at a time, so that the arrays stay in a core's cache.
_PART = 64 << 10


class HashedText:
    """Bytes with the prefix hashes that compare their substrings."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        scale = powers(_BASE, len(data))
        for low in range(0, len(data), _PART):
            terms = _VALUES[data[low:low + _PART]] * scale[low:low + _PART]
            terms[:1] += self._sums[low:low + 1]
            np.cumsum(terms, out=self._sums[low + 1:low + 1 + len(terms)])
        self._shift = powers(_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each substring ``data[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """How many of the next ``length`` bytes from ``a`` and ``b`` agree, by binary search."""
        result = np.full(len(a), length)
        differ = np.flatnonzero(~self._same(a, b, length))
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length)  # shared: at least low, below high
        for _ in range((length - 1).bit_length()):
            middle = (low + high) // 2
            same = self._same(a + low, b + low, middle - low)
            low, high = np.where(same, middle, low), np.where(same, high, middle)
        result[differ] = low
        return result

    def _same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the next ``length`` bytes have one hash."""
        return (self._sums[a + length] - self._sums[a]) * self._shift[a] \
            == (self._sums[b + length] - self._sums[b]) * self._shift[b]

    def less(self, a: np.ndarray, b: np.ndarray, length: int, or_equal: np.ndarray) -> np.ndarray:
        """Whether the ``length`` bytes from ``a`` come before those from ``b`` (or equal them, if asked)."""
        shared = self.common(a, b, length)
        differ = shared < length
        at = np.minimum(shared, length - 1)
        return np.where(differ, self.data[a + at] < self.data[b + at], or_equal)

    def agreeing_bytes(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """As ``common``, but from the bytes themselves, so that a hash collision changes nothing."""
        same, shared = np.ones(len(a), bool), np.zeros(len(a), np.int64)
        for i in range(length):
            same &= self.data[a + i] == self.data[b + i]
            shared += same
        return shared


def sort_suffixes(text: HashedText, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Order of ``starts`` by group, and within a group by the next ``length`` bytes."""
    order = np.argsort(groups, kind="stable")
    first = np.flatnonzero(np.diff(groups[order], prepend=groups[order[:1]] - 1)) if len(order) else order
    sizes = np.diff(first, append=len(order))
    width = 1
    while width < sizes.max(initial=0):
        # Slots of the groups with more than one run; each run is merged with its neighbour.
        long = sizes > width
        base = np.repeat(first[long], sizes[long])
        size = np.repeat(sizes[long], sizes[long])
        place = np.arange(len(base)) - np.repeat(np.cumsum(sizes[long]) - sizes[long], sizes[long])
        run = place // width
        low = np.minimum((run ^ 1) * width, size)
        high = np.minimum(low + width, size)
        other, own = low.copy(), starts[order[base + place]]
        right = run % 2 == 1  # equal suffixes of the left run go first
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = text.less(starts[order[base[open_] + middle]], own[open_], length, right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = base + (run // 2) * 2 * width + place % width + (low - other)
        merged = order.copy()
        merged[target] = order[base + place]
        order = merged
        width *= 2
    return order
