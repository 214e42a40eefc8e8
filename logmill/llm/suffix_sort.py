"""Suffix sort with hash comparisons.

Prefix hashes of a polynomial tell in one step whether two stretches are equal,
so the common extension of two suffixes is found by binary search and a
comparison takes a logarithmic number of steps.  A mergesort places all
suffixes of a level at once.  Neighbours are checked byte by byte at the end.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np

_U = np.uint64
BASE = _U(0x5851F42D4C957F2D)
BYTES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(2 ** bits, base, np.uint64)]))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base ** i`` for ``i`` up to ``n`` at least, modulo 2 ** 64."""
    return _powers(max(16, int(n).bit_length()), int(base))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each prefix; stretches compare by difference, scaled by where they start."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers(len(data))[:len(data)])])


class Suffixes:
    """Stretches of ``data`` from ``start``, ``length`` long (255 at most), to be sorted within groups.

    ``group`` rises from stretch to stretch.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray):
        self.data, self.start, self.length, self.group = data, start, length, group
        self.hashes, self.powers = prefix_hashes(data), powers(len(data))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of stretches ``a`` and ``b``."""
        x, y = self.start[a], self.start[b]
        px, py, hx, hy = self.powers[x], self.powers[y], self.hashes[x], self.hashes[y]
        most, found = np.minimum(self.length[a], self.length[b]), np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            longer = found + step
            fits = longer <= most
            longer = np.where(fits, longer, 0)
            fits &= (self.hashes[x + longer] - hx) * py == (self.hashes[y + longer] - hy) * px
            found = np.where(fits, longer, found)
        return found

    def less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = self.common(a, b)
        ends = (n == self.length[a]) | (n == self.length[b])
        at = np.where(ends, 0, n)
        last = len(self.data) - 1
        return np.where(ends, self.length[a] < self.length[b],
                        self.data[np.minimum(self.start[a] + at, last)] < self.data[np.minimum(self.start[b] + at, last)])

    def sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """Order of the stretches, and how much each shares with the one before it (-1: another group)."""
        n = len(self.start)
        order, first = np.arange(n), np.searchsorted(self.group, self.group)
        size, place = np.searchsorted(self.group, self.group, "right") - first, np.arange(n) - first
        width = 1
        while width < size.max(initial=0):
            run = place // width
            other = (run ^ 1) * width
            low, high = np.zeros(n, np.int64), np.clip(size - other, 0, width)
            while len(i := np.flatnonzero(low < high)):
                middle = (low[i] + high[i]) // 2
                own, theirs = order[i], order[first[i] + other[i] + middle]
                left = run[i] % 2 == 0
                # A stretch of the left run goes before equal ones, one of the right run after them.
                after = self.less(np.where(left, theirs, own), np.where(left, own, theirs)) ^ ~left
                low[i], high[i] = np.where(after, middle + 1, low[i]), np.where(after, high[i], middle)
            merged = np.empty(n, np.int64)
            merged[first + run // 2 * 2 * width + place % width + low] = order
            order, width = merged, 2 * width
        shared = np.full(n, -1)
        same = np.flatnonzero(np.diff(self.group, prepend=-1) == 0) if n else order
        shared[same] = self.common(order[same - 1], order[same])
        return (order, shared) if self._right(order, shared, same) else self._plain()

    def _right(self, order: np.ndarray, shared: np.ndarray, at: np.ndarray) -> bool:
        """Whether bytes bear out what the hashes said of neighbours."""
        a, b, n = order[at - 1], order[at], shared[at]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        if (self.data[np.repeat(self.start[a], n) + step] != self.data[np.repeat(self.start[b], n) + step]).any():
            return False
        inside = n < np.minimum(self.length[a], self.length[b])
        a, b, n = a[inside], b[inside], n[inside]
        return bool((self.data[self.start[a] + n] < self.data[self.start[b] + n]).all())

    def _plain(self) -> tuple[np.ndarray, np.ndarray]:
        """The same by comparing bytes, for the case that two hashes collided."""
        text = [self.data[s:s + n].tobytes() for s, n in zip(self.start, self.length)]
        order = sorted(range(len(text)), key=lambda i: (self.group[i], text[i]))
        shared = [-1 if not k or self.group[order[k - 1]] != self.group[i] else len(commonprefix([text[order[k - 1]], text[i]]))
                  for k, i in enumerate(order)]
        return np.array(order, np.int64), np.array(shared, np.int64)
