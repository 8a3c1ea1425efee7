"""Hashes of many byte ranges at once, for tasks that work on batches of texts.

A running sum of ``table[byte] * base**position`` modulo 2**64 is taken once over
a buffer. The hash of any range is then a difference of two sums, shifted
back by the inverse power of its start, so words, lines, shingles and fixed-length
windows of a text all cost a few array operations and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.Generator(np.random.PCG64(20240101)).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}
#: Powers that a worker keeps from buffer to buffer; longer tables, for very long texts, are made anew and dropped.
_KEPT_POWERS = 1 << 19
#: Bytes of text that are worked on at once, so that a worker's memory does not follow the size of its batches.
GROUP_BYTES = 256 << 10


def _power_table(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**n`` modulo 2**64, or more of them."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, _KEPT_POWERS), base, dtype=np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n < _KEPT_POWERS:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes of ranges of one byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_TABLE[data] * _power_table(_BASE, n)[:n], out=self.sums[1:])
        self._back = _power_table(_INVERSE, n)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each range ``[start, end)``; equal bytes give equal hashes."""
        raw = (self.sums[end] - self.sums[start]) * self._back[start]
        return mix(raw + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position that has so many."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self._back[:n])


def encode(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def encoded_groups(texts: Sequence[str | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, with the place of the first, in groups of at most ``limit`` bytes or one longer text."""
    first, total, group = 0, 0, []
    for i, text in enumerate(texts):
        blob, = encode([text])
        if group and total + len(blob) > limit:
            yield first, group
            first, total, group = i, 0, []
        total += len(blob)
        group.append(blob)
    if group:
        yield first, group
