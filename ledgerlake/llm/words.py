"""Words of a text and 64-bit hashes of their runs, computed with numpy.

A run of words is hashed with prefix sums: with word hashes ``h`` and an odd base
``B``, ``C[i] = h[0] + h[1]*B + ... + h[i-1]*B^(i-1)`` modulo 2^64, and the run
``[i, j)`` has the hash ``(C[j] - C[i]) * B^-i``, whatever precedes it.
"""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATED = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
_powers = {}


def plain_words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_SEPARATED).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 15), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that spreads every bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RunHashes:
    """Hashes of any runs of one word sequence."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * _power_table(_BASE, n), out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, n + 1)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` words, in order."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.inverse[:n]) if n > 0 else np.empty(0, np.uint64)
