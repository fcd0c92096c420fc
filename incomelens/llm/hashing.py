"""Vectorised 64-bit hashes of words and word shingles, for use inside tasks.

Words are runs of characters other than the ASCII blanks ``\\x20\\x09-\\x0D``,
with A-Z lower-cased.  Equal words get equal hashes in every process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_BLANKS = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[_BLANKS] = 0
    return values


@lru_cache(maxsize=1)
def _order_factors() -> np.ndarray:
    """Odd factors that make a shingle's hash depend on the order of its words."""
    return mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of every word of the text, in text order (empty for null)."""
    if not text:
        return np.empty(0, np.uint64)
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    values = _byte_values()[raw]
    filled = values != 0
    starts = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
    if filled[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(1 << 16, 1 << (len(raw) - 1).bit_length()))
    values *= power[:len(raw)]
    return mix(np.add.reduceat(values, starts) * inverse[starts])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five words; fewer words count as one run."""
    if not len(words):
        return words
    n = min(len(words), SHINGLE_WORDS)
    runs = len(words) - n + 1
    total = np.full(runs, n, np.uint64)
    for i, factor in enumerate(_order_factors()[:n]):
        total += words[i:i + runs] * factor
    return mix(total)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending."""
    return np.unique(shingle_hashes(word_hashes(text)))
