"""Word shingles and circulant MinHash signatures of single texts (numpy)."""

from __future__ import annotations

import numpy as np
import xxhash

_POLY = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PI1, _PI2 = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    A text of fewer words, but not none, is one shingle; without words the
    set is empty.
    """
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(words) - size + 1)
    mixed = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ values[i:i + runs]) * _POLY
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mix64(mixed))


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash: ``length`` minima from two permutations.

    The first permutation places every shingle on a ring of 2**32 positions.
    Coordinate k reads the second permutation from positions shifted by k, so
    no further permutations are drawn.
    """
    ring = (mix64(shingles ^ _POLY) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(1, length + 1, dtype=np.uint32)[:, None]
    best = np.full(length, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(ring), 1024):
        x = ring[None, start:start + 1024] + shifts
        x ^= x >> np.uint32(16)
        x *= _PI1
        x ^= x >> np.uint32(15)
        x *= _PI2
        np.minimum(best, x.min(axis=1), out=best)
    return best


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates, for each signature row."""
    bands = signatures.shape[1] // rows
    parts = signatures[:, :bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix64((keys ^ parts[:, :, i]) * _POLY)
    return keys.view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets of distinct hashes."""
    if len(a) > len(b):
        a, b = b, a
    if not len(b):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())
