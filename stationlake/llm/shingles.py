"""Word shingles of texts as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX[0]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX[1]
    return hashes ^ (hashes >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles.

    Words are what ASCII white space separates, with A-Z in lower case. A
    text of fewer words than a shingle is one shingle; one without words
    has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(SHINGLE_WORDS, len(found))
    rolled = np.full(len(found) - size + 1, size, np.uint64)
    for place in range(size):
        rolled *= _STEP
        rolled += hashes[place : place + len(rolled)]
    rolled = mixed(rolled)
    rolled.sort()
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """For each coordinate, the least value of its own hash over the set, as 32 bits."""
    factors = mixed(np.arange(1, coordinates + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    least = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):  # blocks that stay in the cache
        block = factors[:, None] * shingles[None, start : start + 512]
        np.minimum(least, block.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both, len(a) + len(b) - both
