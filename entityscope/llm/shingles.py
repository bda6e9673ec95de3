"""Sets of word shingles as 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BANDS, BAND_ROWS = 30, 5
BINS = BANDS * BAND_ROWS
# For each empty bin, the order in which it looks for a filled one to borrow from.
DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], size: int = 2) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle, no words none.

    Words stand between ASCII blanks, with A-Z lower-cased.
    """
    split = [(t or "").encode().translate(LOWER).split() for t in texts]
    words = np.empty(sum(map(len, split)), object)
    words[:] = [w for doc in split for w in doc]
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, np.uint64)
    out, at = [], 0
    for doc in split:
        own = hashes[at : at + len(doc)]
        at += len(doc)
        n = min(size, len(own))
        codes = np.zeros(len(own) - n + 1 if n else 0, np.uint64)
        for k in range(n):
            codes = mix(codes + own[k : len(own) - n + 1 + k])
        out.append(np.unique(codes))
    return out


def signature(codes: np.ndarray) -> np.ndarray:
    """One minimum for each bin of the hash range; an empty bin borrows from a filled one."""
    bins = ((codes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]], filled[bins[first]] = codes[first], True
    empty = np.flatnonzero(~filled)
    values[empty] = values[DONORS[empty, filled[DONORS[empty]].argmax(1)]]
    return values


def band_keys(codes: np.ndarray) -> np.ndarray:
    """One key for each band of the signature; sets that share a key are candidates."""
    rows = signature(codes).reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, k], k)
    return keys.view(np.int64)


def only_first(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The members of one sorted set that another lacks."""
    if not len(b):
        return a
    return a[b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a]
