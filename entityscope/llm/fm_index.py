"""An FM-index over integer symbols: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE = 16  # every so many positions are kept; the others are found by walking back


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling.  Each 0 ends a run and differs from every other 0."""
    n = len(symbols)
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    span = 1
    while True:
        key = rank * (int(rank.max()) + 2)  # symbols may be far larger than the number of suffixes
        key[:-span] += rank[span:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n - 1 or span >= n:
            return order
        span *= 2


class WaveletRanks:
    """How often a symbol occurs before a place, in one step for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1 == 1
            counts = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            zeros = len(symbols) - int(counts[-1])
            self.levels.append((bit, counts, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        first = np.zeros_like(places)
        for bit, counts, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            first = np.where(one, zeros + counts[first], first - counts[first])
            places = np.where(one, zeros + counts[places], places - counts[places])
        return places - first


class FMIndex:
    """``symbols`` are runs of positive integers, each ended by a 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the Burrows-Wheeler transform
        self.ranks = WaveletRanks(self.last, max(1, int(symbols.max(initial=1)).bit_length()))
        self.before = np.append(0, np.cumsum(np.bincount(symbols)))
        starts = np.append(True, symbols[:-1] == 0)  # a walk never leaves its run
        self.position = np.where(starts[order] | (order % SAMPLE == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase, given as rows of equal length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        live = np.flatnonzero(phrases.max(1, initial=0) < len(self.before) - 1)
        high[phrases.max(1, initial=0) >= len(self.before) - 1] = 0
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[live, column]
            low[live] = self.before[symbols] + self.ranks.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.ranks.rank(symbols, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes start."""
        out, rows, open_ = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows))
        steps = 0
        while len(open_):
            found = self.position[rows] >= 0
            out[open_[found]] = self.position[rows[found]] + steps
            open_, rows = open_[~found], rows[~found]
            symbols = self.last[rows]
            rows = self.before[symbols] + self.ranks.rank(symbols, rows)
            steps += 1
        return out
