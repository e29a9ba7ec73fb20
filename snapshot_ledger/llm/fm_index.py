"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each 0 ends a run and differs from every other 0, so no match passes it."""
    n = len(text)
    breaks = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(breaks)
    rank[breaks] = np.arange(len(breaks))
    width = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.zeros(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank, width = new, width * 2
        if rank[order[-1]] == n - 1 or width >= n:
            return order


class FmIndex:
    """Finds all places where patterns occur in ``text``, whose symbols are 1 to ``largest``; 0 separates runs.

    The Burrows-Wheeler transform lies in a wavelet matrix, one bit of the symbols per level. Every
    eighth text position and every start of a run is kept with its place in the suffix array.
    """

    def __init__(self, text: np.ndarray, largest: int):
        text = np.append(text, 0)
        order = suffix_order(text)
        last = text[order - 1]  # the text ends in 0, so what stands before position 0 is a 0 too
        self.n = len(text)
        self.bits = max(1, int(largest).bit_length())
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        self.zeros, self.levels = [], []
        level = last
        for b in range(self.bits - 1, -1, -1):
            bit = (level >> b) & 1
            ones = np.zeros(self.n + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.levels.append(ones)
            self.zeros.append(self.n - int(ones[-1]))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.last = last
        kept = (order % SAMPLE == 0) | (last == 0)
        self.kept = kept
        self.place = np.cumsum(kept) - 1
        self.samples = order[kept]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each ``end``."""
        base = np.zeros(len(symbol), np.int64)
        for b, ones, zeros in zip(range(self.bits - 1, -1, -1), self.levels, self.zeros, strict=True):
            up = ((symbol >> b) & 1).astype(bool)
            end = np.where(up, zeros + ones[end], end - ones[end])
            base = np.where(up, zeros + ones[base], base - ones[base])
        return end - base

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: (pattern, text position) of all occurrences. Patterns end at the last column."""
        alive = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.n, np.int64)
        done, width = [], patterns.shape[1]
        for step in range(width + 1):
            ended = lengths[alive] == step
            done.append((alive[ended], low[ended], high[ended]))
            alive, low, high = alive[~ended], low[~ended], high[~ended]
            if not len(alive):
                break
            symbol = patterns[alive, width - 1 - step]
            low = self.below[symbol] + self.rank(symbol, low)
            high = self.below[symbol] + self.rank(symbol, high)
            found = high > low
            alive, low, high = alive[found], low[found], high[found]
        which, low, high = map(np.concatenate, zip(*done, strict=True))
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows, stepping back to the nearest kept position."""
        out, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(open_):
            kept = self.kept[rows]
            out[open_[kept]] = self.samples[self.place[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            symbol = self.last[rows]
            rows = self.below[symbol] + self.rank(symbol, rows)
            steps += 1
        return out
