"""A word-level FM-index over part of a corpus: find phrases by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(codes)
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == n - 1 or step >= 2 * n:
            return order


class WaveletRanks:
    """How often a symbol stands before a position, for any symbol, from one bit vector per level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits = max(1, int(largest).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start, position = np.zeros_like(position), position.copy()
        for k, level in enumerate(reversed(range(self.bits))):
            one = ((symbol >> level) & 1).astype(bool)
            ones_at, ones_start = self.ones[k][position], self.ones[k][start]
            position = np.where(one, self.zeros[k] + ones_at, position - ones_at)
            start = np.where(one, self.zeros[k] + ones_start, start - ones_start)
        return position - start


class FMIndex:
    """Index of a sequence of symbols from 1 on; 0 separates passages that no phrase may cross."""

    SAMPLE = 8

    def __init__(self, text: np.ndarray, largest: int):
        if not len(text) or text[-1]:
            text = np.append(text, 0)
        breaks = np.flatnonzero(text == 0)
        codes = text.astype(np.int64) + len(breaks)
        codes[breaks] = np.arange(len(breaks))  # each break sorts apart, so equal passages end there
        order = suffix_order(codes)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, largest)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        sampled = (order % self.SAMPLE == 0) | (self.last == 0)
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each phrase; a phrase fills the right end of its row."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        width = phrases.shape[1]
        for k in range(1, width + 1):
            on = np.flatnonzero((lengths >= k) & (low < high))
            if not len(on):
                break
            symbol = phrases[on, width - k]
            low[on] = self.before[symbol] + self.ranks.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.ranks.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of suffixes: step back through the text until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.last[rows[open_]]
            rows[open_] = self.before[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_at[rows]] + steps
