"""A searchable index of a number sequence: suffix order, wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; only tied groups are sorted again, by twice the length."""
    n, width = len(symbols), max(1, int(symbols.max()).bit_length())
    packed, length = symbols.astype(np.int64), 1
    while 2 * length * width <= 62:
        tail = np.zeros(n, np.int64)
        tail[: max(n - length, 0)] = packed[length:]
        packed, length = packed << (length * width) | tail, 2 * length
    order = np.argsort(packed)
    slots, keys, rank = np.arange(n), packed[order], np.empty(n + 1, np.int64)
    rank[n] = -1
    while True:
        first = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(first)
        rank[order[slots]] = slots[starts][np.cumsum(first) - 1]
        tied = np.repeat(np.diff(np.r_[starts, len(slots)]) > 1, np.diff(np.r_[starts, len(slots)]))
        slots = slots[tied]
        if not len(slots):
            return order
        at = order[slots]
        keys = rank[at] * (n + 2) + rank[np.minimum(at + length, n)] + 1
        again = np.argsort(keys)
        order[slots], keys = at[again], keys[again]
        length *= 2


class PhraseIndex:
    """Finds every occurrence of phrases in ``symbols`` (numbers from 1) by backward search."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.r_[symbols, 0]
        self.n, self.bits = len(text), max(1, int(text.max()).bit_length())
        order = suffix_order(text)
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=1 << self.bits))]
        self.sampled = order % sample_every == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        column = text[order - 1]
        self.ones, self.zeros, self.base = [], [], np.zeros(1 << self.bits, np.int64)
        values = np.arange(1 << self.bits)
        for level in reversed(range(self.bits)):
            bit = column >> level & 1
            ones = np.r_[0, np.cumsum(bit)].astype(np.int32)
            zeros = self.n - int(ones[-1])
            self.ones.append(ones)
            self.zeros.append(zeros)
            self.base = np.where(values >> level & 1, zeros + ones[self.base], self.base - ones[self.base])
            column = np.concatenate([column[bit == 0], column[bit == 1]])

    def _rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the last column before row ``end``."""
        at = end
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            at = np.where(symbol >> level & 1, zeros + ones[at], at - ones[at])
        return at - self.base[symbol]

    def _previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one position earlier."""
        at, symbol = row, np.zeros(len(row), np.int64)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            symbol = symbol << 1 | bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return self.before[symbol] + at - self.base[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a matrix with one phrase a row: the phrase's row number and start position of each occurrence."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low = self.before[symbol] + self._rank(symbol, low)
            high = self.before[symbol] + self._rank(symbol, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        which = np.repeat(which, counts)
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(which))
        position, todo, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(todo):
            done = self.sampled[row]
            position[todo[done]] = self.samples[self.sample_rank[row[done]]] + steps
            todo, row, steps = todo[~done], self._previous(row[~done]), steps + 1
        return which, position
