"""An FM-index over a sequence of small integers, searched for many patterns at once.

Symbol 0 separates stretches of text. It never occurs in a pattern, and each separator counts as a
symbol of its own, so sorting suffixes never has to look past one.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions the index stores where a suffix starts.
SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    separators = symbols == 0
    rank = np.where(separators, np.cumsum(separators), symbols + separators.sum()).astype(np.int64)
    width, reach = int(rank.max(initial=0)) + 2, 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: n - reach] = rank[reach:]
        keys = rank * width + ahead
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[order[0]] = 1
        rank[order[1:]] = 1 + np.cumsum(ordered[1:] != ordered[:-1])
        if rank[order[-1]] == n:
            return order
        width, reach = n + 2, reach * 2


class FMIndex:
    """`symbols` must end in a separator."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        before = symbols[order - 1]
        size = int(symbols.max()) + 1
        self.before_first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]
        # Wavelet tree: one bit of every symbol per level, symbols stably parted by that bit.
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(max(1, (size - 1).bit_length()))):
            zero = (before >> shift) & 1 == 0
            zeros = np.concatenate([[0], np.cumsum(zero)])
            self.levels.append((shift, zeros, int(zeros[-1])))
            before = np.concatenate([before[zero], before[~zero]])
        self.start = self._down(np.arange(size), np.zeros(size, np.int64))
        self.size = len(symbols)

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, zeros, all_zeros in self.levels:
            left = zeros[at]
            at = np.where((symbol >> shift) & 1 == 0, left, all_zeros + at - left)
        return at

    def extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row bound of the pattern that `symbol` followed by the pattern bounded by `at` makes."""
        return self.before_first[symbol] + self._down(symbol, at) - self.start[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) row of each pattern, read backwards from its end; `patterns`
        has one pattern per row, padded on the right. Symbols the text lacks are no match."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for step in range(patterns.shape[1]):
            live = np.flatnonzero((lengths > step) & (high > low))
            if not len(live):
                break
            symbol = patterns[live, lengths[live] - 1 - step]
            known = symbol < len(self.start)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self.extend(symbol, low[live]), self.extend(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back in the text until a sampled one, then add the steps."""
        rows, steps, walking = rows.copy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(walking := walking[~self.sampled[rows[walking]]]):
            at, symbol = rows[walking], np.zeros(len(walking), np.int64)
            for _, zeros, all_zeros in self.levels:
                left = zeros[at]
                zero = zeros[at + 1] > left
                at = np.where(zero, left, all_zeros + at - left)
                symbol = symbol * 2 + ~zero
            rows[walking] = self.before_first[symbol] + at - self.start[symbol]
            steps[walking] += 1
        return self.samples[self.sample_rank[rows]] + steps
