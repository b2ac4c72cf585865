"""Suffix sorting with a difference cover, and repeated strings of a fixed length."""

from __future__ import annotations

import numpy as np

#: Three symbols are packed into one 64-bit number, which bounds texts and symbols.
MOST_SYMBOLS = 2_000_000


def sorted_places(keys: np.ndarray, bound: int) -> np.ndarray:
    """Places of `keys` (each below `bound`) in ascending order. Where a key and its place fit into one
    number, sorting those numbers is several times faster than sorting places by key."""
    bits = len(keys).bit_length()
    if bound << bits >= 1 << 63:
        return np.argsort(keys)
    return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of `symbols` (each 1 up to `MOST_SYMBOLS`), sorted.

    Suffixes at two of every three positions are sorted by their first three symbols; if some tie, the
    names of their triples form a shorter text, which is sorted the same way. The remaining suffixes
    follow from their first symbol and the next position's rank, and are merged in.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([symbols, np.zeros(3, np.int64)]).astype(np.int64)
    size = int(text.max()) + 1
    ones = np.arange(1, n + (n % 3 == 1), 3)  # one past the end where that keeps both halves apart
    sample = np.concatenate([ones, np.arange(2, n, 3)])
    triples = (text[sample] * size + text[sample + 1]) * size + text[sample + 2]
    order = sorted_places(triples, size**3)
    names = np.empty(len(sample), np.int64)
    names[order] = 1 + np.cumsum(np.diff(triples[order], prepend=triples[order[0]]) != 0)
    if names.max() < len(sample):
        order = suffix_order(names)
    sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    by_next = lambda at: text[at] * (n + 3) + rank[at + 1]
    by_second = lambda at: (text[at] * size + text[at + 1]) * (n + 3) + rank[at + 2]
    rest = rest[sorted_places(by_next(rest), size * (n + 3))]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(by_next(first), by_next(rest)) + np.searchsorted(by_second(second), by_second(rest))
    merged = np.empty(n, np.int64)
    merged[place] = rest
    others = np.ones(n, bool)
    others[place] = False
    merged[others] = sample
    return merged


def repeated_starts(data: np.ndarray, usable: np.ndarray, identity: np.ndarray, length: int) -> np.ndarray:
    """Positions where a string of `length` bytes starts that also starts at another place.

    `usable` marks positions where a whole string fits. Positions with the same `identity` are the same
    place. Equal strings are neighbours in suffix order, so comparing neighbours finds them all.
    """
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[usable[order]]
    eight = np.ndarray(len(data) + length, np.uint64, np.concatenate([data, np.zeros(length + 8, np.uint8)]), strides=(1,))
    alike = np.arange(len(order) - 1) if len(order) else np.zeros(0, np.int64)
    for at in [*range(0, length - 8, 8), length - 8]:
        alike = alike[eight[order[alike] + at] == eight[order[alike + 1] + at]]
    new = np.ones(len(order), bool)
    new[alike + 1] = False
    starts = np.flatnonzero(new)
    if not len(starts):
        return starts
    own = identity[order]
    several = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
    return order[np.repeat(several, np.diff(starts, append=len(order)))]
