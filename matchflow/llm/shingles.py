"""Sets of hashed word shingles, and SetSketch registers of such sets, computed with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
REGISTERS = 128
#: Registers hold minima on a scale whose steps grow by this factor.
BASE = 1.001
RATE = 20.0

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_FACTORS = _RANDOM.integers(1, 1 << 63, REGISTERS, np.uint64) | np.uint64(1)
_MASKS = _RANDOM.integers(1, 1 << 63, REGISTERS, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit value spread over the whole value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, A-Z in lower case; words are parted by ASCII white space."""
    data = np.frombuffer(text.translate(_LOWER), np.uint8)
    inside = np.flatnonzero(~_SEPARATOR[data])
    if not len(inside):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    place = np.arange(len(inside)) - np.repeat(starts, np.diff(starts, append=len(inside)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
    return mixed(np.add.reduceat(_BYTE[data[inside]] * powers[place], starts))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; of all words together if there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs * _STEP + words[k : len(words) - width + 1 + k])
    return np.unique(runs)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers: for each of many hash functions the smallest value, on an exponential scale.
    The registers of a union are the larger of the registers of its parts."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        part = (shingles[start : start + 512, None] ^ _MASKS) * _FACTORS
        least = np.minimum(least, part.min(axis=0))
    share = np.clip(least / 2.0**64, 2.0**-64, 1 - 2.0**-53)
    minima = -np.log1p(-share) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_similar(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of a set to each of `others` is at least `least`.

    The likelihood of the number of registers that are larger, smaller and equal, given both set sizes,
    has one peak; it lies above `least` when the likelihood still rises there.
    """
    larger, smaller = (one > others).sum(axis=1), (one < others).sum(axis=1)
    share = size / (size + sizes)

    def likelihood(similarity: float) -> np.ndarray:
        part = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        up, down = part(share - (1 - share) * similarity), part((1 - share) - share * similarity)
        return larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(np.maximum(1 - up - down, 1e-9))

    return likelihood(least + 1e-3) >= likelihood(least - 1e-3)
