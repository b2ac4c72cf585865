"""A small semi-Markov conditional random field.

It scores whole segments of a token sequence, not single tokens: a segment of up to `MAX_TOKENS`
tokens gets one label, and a token outside any segment scores nothing. Training maximises the
likelihood of labelled sequences; decoding finds the best split into segments and their labels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

MAX_TOKENS = 6
STEPS = 120
STEP_SIZE = 0.5
PENALTY = 1e-3

#: For tokens i to j (exclusive) of a sequence: which features the segment has.
Features = Callable[[int, int], Sequence[int]]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit(sequences: list[tuple[int, Features, list[tuple[int, int, int]]]], n_features: int, n_labels: int) -> np.ndarray:
    """Weights (features by labels) from sequences given as length, features and labelled segments
    (start, end, label). All sequences are trained on together, position by position."""
    longest = max(n for n, _, _ in sequences)
    active = np.zeros((len(sequences), longest + 1, MAX_TOKENS + 1, n_features), np.float32)
    gold = np.zeros((len(sequences), longest + 1, MAX_TOKENS + 1, n_labels), np.float32)
    exists = np.zeros(active.shape[:3], bool)
    lengths = np.array([n for n, _, _ in sequences])
    for k, (n, features, segments) in enumerate(sequences):
        for end in range(1, n + 1):
            for size in range(1, min(end, MAX_TOKENS) + 1):
                exists[k, end, size] = True
                active[k, end, size, list(features(end - size, end))] = 1
        for start, end, label in segments:
            gold[k, end, end - start, label] = 1
    rows, every = active[exists], np.arange(len(sequences))
    weights, seen = np.zeros((n_features, n_labels)), np.full((n_features, n_labels), 1e-8)
    for _ in range(STEPS):
        scores = np.full(gold.shape, -1e9)
        scores[exists] = rows @ weights
        any_label = _log_sum(scores, 3)
        forward, backward = (np.full((len(sequences), longest + 1), -1e9) for _ in range(2))
        forward[:, 0], backward[every, lengths] = 0, 0
        for t in range(1, longest + 1):
            ways = [forward[:, t - 1]] + [forward[:, t - d] + any_label[:, t, d] for d in range(1, min(t, MAX_TOKENS) + 1)]
            forward[:, t] = _log_sum(np.stack(ways), 0)
        for t in range(longest - 1, -1, -1):
            ways = [backward[:, t + 1]] + [backward[:, t + d] + any_label[:, t + d, d] for d in range(1, min(longest - t, MAX_TOKENS) + 1)]
            backward[:, t] = np.where(t < lengths, _log_sum(np.stack(ways), 0), backward[:, t])
        total = forward[every, lengths]
        expected = np.zeros(gold.shape)
        for t in range(1, longest + 1):
            for d in range(1, min(t, MAX_TOKENS) + 1):
                inside = forward[:, t - d] + backward[:, t] - total
                expected[:, t, d] = np.exp(np.minimum(inside[:, None] + scores[:, t, d], 0)) * (t <= lengths)[:, None]
        slope = rows.T @ (gold - expected)[exists] / len(sequences) - PENALTY * weights
        seen += slope**2
        weights += STEP_SIZE * slope / np.sqrt(seen)
    return weights


def decode(n: int, features: Features, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best segments (start, end, label) of a sequence of `n` tokens."""
    best, back = [0.0] * (n + 1), [(0, -1)] * (n + 1)
    for end in range(1, n + 1):
        best[end], back[end] = best[end - 1], (end - 1, -1)
        for start in range(max(0, end - MAX_TOKENS), end):
            scores = weights[list(features(start, end))].sum(axis=0)
            label = int(scores.argmax())
            if best[start] + scores[label] > best[end]:
                best[end], back[end] = best[start] + float(scores[label]), (start, label)
    found, at = [], n
    while at:
        start, label = back[at]
        if label >= 0:
            found.append((start, at, label))
        at = start
    return found[::-1]
