"""A linear-chain conditional random field over many sequences at once.

An item has several active features; its score for a label is the sum of their
weights.  Neighbouring items interact through a matrix of transition weights.
Sequences are aligned by position and sorted by length, so forward-backward
costs a few array operations per position for all of them together.
"""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, ends: np.ndarray, transitions: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each item's labels, and expected label pairs over all sequences.

    ``scores`` has a row per item and a column per label; ``ends`` says where
    each sequence ends among the rows.  Empty sequences are allowed.
    """
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    pairs = np.zeros_like(transitions, dtype=np.float64)
    if not len(scores):
        return np.zeros_like(scores), pairs
    # How many sequences reach each position, longest first.
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(emit.dtype)
    forward = np.empty_like(emit)
    now = None
    for at, many in enumerate(active):
        rows = starts[:many] + at
        now = emit[rows] if now is None else (now[:many] @ step) * emit[rows]
        now = now / now.sum(axis=1, keepdims=True)
        forward[rows] = now
    behind = np.ones((0, emit.shape[1]), emit.dtype)
    out = np.empty_like(emit)
    for at in range(len(active) - 1, -1, -1):
        many = active[at]
        rows = starts[:many] + at
        if len(behind) < many:
            behind = np.concatenate([behind, np.ones((many - len(behind), emit.shape[1]), emit.dtype)])
        both = forward[rows] * behind
        out[rows] = both / both.sum(axis=1, keepdims=True)
        if at:
            after = emit[rows] * behind
            before = forward[rows - 1]
            total = ((before @ step) * after).sum(axis=1, keepdims=True)
            pairs += (before / total).T @ after * step
            behind = after @ step.T
            behind /= behind.max(axis=1, keepdims=True)
    return out, pairs


class Crf:
    """Weights of a chain model: one row per feature, one column per label."""

    def __init__(self, features: int, labels: int) -> None:
        self.weights = np.zeros((features, labels), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)

    def scores(self, active: np.ndarray) -> np.ndarray:
        """Sum of the weights of each item's features (one row of ids per item)."""
        total = self.weights[active[:, 0]]
        for column in range(1, active.shape[1]):
            total += self.weights[active[:, column]]
        return total

    def fit(self, active: np.ndarray, ends: np.ndarray, labels: np.ndarray, passes: int = 4,
            batch: int = 64, rate: float = 0.3, decay: float = 1e-4, seed: int = 1) -> Crf:
        """Maximise the labels' likelihood by adaptive gradient steps over batches of sequences."""
        rng, size = np.random.default_rng(seed), self.weights.shape[1]
        seen_w, seen_t = np.full_like(self.weights, 1e-2), np.full_like(self.transitions, 1e-2)
        starts = np.concatenate([[0], ends[:-1]])
        for _ in range(passes):
            for chosen in np.array_split(rng.permutation(len(ends)), max(1, len(ends) // batch)):
                rows = np.concatenate([np.arange(starts[i], ends[i]) for i in chosen] or [np.zeros(0, int)])
                if not len(rows):
                    continue
                there = np.cumsum(ends[chosen] - starts[chosen])
                here, gold = active[rows], labels[rows]
                guess, pairs = marginals(self.scores(here), there, self.transitions)
                wrong = np.eye(size, dtype=np.float32)[gold] - guess
                used, where = np.unique(here, return_inverse=True)
                slope = np.stack([np.bincount(where.ravel(), np.repeat(wrong[:, k], here.shape[1]), len(used))
                                  for k in range(size)], axis=1).astype(np.float32) / len(chosen)
                slope -= decay * self.weights[used]
                seen_w[used] += slope ** 2
                self.weights[used] += rate * slope / np.sqrt(seen_w[used])
                inner = np.ones(len(rows), bool)
                inner[np.concatenate([[0], there[:-1]])[there > np.concatenate([[0], there[:-1]])]] = False
                after = np.flatnonzero(inner)
                counted = np.bincount(gold[after - 1] * size + gold[after], minlength=size * size)
                slope = ((counted.reshape(size, size) - pairs) / len(chosen)).astype(np.float32)
                seen_t += slope ** 2
                self.transitions += rate * slope / np.sqrt(seen_t)
        return self
