"""Linear-chain conditional random field over many short sequences at once.

Steps lie in one flat array, sequence after sequence, and ``starts`` says where
each begins.  All sequences advance together, one step at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _Steps:
    """The i-th steps of all sequences that are long enough, for i = 0, 1, ..."""

    def __init__(self, starts: np.ndarray):
        size = np.diff(starts)
        order = np.argsort(-size, kind="stable")
        active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
        self.at = [starts[:-1][order[:n]] + i for i, n in enumerate(active)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Crf:
    """``emit``: score of each feature for each label; ``move``: score of each label after each label."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The best labels by Viterbi; of equal ones the lowest label."""
        score, steps = features @ self.emit, _Steps(starts).at
        back, best = np.zeros(score.shape, dtype=np.int64), np.zeros(len(score), dtype=np.int64)
        for before, now in zip(steps, steps[1:], strict=False):
            ways = score[before[:len(now)], :, None] + self.move
            back[now] = ways.argmax(axis=1)
            score[now] += ways.max(axis=1)
        for i in range(len(steps) - 1, -1, -1):
            now, after = steps[i], steps[i + 1] if i + 1 < len(steps) else steps[0][:0]
            best[now] = score[now].argmax(axis=1)
            best[now[:len(after)]] = back[after, best[after]]
        return best


def train(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, n_labels: int, rounds: int = 150,
          rate: float = 0.1, shrink: float = 1e-3) -> Crf:
    """Weights that make the given labels likely (mean log-likelihood with an L2 penalty, Adam steps).

    Without rows all weights are zero, and decoding gives label 0 throughout.
    """
    n_features, n = features.shape[1], max(len(labels), 1)
    weights = np.zeros((n_features + n_labels, n_labels))
    if not len(labels):
        return Crf(weights[:n_features], weights[n_features:])
    steps = _Steps(starts).at
    given, later = np.eye(n_labels)[labels], np.setdiff1d(np.arange(len(labels)), starts[:-1])
    target = np.concatenate([features.T @ given, given[later - 1].T @ given[later]])
    speed, power = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        emit, move = weights[:n_features], weights[n_features:]
        score = features @ emit
        ahead, behind = score.copy(), np.zeros_like(score)
        for before, now in zip(steps, steps[1:], strict=False):
            ahead[now] += _log_sum(ahead[before[:len(now)], :, None] + move, 1)
        for before, now in zip(steps[-2::-1], steps[:0:-1], strict=False):
            behind[before[:len(now)]] = _log_sum(move + (score + behind)[now][:, None, :], 2)
        both = ahead + behind
        whole = _log_sum(both, 1)[:, None]
        pairs = np.exp(ahead[later - 1][:, :, None] + move + (score + behind)[later][:, None, :] - whole[later][:, :, None])
        slope = (target - np.concatenate([features.T @ np.exp(both - whole), pairs.sum(axis=0)])) / n - shrink * weights
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights += rate * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return Crf(weights[:n_features], weights[n_features:])
