"""A linear-chain conditional random field in numpy, for batches of short sequences."""

from __future__ import annotations

import numpy as np

#: Longest sequence in a batch; longer ones are labelled in pieces, which share twice ``MARGIN`` items.
MAX_LENGTH, MARGIN = 128, 16


def pieces(length: int) -> list[tuple[int, int, int, int]]:
    """``(start, end, first, last)``: where each piece of a sequence lies, and the items that take their labels from it.

    At a cut, every item has at least ``MARGIN`` neighbours on either side in its piece.
    """
    out, first = [], 0
    while first < length:
        start = max(0, first - MARGIN)
        end = min(length, start + MAX_LENGTH)
        last = end if end == length else end - MARGIN
        out.append((start, end, first, last))
        first = last
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class LinearChainCrf:
    """Weights for ``n_features`` binary features and ``n_labels`` labels with their transitions.

    A token is a fixed number of feature ids; a batch is ``(sequences, length,
    features)`` with a mask of the real tokens, which come first.
    """

    def __init__(self, n_features: int, n_labels: int):
        self.emit = np.zeros((n_features, n_labels))
        self.move = np.zeros((n_labels, n_labels))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[features].sum(axis=2)

    def fit(self, features: np.ndarray, labels: np.ndarray, mask: np.ndarray, steps: int = 150, rate: float = 0.3,
            penalty: float = 1e-3) -> float:
        """Maximise the mean log-likelihood of ``labels`` by adaptive gradient steps; returns the last one."""
        n, length, _ = features.shape
        seen_emit, seen_move = np.full_like(self.emit, 1e-6), np.full_like(self.move, 1e-6)
        both = mask[:, 1:]
        for _ in range(steps):
            s = self.scores(features)
            ahead, back = np.zeros_like(s), np.zeros_like(s)
            ahead[:, 0] = s[:, 0]
            for t in range(1, length):
                new = s[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.move, 1)
                ahead[:, t] = np.where(mask[:, t, None], new, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                new = _log_sum(self.move + (s[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(mask[:, t + 1, None], new, 0)
            total = _log_sum(ahead[:, -1], 1)
            token = np.exp(np.minimum(ahead + back - total[:, None, None], 0)) * mask[..., None]
            pair = np.exp(np.minimum(ahead[:, :-1, :, None] + self.move + (s + back)[:, 1:, None, :] - total[:, None, None, None], 0))
            path = np.take_along_axis(s, labels[..., None], 2)[..., 0] * mask
            steps_taken = self.move[labels[:, :-1], labels[:, 1:]] * both
            likelihood = float((path.sum(1) + steps_taken.sum(1) - total).mean())
            truth = np.eye(s.shape[2])[labels] * mask[..., None]
            emit = np.zeros_like(self.emit)
            for f in range(features.shape[2]):
                np.add.at(emit, features[:, :, f], truth - token)
            move = -(pair * both[..., None, None]).sum((0, 1))
            np.add.at(move, (labels[:, :-1][both], labels[:, 1:][both]), 1)
            for weights, seen, grad in ((self.emit, seen_emit, emit / n), (self.move, seen_move, move / n)):
                grad = grad - penalty * weights
                seen += grad ** 2
                weights += rate * grad / np.sqrt(seen)
        return likelihood

    def decode(self, features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The best labels of each sequence (Viterbi), for the whole batch at once."""
        s = self.scores(features)
        n, length, k = s.shape
        best, came = s[:, 0], np.zeros((n, length, k), np.int8)
        for t in range(1, length):
            steps = best[:, :, None] + self.move
            came[:, t] = np.where(mask[:, t, None], steps.argmax(1), np.arange(k))
            best = np.where(mask[:, t, None], steps.max(1) + s[:, t], best)
        out = np.zeros((n, length), np.int64)
        out[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            out[:, t - 1] = came[np.arange(n), t, out[:, t]]
        return out
