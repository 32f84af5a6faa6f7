"""A linear-chain conditional random field with two labels, trained and decoded in numpy."""

from __future__ import annotations

import numpy as np


class LineField:
    """Labels the items of sequences 0 or 1 from their features and their neighbours' labels."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights = weights  # of the features, for label 1 against label 0
        self.moves = moves  # [from, to]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, size: np.ndarray, steps: int = 200, rate: float = 0.2, decay: float = 1e-5, move_decay: float = 0.1) -> LineField:
        """Most likely weights for the labels of sequences that lie behind one another.

        Each step runs forward and backward over all sequences side by side and follows the gradient
        of the mean log-likelihood of a sequence (Adam, with weight decay).  The stronger decay of the moves
        keeps one odd line from turning the lines around it.
        """
        longest, n = int(size.max()), len(size)
        inside = np.arange(longest) < size[:, None]
        x = np.zeros((n, longest, features.shape[1]))
        y = np.zeros((n, longest), int)
        x[inside], y[inside] = features, labels
        pair = inside[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][pair], y[:, 1:][pair]), 1)
        values = np.zeros(features.shape[1] + 4)
        decays = np.append(np.full(features.shape[1], decay), np.full(4, move_decay))
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            weights, moves = values[:-4], values[-4:].reshape(2, 2)
            score = np.zeros((n, longest, 2))
            score[..., 1] = x @ weights
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                into = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + score[:, t]
                ahead[:, t] = np.where(inside[:, t, None], into, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                onward = score[:, t + 1] + back[:, t + 1]
                out = np.logaddexp(moves[:, 0] + onward[:, :1], moves[:, 1] + onward[:, 1:])
                back[:, t] = np.where(inside[:, t + 1, None], out, 0.0)
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
            one = np.where(inside, np.exp(ahead[..., 1] + back[..., 1] - total), 0.0)
            both = ahead[:, :-1, :, None] + moves + (score + back)[:, 1:, None, :] - total[:, :, None, None]
            expected = np.exp(both[pair]).sum(0)
            slope = np.concatenate([np.einsum("nt,ntf->f", y - one, x), (seen - expected).ravel()]) / n - decays * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(values[:-4], values[-4:].reshape(2, 2))

    def decode(self, features: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The likeliest labels of whole sequences (Viterbi), all sequences side by side."""
        first = np.cumsum(size) - size
        order = np.argsort(-size, kind="stable")
        alive = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        score = np.zeros((len(features), 2))
        score[:, 1] = features @ self.weights
        came = np.zeros((len(features), 2), np.int8)
        for t in range(1, len(alive)):
            at = first[order[: alive[t]]] + t
            ways = score[at - 1][:, :, None] + self.moves
            came[at] = ways.argmax(1)
            score[at] += ways.max(1)
        labels = np.zeros(len(features), np.int8)
        for t in range(len(alive) - 1, -1, -1):
            at = first[order[: alive[t]]] + t
            ends = size[order[: alive[t]]] == t + 1
            follow = np.minimum(at + 1, len(features) - 1)
            labels[at] = np.where(ends, score[at].argmax(1), came[follow, labels[follow]])
        return labels
