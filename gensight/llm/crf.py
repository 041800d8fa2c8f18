"""A linear-chain conditional random field over dense features, in numpy.

Many chains are laid end to end in one feature matrix; ``lengths`` says how long
each is. All recursions step through positions and treat every chain that is
still running at once, so the cost per chain is small even for chains of a few
tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class _Steps:
    """Row numbers of each position over the chains that reach it, longest first."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        self.order, self.starts, self.lengths = order, starts[order], lengths[order]
        longest = int(lengths.max()) if len(lengths) else 0
        # number of chains longer than t, for every t
        self.running = np.searchsorted(-self.lengths, -np.arange(longest), side="left")

    def __len__(self) -> int:
        return len(self.running)

    def rows(self, t: int) -> np.ndarray:
        return self.starts[: self.running[t]] + t


@dataclass
class ChainCrf:
    """Weights: ``emit`` (features x labels) and ``move`` (label x next label)."""

    emit: np.ndarray
    move: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int,
            l2: float = 1e-3, steps: int = 120, rate: float = 0.2,
            chain_weights: np.ndarray | None = None) -> "ChainCrf":
        """Maximise the penalised conditional likelihood (full-batch Adam, no randomness)."""
        x = x.astype(float)
        model = cls(np.zeros((x.shape[1], n_labels)), np.zeros((n_labels, n_labels)))
        chains = _Steps(lengths)
        weight = np.ones(len(lengths)) if chain_weights is None else np.asarray(chain_weights, float)
        by_row = np.repeat(weight, lengths)[:, None]
        truth = np.eye(n_labels)[labels]
        seen = np.zeros((n_labels, n_labels))
        inside = np.ones(len(labels), dtype=bool)
        inside[np.cumsum(lengths)[np.asarray(lengths) > 0] - 1] = False
        here = np.flatnonzero(inside)
        np.add.at(seen, (labels[here], labels[here + 1]), by_row[here, 0])
        total = max(1.0, float(by_row.sum()))
        first = [np.zeros_like(model.emit), np.zeros_like(model.move)]
        second = [np.zeros_like(model.emit), np.zeros_like(model.move)]
        for step in range(1, steps + 1):
            marginals, pairs = model._expect(x, chains, weight)
            slopes = [x.T @ ((truth - marginals) * by_row) / total - l2 * model.emit,
                      (seen - pairs) / total - l2 * model.move]
            for k, (param, slope) in enumerate(zip((model.emit, model.move), slopes)):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                param += (rate * first[k] / (1 - 0.9 ** step)
                          / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))
        return model

    def _forward_backward(self, x: np.ndarray, chains: _Steps):
        scores = x @ self.emit
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(chains)):
            now = chains.rows(t)
            forward[now] += _log_sum(forward[now - 1][:, :, None] + self.move, axis=1)
        for t in range(len(chains) - 1, 0, -1):
            now = chains.rows(t)
            ahead = (scores[now] + backward[now])[:, None, :] + self.move
            backward[now - 1] = _log_sum(ahead, axis=2)
        return scores, forward, backward

    def _expect(self, x: np.ndarray, chains: _Steps, weight: np.ndarray):
        scores, forward, backward = self._forward_backward(x, chains)
        both = forward + backward
        marginals = np.exp(both - _log_sum(both, axis=1)[:, None])
        pairs = np.zeros_like(self.move)
        by_chain = weight[chains.order]
        for t in range(1, len(chains)):
            now = chains.rows(t)
            joint = (forward[now - 1][:, :, None] + self.move
                     + (scores[now] + backward[now])[:, None, :])
            joint = np.exp(joint - _log_sum(both[now], axis=1)[:, None, None])
            pairs += np.einsum("n,nij->ij", by_chain[: len(now)], joint)
        return marginals, pairs

    def marginals(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label at each row, given its whole chain."""
        if not len(x):
            return np.zeros((0, self.emit.shape[1]))
        _, forward, backward = self._forward_backward(x, _Steps(lengths))
        both = forward + backward
        return np.exp(both - _log_sum(both, axis=1)[:, None])

    def decode(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely label sequence of every chain (Viterbi)."""
        return self.decode_scores(x @ self.emit, lengths)

    def decode_scores(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """As ``decode``, from the score of each label at each row."""
        if not len(scores):
            return np.zeros(0, dtype=np.int64)
        chains = _Steps(lengths)
        best = scores.copy()
        back = np.zeros(best.shape, dtype=np.int64)
        for t in range(1, len(chains)):
            now = chains.rows(t)
            ways = best[now - 1][:, :, None] + self.move
            back[now] = ways.argmax(axis=1)
            best[now] += ways.max(axis=1)
        labels = best.argmax(axis=1)
        for t in range(len(chains) - 1, 0, -1):
            now = chains.rows(t)
            labels[now - 1] = back[now, labels[now]]
        return labels
