"""A linear-chain conditional random field in numpy: training on few sequences, Viterbi on many at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


# How strongly weights are drawn to zero: features before, here and after a position, and label pairs.
DECAYS = (0.05, 0.002, 0.05, 1.0)


class Field(NamedTuple):
    """Weights of labels for features at offsets -1, 0 and 1, and for pairs of neighbouring labels.

    Label 0 means "none"; every sequence is taken to stand between two of it.
    """

    before: np.ndarray
    here: np.ndarray
    after: np.ndarray
    pairs: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score of each label at each position; feature 0 stands outside the sequence."""
        padded = np.concatenate([[0], features, [0]])
        return self.before[padded[:-2]] + self.here[features] + self.after[padded[2:]]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each position, and summed probabilities of label pairs."""
    n, k = scores.shape
    ahead, back = np.empty((n, k)), np.empty((n, k))
    ahead[0] = pairs[0] + scores[0]
    for t in range(1, n):
        ahead[t] = _log_sum(ahead[t - 1][:, None] + pairs, 0) + scores[t]
    back[-1] = pairs[:, 0]
    for t in range(n - 2, -1, -1):
        back[t] = _log_sum(pairs + scores[t + 1] + back[t + 1], 1)
    total = _log_sum(ahead[-1] + pairs[:, 0], 0)
    single = np.exp(ahead + back - total)
    both = np.exp(
        ahead[:-1, :, None] + pairs + scores[1:, None, :] + back[1:, None, :] - total
    ).sum(0)
    both[0] += single[0]
    both[:, 0] += single[-1]
    return single, both


def train(
    sequences: list[tuple[np.ndarray, np.ndarray]], features: int, labels: int, steps: int = 150
) -> Field:
    """Fit weights to ``(features, labels)`` sequences by regularised likelihood (adaptive gradient steps).

    A position's own feature is held back least and label pairs most, so that
    clear positions are clear whatever their neighbours are.
    """
    weights = [np.zeros((features, labels)) for _ in range(3)] + [np.zeros((labels, labels))]
    squares = [np.full(w.shape, 1e-8) for w in weights]
    for _ in range(steps):
        field = Field(*weights)
        slopes = [-decay * w for decay, w in zip(DECAYS, weights, strict=True)]
        for shown, truth in sequences:
            single, both = _expected(field.scores(shown), field.pairs)
            single = -single
            single[np.arange(truth.size), truth] += 1
            padded = np.concatenate([[0], shown, [0]])
            for slope, at in zip(slopes[:3], (padded[:-2], shown, padded[2:]), strict=True):
                np.add.at(slope, at, single)
            path = np.concatenate([[0], truth, [0]])
            slopes[3] -= both
            np.add.at(slopes[3], (path[:-1], path[1:]), 1)
        for weight, slope, square in zip(weights, slopes, squares, strict=True):
            square += slope**2
            weight += 0.5 * slope / np.sqrt(square)
    return Field(*weights)


def decode(field: Field, scores: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The best label of every position; ``joined`` says which positions continue the sequence before them.

    Where "none" beats every other label by more than the pairs with any
    neighbours can make up for, it is part of the best path. Such positions cut the sequences into
    short runs, which are decoded together, one step for all runs at a time.
    """
    labels = np.zeros(scores.shape[0], np.int64)
    reach = (field.pairs - field.pairs[:, :1]).max(axis=0) + (field.pairs - field.pairs[0]).max(axis=1)
    open_ = np.flatnonzero((scores[:, 1:] + reach[1:]).max(axis=1) >= scores[:, 0])
    if not open_.size:
        return labels
    fresh = np.append(True, (np.diff(open_) > 1) | ~joined[open_[1:]])
    starts = open_[fresh]
    lengths = np.diff(np.append(np.flatnonzero(fresh), open_.size))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]

    best = field.pairs[0] + scores[starts]
    steps = []
    final = np.empty(starts.size, np.int64)
    for t in range(1, int(lengths[0]) + 1):
        going = int(np.searchsorted(-lengths, -t, "left"))
        final[going : best.shape[0]] = (best[going:] + field.pairs[:, 0]).argmax(1)
        best = best[:going]
        if going:
            paths = best[:, :, None] + field.pairs
            steps.append(paths.argmax(1))
            best = paths.max(1) + scores[starts[:going] + t]
    for t in range(int(lengths[0]) - 1, -1, -1):
        going = int(np.searchsorted(-lengths, -t, "left"))
        if t < int(lengths[0]) - 1:
            earlier = int(np.searchsorted(-lengths, -(t + 1), "left"))
            final[:earlier] = steps[t][np.arange(earlier), final[:earlier]]
        labels[starts[:going] + t] = final[:going]
    return labels
