"""A small network that predicts a word from the words on both sides, in numpy.

Words are hashed to ``WORDS`` numbers, and it is the number that is predicted;
which of its words it is, the caller tells from their counts. Each of the four neighbours adds a vector
of its own table; the sum, squashed, predicts the word's class and then the word
within its class, so a prediction costs two short normalisations, not a long one.
"""

from __future__ import annotations

import numpy as np

CLASSES, MEMBERS, WIDTH = 32, 64, 16
WORDS = CLASSES * MEMBERS
NEIGHBOURS = (-2, -1, 1, 2)
RATE = 0.1

# The tables' last row stands for the place outside a text.
SHAPES = {
    "tables": (len(NEIGHBOURS), WORDS + 1, WIDTH),
    "bias": (WIDTH,),
    "classes": (WIDTH, CLASSES),
    "class_bias": (CLASSES,),
    "members": (CLASSES, WIDTH, MEMBERS),
    "member_bias": (CLASSES, MEMBERS),
}


def _log_shares(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


class WordNetwork:
    """Weights by name; ``flat`` lists them all in one array."""

    def __init__(self, flat: np.ndarray | None = None) -> None:
        sizes = [int(np.prod(shape)) for shape in SHAPES.values()]
        if flat is None:
            flat = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.flat = np.array(flat, np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.weights = {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), parts, strict=True)}
        self.squares = np.full(self.flat.size, 1e-2, np.float32)
        self._slope: WordNetwork | None = None

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        total = self.weights["bias"] + self.weights["tables"][0][near[0]]
        for table, words in zip(self.weights["tables"][1:], near[1:], strict=True):
            total += table[words]
        return np.tanh(total)

    def log_probabilities(self, near: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log-probability of each word given its neighbours, a row of ``near`` for each of ``NEIGHBOURS``."""
        w = self.weights
        order = np.argsort(words, kind="stable")
        hidden, words = self._hidden(near[:, order]), words[order]
        groups = words // MEMBERS
        out = _log_shares(hidden @ w["classes"] + w["class_bias"])[np.arange(words.size), groups]
        cuts = np.searchsorted(groups, np.arange(CLASSES + 1))
        for group in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[group], cuts[group + 1])
            shares = _log_shares(hidden[own] @ w["members"][group] + w["member_bias"][group])
            out[own] += shares[np.arange(shares.shape[0]), words[own] % MEMBERS]
        back = np.empty_like(out)
        back[order] = out
        return back

    def learn(self, near: np.ndarray, words: np.ndarray) -> None:
        """One step of adaptive gradient descent on a batch of masked words."""
        w = self.weights
        order = np.argsort(words, kind="stable")
        near, words = near[:, order], words[order]
        hidden, groups, rows = self._hidden(near), words // MEMBERS, np.arange(words.size)
        if self._slope is None:
            self._slope, self._room = WordNetwork(np.zeros(self.flat.size)), np.empty_like(self.flat)
        slope = self._slope
        slope.flat.fill(0)
        s = slope.weights
        error = np.exp(_log_shares(hidden @ w["classes"] + w["class_bias"]))
        error[rows, groups] -= 1
        s["classes"] += hidden.T @ error
        s["class_bias"] += error.sum(axis=0)
        back = error @ w["classes"].T
        cuts = np.searchsorted(groups, np.arange(CLASSES + 1))
        for group in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[group], cuts[group + 1])
            error = np.exp(_log_shares(hidden[own] @ w["members"][group] + w["member_bias"][group]))
            error[np.arange(error.shape[0]), words[own] % MEMBERS] -= 1
            s["members"][group] += hidden[own].T @ error
            s["member_bias"][group] += error.sum(axis=0)
            back[own] += error @ w["members"][group].T
        back *= 1 - hidden**2
        s["bias"] += back.sum(axis=0)
        # Adding single numbers is several times faster than adding rows.
        for table, at in zip(s["tables"], near, strict=True):
            np.add.at(table.reshape(-1), (at[:, None] * WIDTH + np.arange(WIDTH)).ravel(), back.ravel())
        # In place, as fresh arrays of this size cost more than the arithmetic.
        step, room = slope.flat, self._room
        step /= words.size
        self.squares += np.square(step, out=room)
        step *= RATE
        step /= np.sqrt(self.squares, out=room)
        self.flat -= step
