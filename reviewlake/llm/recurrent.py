"""A small gated recurrent network over symbols, trained and applied with numpy.

Symbols are the integers from 0 to ``SYMBOLS - 1``. The output is factored: the state first gives a distribution
over ``CLASSES`` classes, then one over the symbols of the class, so a step costs the sum and not the product.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 256
CLASSES = 16
MEMBERS = SYMBOLS // CLASSES
START = SYMBOLS
WINDOW = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _likelihoods(scores: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of the chosen row in each column of ``scores``, and its gradient, which replaces ``scores``."""
    columns = np.arange(scores.shape[1])
    scores -= scores.max(axis=0)
    out = scores[chosen, columns]
    np.exp(scores, out=scores)
    total = scores.sum(axis=0)
    scores /= total
    scores[chosen, columns] -= 1
    return out - np.log(total), scores


class GatedNetwork:
    """Weights: ``inputs`` by symbol, ``recurrent`` for both gates and the candidate, and the two output layers.

    ``learned`` counts the symbols of all texts that the weights were fitted on.
    """

    def __init__(self, size: int = 32):
        rng = np.random.default_rng(3)
        self.size, self.learned = size, 0
        self.weights = {
            "inputs": rng.normal(0, 0.1, (SYMBOLS + 1, 3 * size)),
            "recurrent": rng.normal(0, size**-0.5, (size, 3 * size)),
            "classes": np.zeros((size + 1, CLASSES)),
            "members": np.zeros((CLASSES, size + 1, MEMBERS)),
        }
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next states after reading ``symbols``, and the gates behind them."""
        n = self.size
        own, past = self.weights["inputs"][symbols], state @ self.weights["recurrent"]
        gates = _sigmoid(own[:, : 2 * n] + past[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(own[:, 2 * n :] + reset * past[:, 2 * n :])
        return fresh + keep * (state - fresh), keep, reset, fresh, past[:, 2 * n :]

    def _outputs(self, states: np.ndarray, symbols: np.ndarray, learn: bool = False):
        """Log probabilities of ``symbols``; to learn also the gradients of the states and output layers.

        Rows are put in order of their class, so that each class's symbols are scored by one product.
        """
        order = np.argsort(symbols // MEMBERS, kind="stable")
        states = np.concatenate([states[order], np.ones((len(states), 1), np.float32)], axis=1)
        symbols = symbols[order]
        which, classes, members = symbols // MEMBERS, self.weights["classes"], self.weights["members"]
        cuts = np.searchsorted(which, np.arange(CLASSES + 1)).tolist()
        spans = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
        scores = np.empty((MEMBERS, len(symbols)), np.float32)
        for k, rows in spans:
            scores[:, rows] = members[k].T @ states[rows].T
        by_class, class_error = _likelihoods(classes.T @ states.T, which)
        by_member, error = _likelihoods(scores, symbols % MEMBERS)
        out = np.empty(len(symbols), np.float32)
        out[order] = by_class + by_member
        if not learn:
            return out
        sorted_back = class_error.T @ classes.T
        grads = {"classes": (class_error @ states).T, "members": np.zeros_like(members)}
        for k, rows in spans:
            sorted_back[rows] += error[:, rows].T @ members[k].T
            grads["members"][k] = (error[:, rows] @ states[rows]).T
        back = np.empty_like(sorted_back[:, :-1])
        back[order] = sorted_back[:, :-1]
        return out, back, grads

    def _start_from_frequencies(self, symbols: np.ndarray) -> None:
        """Sets the constant part of the outputs to how often each class and each of its symbols occurs."""
        counts = np.bincount(symbols, minlength=SYMBOLS).reshape(CLASSES, MEMBERS) + 0.1
        self.weights["classes"][-1] = np.log(counts.sum(axis=1) / counts.sum())
        self.weights["members"][:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))

    def fit(self, texts: list[np.ndarray], epochs: int = 2, least_windows: int = 500, rate: float = 0.01) -> None:
        """Trains on symbol sequences by backpropagation through ``WINDOW`` steps; states go on to the next window.

        Up to 128 streams of texts are read side by side. Small samples are read more than ``epochs`` times, until
        the network has seen ``least_windows`` windows. A network that has learned before goes on from its weights.
        """
        length = sum(map(len, texts))
        lanes = min(128, max(1, length // 512))
        epochs = max(epochs, -(-least_windows * WINDOW * lanes // max(1, length)))
        if not self.learned:
            self._start_from_frequencies(np.concatenate(texts))
        self.learned += length
        rng = np.random.default_rng(5)
        moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        count = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            target = np.concatenate([texts[k] for k in order])
            source = np.concatenate([np.append(START, texts[k][:-1]) for k in order])
            steps = len(target) // lanes
            target = target[: steps * lanes].reshape(lanes, steps).T
            source = source[: steps * lanes].reshape(lanes, steps).T
            state = np.zeros((lanes, self.size), np.float32)
            for at in range(0, steps, WINDOW):
                state, grads = self._window(state, source[at : at + WINDOW], target[at : at + WINDOW])
                count += 1
                for k, grad in grads.items():
                    first, second = moments[k]
                    first += 0.1 * (grad - first)
                    second += 0.001 * (grad**2 - second)
                    scale = rate * min(1, count / 50) / (1 + count / 2000)
                    self.weights[k] -= scale * (first / (1 - 0.9**count)) / (np.sqrt(second / (1 - 0.999**count)) + 1e-6)

    def _window(self, state: np.ndarray, source: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict]:
        n, passed = self.size, []
        alive = (source != START)[:, :, None].astype(np.float32)
        for symbols, going_on in zip(source, alive, strict=True):
            before = state * going_on
            state, *gates = self.step(before, symbols)
            passed.append((before, *gates))
        befores = np.stack([p[0] for p in passed])
        states = np.concatenate([befores[1:], state[None]])
        # Where a text starts the state before it is cleared, so what came out of the last step is made up again.
        for t in np.flatnonzero((alive[1:] == 0).any(axis=(1, 2))):
            _, keep, _, fresh, _ = passed[t]
            states[t] = fresh + keep * (befores[t] - fresh)
        _, back, grads = self._outputs(states.reshape(-1, n), target.ravel(), learn=True)
        back = back.reshape(len(source), -1, n)
        into, through = (np.empty((*source.shape, 3 * n), np.float32) for _ in range(2))
        recurrent, later = np.ascontiguousarray(self.weights["recurrent"].T), np.zeros_like(state)
        for t in reversed(range(len(source))):
            before, keep, reset, fresh, past = passed[t]
            later += back[t]
            fresh_back = later * (1 - keep)
            fresh_back *= 1 - fresh * fresh
            own = into[t]
            own[:, :n] = later * (before - fresh) * keep * (1 - keep)
            own[:, n : 2 * n] = fresh_back * past * reset * (1 - reset)
            own[:, 2 * n :] = fresh_back
            through[t, :, : 2 * n] = own[:, : 2 * n]
            through[t, :, 2 * n :] = fresh_back * reset
            later = (later * keep + through[t] @ recurrent) * alive[t]
        grads["recurrent"] = befores.reshape(-1, n).T @ through.reshape(-1, 3 * n)
        cells = source.reshape(-1, 1) * (3 * n) + np.arange(3 * n)
        sums = np.bincount(cells.ravel(), into.ravel(), self.weights["inputs"].size)
        grads["inputs"] = sums.astype(np.float32).reshape(-1, 3 * n)
        return state, {k: g / np.float32(target.size) for k, g in grads.items()}

    def log_likelihoods(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole sequence. Sequence ``k`` is ``symbols[first[k]:first[k + 1]]``.

        All sequences advance together, the longest in front, and leave when they end. States are carried from
        window to window, so a sequence of any length is read in one go with bounded memory.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        total = np.zeros(len(order))
        state, read = np.zeros((len(order), self.size), np.float32), np.full(len(order), START)
        for at in range(0, int(sizes.max(initial=0)), WINDOW):
            states, targets, owners = [], [], []
            for t in range(at, min(at + WINDOW, int(sizes[0]))):
                alive = int(np.searchsorted(-sizes, -t, "left"))
                state = self.step(state[:alive], read[:alive])[0]
                read = symbols[starts[:alive] + t]
                states.append(state)
                targets.append(read)
                owners.append(np.arange(alive))
            found = self._outputs(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), found, minlength=len(total))
        out = np.empty(len(order))
        out[order] = total
        return out
