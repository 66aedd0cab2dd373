"""A small character tagger: a bidirectional LSTM whose scores a CRF reads, in numpy.

Arrays hold a batch of windows of equal length.  Characters are reduced to
classes: what matters for the tags is where digits, letters and marks stand.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
MARKS = "@.+-_%()[] \n:/,"
CLASSES = len(MARKS) + 6


def character_classes(text: str) -> np.ndarray:
    """Class of each code point: one per mark, digits, lower and upper case, other ASCII, all else; 0 is for padding."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    table = np.full(129, len(MARKS) + 4, np.uint8)
    table[128] = len(MARKS) + 5
    for first, last, kind in ((48, 57, 1), (97, 122, 2), (65, 90, 3)):
        table[first : last + 1] = len(MARKS) + kind
    for i, mark in enumerate(MARKS):
        table[ord(mark)] = i + 1
    return table[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """Weights by name; ``fit`` trains them, ``tag`` finds the best sequence of tags for each window."""

    def __init__(self, tags: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.w = {"moves": np.zeros((tags, tags)), "bias": np.zeros(tags)}
        for side in ("ahead", "back"):
            self.w[f"{side} in"] = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            self.w[f"{side} on"] = rng.normal(0, 0.3, (HIDDEN, 4 * HIDDEN))
            self.w[f"{side} out"] = rng.normal(0, 0.3, (HIDDEN, tags))

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states by position, and what the backward pass needs."""
        h = c = np.zeros((len(x), HIDDEN))
        states, kept = np.empty((x.shape[1], len(x), HIDDEN)), []
        for t in range(x.shape[1]):
            gates = self.w[f"{side} in"][x[:, t]] + h @ self.w[f"{side} on"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN :])
            kept.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = states[t] = o * np.tanh(c)
        return states, kept

    def _run_back(self, side: str, x: np.ndarray, kept: list, slope: np.ndarray, out: dict) -> None:
        """Add the gradients of one direction to ``out`` from those of its hidden states."""
        dh = dc = np.zeros((len(x), HIDDEN))
        into, on = np.zeros_like(self.w[f"{side} in"]), np.zeros_like(self.w[f"{side} on"])
        for t in range(x.shape[1] - 1, -1, -1):
            h, c, i, f, o, g = kept[t]
            now = np.tanh(f * c + i * g)
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - now**2)
            gates = np.hstack([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - g**2)])
            np.add.at(into, x[:, t], gates)
            on += h.T @ gates
            dh, dc = gates @ self.w[f"{side} on"].T, dc * f
        out[f"{side} in"], out[f"{side} on"] = into, on

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Scores by position, window and tag."""
        ahead, back = self._run("ahead", x), self._run("back", x[:, ::-1])
        return ahead[0] @ self.w["ahead out"] + back[0][::-1] @ self.w["back out"] + self.w["bias"], (ahead, back)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tags ``y``."""
        emit, (ahead, back) = self.scores(x)
        moves, steps, n = self.w["moves"], x.shape[1], len(x)
        left, right = np.empty_like(emit), np.zeros_like(emit)
        left[0] = emit[0]
        for t in range(1, steps):
            left[t] = emit[t] + _log_sum(left[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            right[t] = _log_sum(moves + (emit[t + 1] + right[t + 1])[:, None, :], 2)
        total = _log_sum(left[-1], 1)
        slope = np.exp(left + right - total[None, :, None])
        slope[np.arange(steps)[:, None], np.arange(n), y.T] -= 1
        slope /= n
        pairs = np.exp(left[:-1, :, :, None] + moves + (emit[1:] + right[1:])[:, :, None, :] - total[None, :, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        out = {"moves": pairs / n, "bias": slope.sum((0, 1))}
        for side, run, own, turned in (("ahead", ahead, slope, x), ("back", back, slope[::-1], x[:, ::-1])):
            out[f"{side} out"] = np.einsum("tnh,tnk->hk", run[0], own)
            self._run_back(side, turned, run[1], own @ self.w[f"{side} out"].T, out)
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Train with Adam; the order of the windows depends on the number of windows alone."""
        rng, step = np.random.default_rng(len(x)), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
                step += 1
                for k, g in self.gradients(x[rows], y[rows]).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.w[k] = self.w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        emit, _ = self.scores(x)
        best, came = emit[0], []
        for t in range(1, len(emit)):
            reach = best[:, :, None] + self.w["moves"]
            came.append(reach.argmax(1))
            best = reach.max(1) + emit[t]
        tags = [best.argmax(1)]
        for before in reversed(came):
            tags.append(before[np.arange(len(x)), tags[-1]])
        return np.array(tags[::-1]).T
