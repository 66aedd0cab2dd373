"""Features of whole texts, and the small linear classifier that is trained on them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

DIMS = 1024
STEP = 1.0  # safe for rows of length 1
PART = 1 << 20  # bytes of a long text that are hashed at once


def text_vectors(texts: Iterable[str | None]) -> np.ndarray:
    """A row of DIMS numbers and length 1 per text: square roots of hashed three-byte counts; zeros without any."""
    rows = []
    for text in texts:
        data = (text or "").encode()
        counts = np.zeros(DIMS)
        for at in range(0, len(data) - 2, PART):
            b = np.frombuffer(data[at : at + PART + 2], np.uint8).astype(np.uint32)
            hashed = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(22)
            counts += np.bincount(hashed, minlength=DIMS)
        rows.append(np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32))
    return np.array(rows, np.float32).reshape(-1, DIMS)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, penalty: float = 1e-5, steps: int = 150) -> np.ndarray:
    """Weights (features and bias by class) of a logistic regression in which every class counts alike.

    Rows of ``x`` have a length of about 1.  Accelerated gradient descent from
    zero, so equal input gives equal weights.
    """
    x = with_bias(x).astype(np.float32)
    share = 1.0 / np.maximum(1, np.bincount(y, minlength=classes))[y]
    target, share = np.eye(classes, dtype=np.float32)[y], (share / share.sum())[:, None].astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], classes), np.float32)
    for step in range(steps):
        slope = x.T @ (share * (softmax(x @ ahead) - target)) + penalty * ahead
        last, weights = weights, ahead - STEP * slope
        ahead = weights + step / (step + 3) * (weights - last)
    return weights
