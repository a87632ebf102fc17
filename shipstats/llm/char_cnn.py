"""A small convolutional network over characters, in numpy.

Each character gets a learned vector; filters slide over them; each filter keeps its
largest answer before, inside and after the marked part; a linear layer makes a
logit of these.  Its probabilities are calibrated on examples held back from training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BEFORE, INSIDE, AFTER = 24, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
WIDTH, VECTOR, FILTERS = 5, 8, 24
#: Where the filters that start in each part lie.
_PARTS = ((0, BEFORE - WIDTH + 1), (BEFORE, BEFORE + INSIDE - WIDTH + 1), (BEFORE + INSIDE - 1, LENGTH - WIDTH + 1))
#: Printable ASCII, then all other characters, then nothing.
_OTHER, _NOTHING = 95, 96


def window(text: str, start: int, end: int) -> list[np.ndarray]:
    """Codes for text[start:end] in its surroundings; more than one array if it is longer than ``INSIDE``."""
    before = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0")
    after = text[end:end + AFTER].ljust(AFTER, "\0")
    codes = []
    for k in range(start, max(end, start + 1), INSIDE):
        part = (before + text[k:min(end, k + INSIDE)].ljust(INSIDE, "\0") + after).encode("utf-32-le", "replace")
        points = np.frombuffer(part, np.uint32)
        codes.append(np.where(points == 0, _NOTHING, np.where((points >= 32) & (points < 127), points - 32, _OTHER)).astype(np.int64))
    return codes


@dataclass
class CharCnn:
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray):
        x = self.vectors[codes]
        slid = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).transpose(0, 1, 3, 2).reshape(len(x), -1, WIDTH * VECTOR)
        answers = slid @ self.filters + self.bias
        where = [answers[:, a:b].argmax(axis=1) + a for a, b in _PARTS]
        best = [np.take_along_axis(answers, w[:, None], axis=1)[:, 0] for w in where]
        pooled = np.maximum(np.concatenate(best, axis=1), 0)
        return slid, where, pooled, pooled @ self.weights + self.offset

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities for rows of codes."""
        if not len(codes):
            return np.zeros(0)
        logits = np.concatenate([self._forward(codes[k:k + 512])[3] for k in range(0, len(codes), 512)])
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -50, 50)))


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make logits fit the labels; labels are drawn a little towards the middle."""
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    n = labels.sum(), len(labels) - labels.sum()
    y = np.where(labels == 1, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - y) + 1e-3 * (w - [1.0, 0.0])), -1, 1)
    return float(max(w[0], 0.05)), float(w[1])


def train(codes: np.ndarray, labels: np.ndarray, recall: float = 0.98, epochs: int = 12, seed: int = 7) -> CharCnn:
    """Fits on three quarters of the examples; the rest calibrate it and set its threshold.

    The threshold is the highest that still finds ``recall`` of the held-back positives, 0.5 at most.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(codes))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    net = CharCnn(rng.normal(0, 0.5, (97, VECTOR)), rng.normal(0, 0.2, (WIDTH * VECTOR, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 3 * FILTERS))
    names = ("vectors", "filters", "bias", "weights", "offset")
    first, second, turn = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            x, y = codes[batch], labels[batch]
            slid, where, pooled, logits = net._forward(x)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
            back = np.outer(error, net.weights) * (pooled > 0)
            slopes = {"weights": pooled.T @ error, "offset": error.sum(), "bias": np.zeros(FILTERS), "filters": np.zeros_like(net.filters), "vectors": np.zeros_like(net.vectors)}
            rows = np.arange(len(x))[:, None]
            for k, at in enumerate(where):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                slopes["bias"] += part.sum(axis=0)
                slopes["filters"] += np.einsum("nfd,nf->df", slid[rows, at], part)
                spread = (part[:, :, None] * net.filters.T[None]).reshape(*part.shape, WIDTH, VECTOR)
                np.add.at(slopes["vectors"], x[rows[:, :, None], at[:, :, None] + np.arange(WIDTH)], spread)
            turn += 1
            for name in names:  # Adam
                first[name] = 0.9 * first[name] + 0.1 * slopes[name]
                second[name] = 0.999 * second[name] + 0.001 * slopes[name] ** 2
                step = 0.01 * (first[name] / (1 - 0.9**turn)) / (np.sqrt(second[name] / (1 - 0.999**turn)) + 1e-8)
                setattr(net, name, getattr(net, name) - step)
    logits = net._forward(codes[held])[3]
    net.scale, net.shift = _calibrate(logits, labels[held])
    positives = np.sort(net.probability(codes[held])[labels[held] == 1])
    if len(positives):
        net.threshold = float(min(0.5, positives[int((1 - recall) * len(positives))]))
    return net
