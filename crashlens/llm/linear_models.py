"""Linear models over hashed n-gram indicators, fitted on a bounded labelled sample.

A document is the set of n-grams it holds (presence, not counts). Each indicator is scaled
by its log-count ratio between the two classes, and a linear hinge-loss model is fitted to
the scaled vectors by dual coordinate descent. Margins of held-back folds then fit a
logistic curve, which turns a margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FEATURES = 1 << 18


class LinearModel(NamedTuple):
    """Weights per indicator, bias, and the logistic curve from margin to probability.

    ``extra`` weighs additional numeric inputs, such as earlier models' probabilities.
    """

    weights: np.ndarray
    bias: float
    extra: np.ndarray
    slope: float
    shift: float

    def margin(self, features: np.ndarray, extra: Sequence[float] = ()) -> float:
        m = self.bias + float(np.dot(self.extra, extra)) if len(self.extra) else self.bias
        return m + float(self.weights[features].sum()) / np.sqrt(len(features)) if len(features) else m

    def probability(self, features: np.ndarray, extra: Sequence[float] = ()) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features, extra) + self.shift, -30, 30))))


def indicator_sets(codes: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct n-gram codes of each document, sorted."""
    seen = np.zeros(FEATURES, bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = codes[a:b]
        if len(own) < 2048:
            yield np.unique(own)
        else:
            seen[own] = True
            yield np.flatnonzero(seen)
            seen[own] = False


def log_count_ratio(sets: Sequence[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """log((p / |p|) / (q / |q|)) per indicator: p and q count the documents of either class that have it."""
    counts = np.full((2, FEATURES), smoothing)
    for features, label in zip(sets, labels):
        counts[int(label), features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def descend(
    sets: Sequence[np.ndarray], extra: np.ndarray, labels: np.ndarray, ratio: np.ndarray, cost: float, passes: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Dual coordinate descent for the squared-norm hinge-loss model.

    Each class weighs the same in total. Returns weights for the plain indicators (the
    ratio multiplied in), for the extra inputs, and the bias.
    """
    y = np.where(labels > 0, 1.0, -1.0)
    bound = cost * len(y) / (2 * np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum())))
    rows = [ratio[s] / np.sqrt(max(1, len(s))) for s in sets]
    norms = np.array([float(r @ r) for r in rows]) + (extra * extra).sum(axis=1) + 1.0
    w, v, b, alpha, order = np.zeros(FEATURES), np.zeros(extra.shape[1]), 0.0, np.zeros(len(y)), np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(y)):
            s, r = sets[i], rows[i]
            gradient = y[i] * (w[s] @ r + v @ extra[i] + b) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), bound[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[s] += step * r
                v += step * extra[i]
                b += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w * ratio, v, b


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve through the margins, by Newton steps on softened labels."""
    positive, negative = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
        at = at - np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def fit(
    sets: Sequence[np.ndarray], labels: np.ndarray, extra: np.ndarray | None = None, cost: float = 1.0, passes: int = 12, folds: int = 3
) -> tuple[LinearModel, np.ndarray]:
    """The model of all rows, and each row's probability by a model that did not see the row.

    With fewer than ``2 * folds`` rows of either class the model is the constant share of
    the positive class, so an empty or one-sided sample still gives defined scores.
    """
    labels = np.asarray(labels, int)
    extra = np.zeros((len(labels), 0)) if extra is None else np.asarray(extra, float)
    if min((labels > 0).sum(), (labels <= 0).sum()) < 2 * folds:
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = LinearModel(np.zeros(FEATURES), 0.0, np.zeros(extra.shape[1]), 1.0, float(np.log(share / (1 - share))))
        return flat, np.full(len(labels), share)
    fold, margins = np.zeros(len(labels), int), np.zeros(len(labels))
    for side in (labels > 0, labels <= 0):
        fold[side] = np.arange(side.sum()) % folds
    for k in range(folds):
        own = np.flatnonzero(fold != k)
        some = [sets[i] for i in own]
        parts = descend(some, extra[own], labels[own], log_count_ratio(some, labels[own]), cost, passes)
        part = LinearModel(parts[0], parts[2], parts[1], 1.0, 0.0)
        for i in np.flatnonzero(fold == k):
            margins[i] = part.margin(sets[i], extra[i])
    slope, shift = logistic_curve(margins, labels)
    w, v, b = descend(sets, extra, labels, log_count_ratio(sets, labels), cost, passes)
    unseen = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
    return LinearModel(w.astype(np.float32), b, v, slope, shift), unseen
