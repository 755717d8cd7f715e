"""Gradient-boosted trees for two classes, kept as flat node arrays, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Settings:
    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    l2: float = 1.0
    least_hessian: float = 2.0


@dataclass(frozen=True)
class Trees:
    """All trees in one set of node arrays; a leaf is its own child.

    A row goes to ``left`` if its ``feature`` is at most ``threshold``, else to
    the node after it.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees and rows at once."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        across = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            right = rows[across, self.feature[at]] > self.threshold[at]
            at = self.left[at] + right
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[at].sum(axis=1), -35, 35)))


class _Grower:
    """Grows trees on binned features; ``signs`` constrains features to rise (1) or fall (-1) with the score."""

    def __init__(self, bins: np.ndarray, edges: list[np.ndarray], signs: np.ndarray, settings: Settings):
        self.bins, self.edges, self.signs, self.s = bins, edges, signs, settings
        self.feature, self.threshold, self.left, self.value = [], [], [], []

    def _new(self, n: int = 1) -> int:
        first = len(self.value)
        for i in range(first, first + n):
            self.feature.append(0)
            self.threshold.append(np.inf)
            self.left.append(i)
            self.value.append(0.0)
        return first

    def _weight(self, g, h, low: float, high: float):
        return np.clip(-g / (h + self.s.l2), low, high)

    def _best(self, rows, g, h, low, high):
        """Gain, feature and bin of the best split that keeps the constraints."""
        best = (1e-6, 0, 0)
        for f, edges in enumerate(self.edges):
            n = len(edges) + 1
            if n < 2:
                continue
            b = self.bins[rows, f]
            gl = np.cumsum(np.bincount(b, g[rows], n))
            hl = np.cumsum(np.bincount(b, h[rows], n))
            gr, hr = gl[-1] - gl[:-1], hl[-1] - hl[:-1]
            gt, ht, gl, hl = gl[-1], hl[-1], gl[:-1], hl[:-1]
            wl, wr, w = (self._weight(a, c, low, high) for a, c in ((gl, hl), (gr, hr), (gt, ht)))
            loss = lambda a, c, x: a * x + (c + self.s.l2) * x * x / 2
            gain = loss(gt, ht, w) - loss(gl, hl, wl) - loss(gr, hr, wr)
            allowed = (np.minimum(hl, hr) >= self.s.least_hessian) & (self.signs[f] * (wr - wl) >= 0)
            gain = np.where(allowed, gain, 0)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], f, at)
        return best

    def grow(self, g: np.ndarray, h: np.ndarray) -> tuple[int, np.ndarray]:
        """Add a tree; return its root and its value for every row."""
        root, out = self._new(), np.zeros(len(g))
        todo = [(root, np.arange(len(g)), 0, -np.inf, np.inf)]
        while todo:
            node, rows, depth, low, high = todo.pop()
            gain, f, at = self._best(rows, g, h, low, high) if depth < self.s.depth else (0, 0, 0)
            if gain <= 1e-6:
                self.value[node] = self.s.rate * float(self._weight(g[rows].sum(), h[rows].sum(), low, high))
                out[rows] = self.value[node]
                continue
            right = self.bins[rows, f] > at
            halves = rows[~right], rows[right]
            self.feature[node], self.threshold[node] = f, self.edges[f][at]
            self.left[node] = first = self._new(2)
            bounds = [(low, high), (low, high)]
            if self.signs[f]:  # neither side may later pass the middle between both
                middle = np.mean([self._weight(g[r].sum(), h[r].sum(), low, high) for r in halves])
                bounds = [(low, middle), (middle, high)][::int(self.signs[f])]
            todo += [(first + i, halves[i], depth + 1, *bounds[i]) for i in (0, 1)]
        return root, out


def train(rows: np.ndarray, labels: np.ndarray, signs: Sequence[int], settings: Settings = Settings()) -> Trees:
    """Fit trees to ``labels`` (0 or 1) by logistic loss with second-order steps.

    ``signs`` has one entry per feature: 1 if the score may only rise with it, -1
    if it may only fall, 0 for no constraint.  Without rows every score is 0.5.
    """
    rows = np.asarray(rows, float).reshape(-1, len(signs))
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, settings.bins + 1)[1:-1], method="lower"))
             if len(x) else np.zeros(0) for x in rows.T]
    bins = np.stack([np.searchsorted(e, x, "left") for e, x in zip(edges, rows.T, strict=True)], axis=1)
    grower = _Grower(bins, edges, np.asarray(signs), settings)
    share = np.clip(np.mean(labels), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    margin, roots = np.full(len(rows), base), []
    for _ in range(settings.trees if len(rows) else 0):
        p = 1 / (1 + np.exp(-margin))
        root, step = grower.grow(p - labels, p * (1 - p))
        roots.append(root)
        margin += step
    return Trees(np.array(roots, np.int64), np.array(grower.feature, np.int64), np.array(grower.threshold, float),
                 np.array(grower.left, np.int64), np.array(grower.value, float), settings.depth, base)
