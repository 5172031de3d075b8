"""Gradient-boosted trees in numpy: fitted on a sample, scored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees' nodes in shared arrays; a leaf has feature 0 and itself as both children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of ``x``, all rows moving down a tree at once."""
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, rounds: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 64, least: int = 5,
              l2: float = 1.0) -> Trees:
    """Boost ``rounds`` trees for the logistic loss.

    ``monotone[j]`` is 1 if the score may only rise with feature j, -1 if it
    may only fall, 0 if it is free.  A constrained split that would order its
    two sides the wrong way is not made, and the sides' middle value then
    bounds everything below it.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    at = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, at)) if len(c) else np.zeros(1) for c in x.T]
    cell = np.column_stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    nodes: list[list[float]] = []          # feature, threshold, left, right, value
    roots, total = [], np.full(len(x), bias)

    def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
        g, h = grad[rows], hess[rows]
        gs, hs = g.sum(), h.sum()
        me = len(nodes)
        nodes.append([0, 0.0, me, me, rate * float(np.clip(-gs / (hs + l2), low, high))])
        best = (1e-6, None)
        for j, e in enumerate(edges if level < depth else []):
            count = lambda v: np.bincount(cell[rows, j], v, len(e) + 1).cumsum()[:-1]
            gl, hl, n = count(g), count(h), count(None)
            a, b = -gl / (hl + l2), -(gs - gl) / (hs - hl + l2)
            gain = gl ** 2 / (hl + l2) + (gs - gl) ** 2 / (hs - hl + l2) - gs ** 2 / (hs + l2)
            gain[(n < least) | (len(rows) - n < least) | (monotone[j] * (b - a) < 0)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (j, k, float(np.clip((a[k] + b[k]) / 2, low, high))))
        if best[1] is None:
            total[rows] += nodes[me][4]
            return me
        j, k, middle = best[1]
        below = cell[rows, j] <= k
        sides = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                 0: ((low, high), (low, high))}[int(monotone[j])]
        left, right = grow(rows[below], *sides[0], level + 1), grow(rows[~below], *sides[1], level + 1)
        nodes[me][:4] = [j, float(edges[j][k]), left, right]
        return me

    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(x)), -np.inf, np.inf, 0))
    feature, threshold, left, right, value = np.array(nodes or np.zeros((0, 5))).T
    return Trees(np.array(roots, int), feature.astype(int), threshold, left.astype(int),
                 right.astype(int), value, depth, bias)
