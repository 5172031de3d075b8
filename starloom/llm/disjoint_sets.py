"""Disjoint sets over numpy arrays, to reduce a task's links to one per member."""

from __future__ import annotations

import numpy as np


class DisjointSets:
    """Sets over the members 0 .. n-1, each named after its smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: np.ndarray) -> np.ndarray:
        root = self.parent[x]
        while True:
            up = self.parent[root]
            if np.array_equal(up, root):
                return root
            root = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the sets of ``a[i]`` and ``b[i]`` for every i."""
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member that is not its set's name, with that name."""
        roots = self.find(np.arange(len(self.parent)))
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return moved, roots[moved]
