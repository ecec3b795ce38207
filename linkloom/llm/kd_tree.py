"""A balanced, array-backed kd-tree for low-dimensional points."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boxes:
    """Axis-aligned bounding boxes, one per row of `low` and `high`."""

    low: np.ndarray
    high: np.ndarray

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from each point (rows) to each box (columns)."""
        distances = np.zeros((len(points), len(self.low)))
        for coords, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            distances += (np.clip(coords, low, high) - coords) ** 2
        return distances


@dataclass(frozen=True)
class KdTree:
    """A kd-tree stored as the split axes and split values of the nodes at each level."""

    dimensions: int
    levels: list[tuple[np.ndarray, np.ndarray]]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int32)
        for axes, split_values in self.levels:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= split_values[nodes]
            )
        return nodes

    def regions(self) -> Boxes:
        """Return the leaf regions, which together cover the entire space."""
        low, high = (np.full((1, self.dimensions), sign * np.inf) for sign in (-1, 1))
        for axes, split_values in self.levels:
            low = low.repeat(2, 0)
            high = high.repeat(2, 0)
            left = 2 * np.arange(len(axes))
            high[left, axes] = low[left + 1, axes] = split_values
        return Boxes(low, high)


def build_kd_tree(
    points: np.ndarray, leaf_size: float
) -> tuple[KdTree, list[np.ndarray]]:
    """Split at the median of the highest-variance axis until no leaf exceeds `leaf_size` (>= 2).

    Return the tree and each leaf's row indices. Identical points may be assigned to different
    leaves, which keeps the leaf sizes balanced.
    """
    levels, leaves = [], [np.arange(len(points))]
    while max(map(len, leaves)) > leaf_size:
        axes, split_values, children = [], [], []
        for indices in leaves:
            axis = points[indices].var(axis=0).argmax()
            sorted_indices = indices[np.argsort(points[indices, axis], kind="stable")]
            mid = len(indices) // 2
            axes.append(axis)
            split_values.append(points[sorted_indices[mid], axis])
            children += [sorted_indices[:mid], sorted_indices[mid:]]
        levels.append((np.array(axes), np.array(split_values)))
        leaves = children
    return KdTree(points.shape[1], levels), leaves
