"""Nearest-neighbour distances in one and two dimensions, computed locally within a task.

Ties are broken by noise smaller than any gap between distinct values. Each value is represented as a complex
number, with the value in the real part and the noise in the imaginary part. NumPy orders complex numbers
lexicographically, so sorting, searching and distance comparisons use the noise only as a tiebreaker.
"""

import functools
from dataclasses import dataclass

import numpy as np

_CHUNK_SIZE = 2_048


def gap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.maximum(difference, -difference)


def kth_neighbor_distance(x: np.ndarray, levels: np.ndarray, k: int) -> np.ndarray:
    """Return each value's distance to its k-th nearest neighbour in the same level, given input sorted by (level, x).

    Takes the minimum over the k + 1 windows containing the value. Levels with too few values use the farthest neighbour.
    """
    index = np.arange(len(x))
    first = levels.searchsorted(levels)
    last = levels.searchsorted(levels, "right") - 1
    span = np.minimum(k, last - first)
    starts = ((index - offset).clip(first, last - span) for offset in range(k + 1))
    return functools.reduce(
        np.minimum, (np.maximum(x - x[start], x[start + span] - x) for start in starts)
    )


def find_radius_bounds(
    sorted_values: np.ndarray, x: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the sorted values strictly within the radius of each x.

    The binary search compares differences directly, because x + radius may round past the neighbour that
    defines the radius.
    """
    start, stop = np.zeros((2, len(x)), np.intp)
    padded = np.append(sorted_values, np.inf)
    for step in 1 << np.arange(len(sorted_values).bit_length())[::-1]:
        start += step * (x - padded.take(start + step - 1, mode="clip") >= radius)
        stop += step * (padded.take(stop + step - 1, mode="clip") - x < radius)
    return start, stop


@dataclass(frozen=True)
class Boxes:
    """A two-dimensional k-d tree. Node i routes points above ``cut[i]`` on ``axis[i]`` to node ``left[i] + 1``.

    A leaf is a node that is its own left child.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, capacity: int) -> "Boxes":
        """Build a tree whose leaves hold between ``capacity`` / 4 and ``capacity`` points.

        Splits fall between distinct values whenever the quartiles differ, so ties are split only when they dominate a node.
        """
        subsets, nodes = [points], []
        for subset in subsets:
            if len(subset) <= capacity:
                nodes.append((0, np.inf, len(nodes)))
                continue
            q1, median, q3 = np.sort(subset, axis=0)[
                [len(subset) // 4, (len(subset) - 1) // 2, 3 * len(subset) // 4]
            ]
            axis = (q3 - q1).argmax()
            cuts = [complex(median[axis].real, noise) for noise in (-np.inf, np.inf)]
            cuts = cuts if q3[axis].real > q1[axis].real else [median[axis]]
            cut = min(
                cuts,
                key=lambda candidate: abs(
                    2 * np.count_nonzero(subset[:, axis] > candidate) - len(subset)
                ),
            )
            nodes.append((axis, cut, len(subsets)))
            subsets += subset[subset[:, axis] <= cut], subset[subset[:, axis] > cut]
            subsets[len(nodes) - 1] = None
        return cls(*map(np.array, zip(*nodes)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        while (self.left[node] != node).any():
            node = self.left[node] + (points[rows, self.axis[node]] > self.cut[node])
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, leaf) pairs where the leaf may contain points within the row's radius."""
        row = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        while (is_internal := self.left[node] != node).any():
            x = points[row, self.axis[node]]
            cut = self.cut[node]
            crossing = np.flatnonzero(is_internal & (gap(x, cut) <= radius[row]))
            left, is_right = self.left[node], x > cut
            row = np.append(row, row[crossing])
            node = np.append(left + is_right, left[crossing] + ~is_right[crossing])
        return row, node


def knn_distances(
    queries: np.ndarray, max_distances: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's ``k`` smallest Chebyshev distances to the points, with infinity beyond its maximum distance."""
    tree = Boxes.fit(points, 4 * k)
    leaf_ids = tree.locate(points)
    order = leaf_ids.argsort()
    leaf_points = np.full((len(tree.left), 2, 4 * k), np.inf, complex)
    leaf_points[
        leaf_ids[order],
        :,
        np.arange(len(points)) - leaf_ids[order].searchsorted(leaf_ids[order]),
    ] = points[order]

    def compute_leaf_distances(
        query_points: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        return np.maximum(
            *(gap(query_points[:, [axis]], leaf_points[leaf, axis]) for axis in (0, 1))
        )

    nearest = np.full((len(queries), k), np.inf, complex)
    for start in range(0, len(queries), _CHUNK_SIZE):
        chunk = queries[start : start + _CHUNK_SIZE]
        kth_leaf_distance = np.sort(compute_leaf_distances(chunk, tree.locate(chunk)))[
            :, k - 1
        ]
        radius = np.minimum(
            max_distances[start : start + _CHUNK_SIZE], kth_leaf_distance
        )
        row, leaf = tree.within(chunk, radius)
        distances = compute_leaf_distances(chunk[row], leaf)
        in_radius = distances <= radius[row, None]
        row = row.repeat(in_radius.sum(axis=1))
        distances = distances[in_radius]
        order = np.lexsort((distances, row))
        row, distances = row[order], distances[order]
        rank = np.arange(len(row)) - row.searchsorted(row)
        nearest[start + row[rank < k], rank[rank < k]] = distances[rank < k]
    return nearest
