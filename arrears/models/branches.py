"""Vectorized traversal of shallow trees. Comparing whole columns is faster than looking up each row's node."""

import numpy as np

# Maximum depth for this traversal: the cost doubles with each level, and leaf codes must fit in one byte.
SHALLOW = 6

# Either a leaf code from 0 to 255, or a split as (feature, threshold, left branch, right branch).
Branch = int | tuple


def leaf_codes(branch: Branch, columns: np.ndarray) -> np.ndarray:
    """Return the leaf code for each row. ``columns`` is indexed by feature and row."""
    return (
        np.full(columns.shape[1], branch, np.uint8)
        if isinstance(branch, int)
        else _codes(branch, columns)
    )


def _codes(branch: Branch, columns: np.ndarray) -> np.ndarray | int:
    if isinstance(branch, int):
        return branch
    feature, threshold, left, right = branch
    left = _codes(left, columns)
    codes = (columns[feature] > threshold).view(np.uint8)
    codes *= left ^ _codes(right, columns)
    codes ^= left
    return codes
