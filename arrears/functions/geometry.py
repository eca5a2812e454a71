"""Spatial partitioning and per-tile k-nearest-neighbour search for the neighbour join."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np

_MAX_AXES = 16
# Maximum number of low-cardinality features that are used as axes without rotation.
_MAX_DISCRETE_AXES = 32
_MAX_DISCRETE_CARDINALITY = 16
# Limits for cluster splits: the approximate sample size per split, the minimum fraction of points on each side, and
# the maximum cell size relative to the average.
_POINTS_PER_SPLIT = 512
_MIN_SPLIT_FRACTION = 0.1
_MAX_LOAD_FACTOR = 1.4
_LEAF_SIZE = 400
_SAMPLE_POINTS_PER_LEAF = 32
_CHUNK_SIZE = 1024
_PAIRS_PER_SCAN = 2**17
# Query batches are sized to cap the number of neighbours and the number of potential leaf visits.
_MAX_NEIGHBORS_PER_BATCH = 2**19
_MAX_VISITS_PER_BATCH = 2**24
# Bounds are widened by this relative amount, far above any rounding error, so no true neighbour is missed.
_EPSILON = 1e-12
# Coordinates are clipped to this magnitude when computing bounds, so their squares can't overflow.
_MAX_COORDINATE = 1e100
_UNBOUNDED_DISTANCE = 1e150

# A node is split on ``axis`` at the threshold ``cut``. ``sides`` holds its two children, and ``low`` and ``high`` are
# the node's own bounds along that axis.
_SPLIT_FIELDS = [("axis", np.int32), ("cut", float), ("low", float), ("high", float)]
SPLIT_DTYPE = np.dtype([("node", np.int32), *_SPLIT_FIELDS, ("sides", np.int32, 2)])
_NO_SPLIT = np.array((0, 0, np.inf, -np.inf, np.inf, (0, 0)), SPLIT_DTYPE)


@dataclass(frozen=True)
class KDTreePartitioner:
    """A k-d tree that partitions space into 2**depth cells by median splits along the principal axes of a sample.

    Node 1 is the root, ``splits[i]`` is the split of node i, and the nodes from 2**depth onwards are the leaf cells.
    """

    sample_rows: ClassVar[int] = 32
    origin: np.ndarray
    rotation: np.ndarray
    splits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Self:
        origin = _clip_coordinates(sample).mean(axis=0)
        root = cls(
            origin, cls._axes(_clip_coordinates(sample) - origin), np.full(1, _NO_SPLIT)
        )
        return root.deepened(depth, root.split_cell(0, sample, depth))

    @property
    def depth(self) -> int:
        return len(self.splits).bit_length() - 1

    def split_cell(self, cell: int, sample: np.ndarray, depth: int) -> np.ndarray:
        """Return the splits that partition one cell's sample roughly evenly, down to the given depth."""
        root = 2**self.depth + cell
        levels = depth - self.depth
        free_nodes = (
            node
            for level in range(1, levels)
            for node in range(root << level, (root + 1) << level)
        )
        splits = []
        max_cell_size = _MAX_LOAD_FACTOR * len(sample) / 2**levels
        stack = [
            (
                root,
                range(root << levels, (root + 1) << levels),
                self._place(sample),
                *self._borders(root),
            )
        ]
        while stack:
            node, cells, points, lows, highs = stack.pop()
            if len(cells) > 1:
                axis, cut, n_left = (
                    self._cut(points, len(cells), max_cell_size)
                    if len(points)
                    else (0, np.inf, len(cells) // 2)
                )
                parts, axis_mask = (cells[:n_left], cells[n_left:]), np.arange(
                    len(lows)
                ) == axis
                left, right = (
                    next(free_nodes) if len(part) > 1 else part[0] for part in parts
                )
                splits.append((node, axis, cut, lows[axis], highs[axis], (left, right)))
                stack.append(
                    (
                        left,
                        parts[0],
                        points[points[:, axis] <= cut],
                        lows,
                        np.where(axis_mask, cut, highs),
                    )
                )
                stack.append(
                    (
                        right,
                        parts[1],
                        points[points[:, axis] > cut],
                        np.where(axis_mask, cut, lows),
                        highs,
                    )
                )
        return np.array(splits, SPLIT_DTYPE)

    def deepened(self, depth: int, new_splits: np.ndarray) -> Self:
        """Return a copy of the tree extended to ``depth`` with the splits from ``split_cell``."""
        splits = np.full(2**depth, _NO_SPLIT)
        splits["sides"] = np.arange(2 * len(splits)).reshape(-1, 2)
        splits[: len(self.splits)] = self.splits
        splits[new_splits["node"]] = new_splits
        return replace(self, splits=splits)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        coords = self._place(points)
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        while len(row := row[node[row] < len(self.splits)]):
            split = self.splits.take(node[row])
            node[row] = np.where(
                coords[row, split["axis"]] > split["cut"], *split["sides"].T[::-1]
            )
        return node - len(self.splits)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs where the cell is within the row's radius, sorted by row."""
        offsets = range(0, len(points), _CHUNK_SIZE)
        chunks = [
            self._descend(points[i : i + _CHUNK_SIZE], radius[i : i + _CHUNK_SIZE], i)
            for i in offsets
        ]
        return tuple(np.concatenate(column) for column in zip(*chunks))

    def visitors(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, rows) for each cell that is within the radius of at least one row."""
        in_range = np.zeros((len(self.splits), len(points)), bool)
        for chunk in _chunk_slices(len(points)):
            rows, cells = self.within(points[chunk], radius[chunk])
            in_range[cells, chunk.start + rows] = True
        return (
            (cell, np.flatnonzero(in_range[cell]))
            for cell in np.flatnonzero(in_range.any(axis=1))
        )

    @staticmethod
    def _axes(centered: np.ndarray) -> np.ndarray:
        return np.linalg.eigh(centered.T @ centered)[1][:, -_MAX_AXES:]

    @staticmethod
    def _cut(
        points: np.ndarray, n_cells: int, max_cell_size: float
    ) -> tuple[int, float, int]:
        """Return (axis, threshold, left cell count) for a median split on the axis with the highest variance."""
        axis = points.var(axis=0).argmax()
        return axis, np.median(points[:, axis]), n_cells // 2

    def _borders(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        if node == 1:
            return np.full(self.rotation.shape[1], -np.inf), np.full(
                self.rotation.shape[1], np.inf
            )
        [(parent, is_right_child)] = np.argwhere(self.splits["sides"] == node)
        lows, highs = self._borders(parent)
        (lows if is_right_child else highs)[self.splits["axis"][parent]] = self.splits[
            "cut"
        ][parent]
        return lows, highs

    def _budget(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        margin = _EPSILON * np.linalg.norm(
            _clip_coordinates(points) - self.origin, axis=1
        )
        return (np.minimum(radius, _UNBOUNDED_DISTANCE) * (1 + _EPSILON) + margin) ** 2

    def _place(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the axes. Uses einsum so that a point's cell doesn't depend on its batch."""
        return np.einsum(
            "rf,fa->ra", _clip_coordinates(points) - self.origin, self.rotation
        )

    def _descend(
        self, points: np.ndarray, radius: np.ndarray, row_offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        coords = self._place(points)
        row = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        # The budget is the squared radius minus the squared distance to the node's box (Arya and Mount, 1993).
        budget, matches = self._budget(points, radius), []
        while len(row):
            is_leaf = node >= len(self.splits)
            if is_leaf.any():
                matches.append((row[is_leaf], node[is_leaf]))
                row = row[~is_leaf]
                node = node[~is_leaf]
                budget = budget[~is_leaf]
            split = self.splits.take(node)
            x, (left, right) = coords[row, split["axis"]], split["sides"].T
            near_child = np.where(x > split["cut"], right, left)
            far_budget = (
                budget
                - (x - split["cut"]) ** 2
                + (x - x.clip(split["low"], split["high"])) ** 2
            )
            visit_far = far_budget >= 0
            row = np.append(row, row[visit_far])
            node = np.append(near_child, (left + right - near_child)[visit_far])
            budget = np.append(budget, far_budget[visit_far])
        row, node = (np.concatenate(column, dtype=int) for column in zip(*matches))
        order = np.argsort(row.astype(np.uint16), kind="stable")
        return row_offset + row[order], node[order] - len(self.splits)


@dataclass(frozen=True)
class ClusterPartitioner(KDTreePartitioner):
    """A k-d tree that splits between clusters and prunes searches with tight bounding boxes.

    Low-cardinality features such as flags and counts aren't rotated, so the gaps between their values keep the boxes
    well separated. ``boxes`` holds each node's lower and upper corner, down to the depth that the tree had when
    ``enclosed`` was called.
    """

    sample_rows: ClassVar[int] = 128
    boxes: np.ndarray | None = None

    def extents(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the bounding box (lower and upper corner) of the points assigned to each cell, or NaN if empty."""
        corners = np.full((len(self.splits), 2, self.rotation.shape[1]), np.nan)
        for cell, rows in _group_rows_by_cell(np.arange(len(points)), cells).items():
            coords = (
                _clip_coordinates(points.take(rows, axis=0)) - self.origin
            ) @ self.rotation
            corners[cell] = np.fmin.reduce(coords), np.fmax.reduce(coords)
        return corners

    def enclosed(self, extents: np.ndarray) -> Self:
        """Return a copy with a bounding box for every node. ``extents`` must cover all points to be searched."""
        boxes = np.concatenate([np.zeros_like(extents), extents])
        nodes = [1]
        for node in nodes:
            nodes += self.splits["sides"][node].tolist() if node < len(extents) else []
        for node in reversed(nodes):
            if node < len(extents):
                boxes[node] = merge_bounding_boxes(*boxes[self.splits["sides"][node]])
        return replace(self, boxes=boxes)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = np.zeros((len(self.boxes) // 2, len(points)), bool)
        for cell, rows in self.visitors(points, radius):
            in_range[cell, rows] = True
        rows, cells = KDTreePartitioner.within(self, points, radius)
        mask = in_range[cells // (len(self.splits) // len(in_range)), rows]
        return rows[mask], cells[mask]

    def visitors(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell, rows) for each cell in ``boxes`` whose bounding box is within the radius of at least one row."""
        coords = (_clip_coordinates(points) - self.origin) @ self.rotation
        sq_radius = self._budget(points, radius)
        stack = [(1, np.arange(len(points)))]
        first_leaf = len(self.boxes) // 2
        while stack:
            node, rows = stack.pop()
            sq_distances = np.empty(len(rows))
            for chunk in _chunk_slices(len(rows)):
                sq_distances[chunk] = _squared_distance_to_box(
                    coords.take(rows[chunk], axis=0), *self.boxes[node]
                )
            rows = rows[sq_distances <= sq_radius.take(rows)]
            if len(rows) and node >= first_leaf:
                yield node - first_leaf, rows
            elif len(rows):
                stack += [
                    (child, rows) for child in self.splits["sides"][node].tolist()
                ]

    @staticmethod
    def _axes(centered: np.ndarray) -> np.ndarray:
        is_discrete = (
            np.count_nonzero(np.diff(np.sort(centered.T)), axis=1)
            < _MAX_DISCRETE_CARDINALITY
        )
        by_variance = centered.var(axis=0).argsort(kind="stable")
        discrete = by_variance[is_discrete[by_variance]][-_MAX_DISCRETE_AXES:]
        identity = np.eye(centered.shape[1])
        others = np.setdiff1d(by_variance, discrete)
        return np.hstack(
            [
                identity[:, discrete],
                identity[:, others] @ KDTreePartitioner._axes(centered[:, others]),
            ]
        )

    @staticmethod
    def _cut(
        points: np.ndarray, n_cells: int, max_cell_size: float
    ) -> tuple[int, float, int]:
        """Return the valid split that maximizes between-class variance (Otsu, 1979), falling back to the median."""
        values = np.sort(points[:: max(len(points) // _POINTS_PER_SPLIT, 1)].T)
        fraction = np.arange(1, values.shape[1]) / values.shape[1]
        n_left = (fraction * n_cells).round().clip(1, n_cells - 1)
        cell_size = len(points) * np.maximum(
            fraction / n_left, (1 - fraction) / (n_cells - n_left)
        )
        is_valid = (
            (cell_size <= max_cell_size)
            & (np.minimum(fraction, 1 - fraction) >= _MIN_SPLIT_FRACTION)
            & (np.diff(values) > 0)
        )
        if not is_valid.any():
            return KDTreePartitioner._cut(points, n_cells, max_cell_size)
        sums = (values - values.mean(axis=1, keepdims=True)).cumsum(axis=1)[:, :-1]
        axis, idx = divmod(
            np.where(is_valid, sums**2 / (fraction * (1 - fraction)), -1).argmax(),
            len(fraction),
        )
        return axis, values[axis, idx : idx + 2].mean(), int(n_left[idx])


def get_partitioner_class(reach: float) -> type[KDTreePartitioner]:
    """Choose the partitioner. A reduced radius (``reach`` < 1) would miss tight boxes, so it needs contiguous cells."""
    return KDTreePartitioner if reach < 1 else ClusterPartitioner


def merge_bounding_boxes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the box enclosing each pair of bounding boxes. The last two axes are the corner and the coordinate."""
    return np.stack(
        [np.fmin(left, right)[..., 0, :], np.fmax(left, right)[..., 1, :]], axis=-2
    )


def min_tree_depth(n_cells: float) -> int:
    """Return the minimum tree depth that gives at least ``n_cells`` cells."""
    return int(np.ceil(np.log2(max(n_cells, 1))))


def nearest_in_tile(
    queries: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: float,
    tolerance: float = 0.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a single-use index over ``points`` and run ``LeafIndex.nearest`` on it."""
    return LeafIndex(points, k, len(points), reach).nearest(
        queries, radius, np.ones(len(points), bool), tolerance
    )


def rank_distances(
    query_idx: np.ndarray, distance: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return dense ranks ordered by query and distance, treating distances within relative ``tolerance`` as ties."""
    rank = np.empty(len(query_idx), int)
    rank[distance.argsort()] = np.arange(len(query_idx))
    order = np.argsort(query_idx * len(query_idx) + rank)
    query_idx = query_idx[order]
    distance = distance[order]
    rank[order] = (
        (distance > np.roll(distance, 1) * (1 + tolerance))
        | (query_idx != np.roll(query_idx, 1))
    ).cumsum()
    return rank


def ranks(query_idx: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based row number within its query. ``query_idx`` must be sorted."""
    counts = np.bincount(query_idx)
    return np.arange(len(query_idx)) - (counts.cumsum() - counts).repeat(counts)


class LeafIndex:
    """A spatial index over one tile, with leaves sized for searches that each consider about ``n_eligible`` points."""

    def __init__(self, points: np.ndarray, k: int, n_eligible: int, reach: float):
        depth = min_tree_depth(n_eligible / max(_LEAF_SIZE, 8 * k))
        sample = points[:: max(len(points) // (2**depth * _SAMPLE_POINTS_PER_LEAF), 1)]
        self._points = points
        self._k = k
        self._reach = reach
        self._cells = get_partitioner_class(reach).fit(sample, depth)
        leaves = self._located(points)
        self._members = _group_rows_by_cell(np.arange(len(points)), leaves)
        if isinstance(self._cells, ClusterPartitioner):
            self._cells = self._cells.enclosed(self._cells.extents(points, leaves))

    def nearest(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        is_eligible: np.ndarray,
        tolerance: float,
        k: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's k nearest eligible points within its radius.

        Returns (query index, point index, distance) arrays sorted by query and rank. Ties, up to a relative
        ``tolerance``, are broken by point index. Each query scans its own leaf first, then the leaves still within its
        tightened radius. Exact distances are computed only for the resulting candidate pairs.
        """
        k = k or self._k
        batch_size = max(
            min(
                _MAX_NEIGHBORS_PER_BATCH // k,
                _MAX_VISITS_PER_BATCH >> self._cells.depth,
            ),
            1,
        )
        results = []
        for chunk in _chunk_slices(len(queries), batch_size):
            query_idx, point_idx = self._shortlisted(
                queries[chunk], radius[chunk], is_eligible, tolerance, k
            )
            query_idx += chunk.start
            distance = self._distances(queries, query_idx, point_idx)
            order = np.argsort(
                rank_distances(query_idx, distance, tolerance) * len(self._points)
                + point_idx
            )
            order = order[
                (ranks(query_idx[order]) < k) & (distance <= radius[query_idx])[order]
            ]
            results.append((query_idx[order], point_idx[order], distance[order]))
        return tuple(np.concatenate(column) for column in zip(*results))

    def _located(self, points: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self._cells.locate(points[chunk]) for chunk in _chunk_slices(len(points))]
        )

    def _shortlisted(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        is_eligible: np.ndarray,
        tolerance: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = _NeighborCandidates(queries, radius, self._points, k, tolerance)
        visited = np.zeros((2**self._cells.depth, len(queries)), bool)

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            rows, members = rows[~visited[leaf].take(rows)], self._members.get(
                leaf, rows[:0]
            )
            visited[leaf, rows] = True
            if len(rows) and len(members := members[is_eligible[members]]):
                candidates.visit(rows, members)

        for leaf, rows in _group_rows_by_cell(
            np.arange(len(queries)), self._located(queries)
        ).items():
            scan_leaf(leaf, rows)
        for leaf, rows in self._cells.visitors(
            queries, self._reach * np.sqrt(candidates.tightened())
        ):
            scan_leaf(leaf, rows)
        return candidates.pairs()

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        sq_distances = np.empty(len(query_idx))
        with np.errstate(over="ignore"):
            for chunk in _chunk_slices(len(query_idx)):
                diffs = queries.take(query_idx[chunk], axis=0) - self._points.take(
                    point_idx[chunk], axis=0
                )
                sq_distances[chunk] = sum(np.square(diffs, out=diffs).T)
        return np.sqrt(sq_distances)


class _NeighborCandidates:
    """Collects candidate (query, point) pairs for the k nearest neighbours using fast but inexact matrix products.

    All distances here are squared. A query's bound is never below its true k-th distance. Each query buffers up to 2k
    distances, and its bound is tightened whenever the buffer overflows.
    """

    def __init__(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        points: np.ndarray,
        k: int,
        tolerance: float,
    ):
        self._widening = (1 + tolerance) ** 2
        self._bound = np.minimum(radius, _UNBOUNDED_DISTANCE) ** 2 * (1 + _EPSILON)
        self._queries = np.ones((len(queries), queries.shape[1] + 1))
        self._points = points
        self._k = k
        queries.clip(-_MAX_COORDINATE, _MAX_COORDINATE, out=self._queries[:, :-1])
        self._best = np.full((len(queries), 2 * k), np.inf)
        self._held = np.zeros(len(queries), int)
        self._found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0))]
        self._unchecked = 0

    def visit(self, rows: np.ndarray, members: np.ndarray) -> None:
        """Compare a leaf's points with the queries in ``rows`` that are within range of its bounding box."""
        # |q - p|^2 = |q|^2 + |p|^2 - 2 q.p loses little precision once the origin is moved inside the leaf.
        points = _clip_coordinates(self._points.take(members, axis=0))
        origin = np.append(points[0], 0)
        points = points - points[0]
        sq_norms = np.einsum("pf,pf->p", points, points)
        lows = np.append(points.min(axis=0), 1)
        highs = np.append(points.max(axis=0), 1)
        varying_cols = np.flatnonzero(lows < highs)
        terms = np.column_stack([-2 * points[:, varying_cols], sq_norms]).T
        query_cols = np.append(varying_cols, -1)
        for chunk in _chunk_slices(len(rows), max(_PAIRS_PER_SCAN // len(members), 1)):
            queries = self._queries.take(rows[chunk], axis=0) - origin
            query_sq_norms = np.einsum("qf,qf->q", queries[:, :-1], queries[:, :-1])
            error = _EPSILON * (query_sq_norms + sq_norms.max())
            in_range = np.flatnonzero(
                _squared_distance_to_box(queries, lows, highs) - error
                <= self._bound[rows[chunk]]
            )
            partial = queries.take(in_range, axis=0)[:, query_cols] @ terms
            self._admit(
                rows[chunk][in_range],
                members,
                partial,
                (query_sq_norms - error)[in_range],
                (query_sq_norms + error)[in_range],
            )
        if self._unchecked > 2 * self._best.size:
            self.pairs()

    def tightened(self) -> np.ndarray:
        """Tighten and return each query's bound, using all points seen so far."""
        self._narrow(slice(None), self._best)
        return self._bound

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Prune the candidates that exceed their query's bound and return the remaining pairs."""
        query_idx, point_idx, lower_bounds = (
            np.concatenate(column) for column in zip(*self._found)
        )
        keep = np.flatnonzero(lower_bounds <= self.tightened().take(query_idx))
        self._found, self._unchecked = [
            (query_idx[keep], point_idx[keep], lower_bounds[keep])
        ], 0
        return query_idx[keep].astype(int), point_idx[keep].astype(int)

    def _admit(
        self,
        rows: np.ndarray,
        members: np.ndarray,
        partial: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> None:
        """Add candidates whose distances lie between ``partial + low`` and ``partial + high`` (per-row offsets)."""
        hits = np.flatnonzero(partial <= (self._bound[rows] - low)[:, None])
        if not len(hits):
            return
        row = hits // len(members)
        values = partial.take(hits)
        query_idx = rows[row]
        point_idx = members[hits - row * len(members)]
        counts = np.bincount(row, minlength=len(rows))
        lower_bounds = values + low[row]
        overflows = self._held[rows] + counts > 2 * self._k
        buffered = np.flatnonzero(~overflows[row])
        slots = (self._held[rows] - counts.cumsum() + counts)[row[buffered]] + buffered
        self._best[query_idx[buffered], slots] = values[buffered] + high[row[buffered]]
        self._held[rows] += counts
        if len(buffered) < len(row):
            full_rows = rows[overflows]
            self._narrow(
                full_rows,
                np.hstack(
                    [self._best[full_rows], partial[overflows] + high[overflows, None]]
                ),
            )
        keep = np.flatnonzero(lower_bounds <= self._bound[query_idx])
        self._found.append(
            (
                query_idx[keep].astype(np.int32),
                point_idx[keep].astype(np.int32),
                lower_bounds[keep],
            )
        )
        self._unchecked += len(keep)

    def _narrow(self, rows: np.ndarray | slice, upper_bounds: np.ndarray) -> None:
        upper_bounds.partition(self._k - 1, axis=1)
        self._bound[rows] = np.minimum(
            self._bound[rows], upper_bounds[:, self._k - 1] * self._widening
        )
        upper_bounds[:, self._k : 2 * self._k] = np.inf
        self._best[rows], self._held[rows] = upper_bounds[:, : 2 * self._k], self._k


def _chunk_slices(n_rows: int, chunk_size: int = _CHUNK_SIZE) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _group_rows_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells, np.split(rows[order], starts[1:])))


def _squared_distance_to_box(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to an axis-aligned box."""
    diffs = np.maximum(points, lows)
    np.minimum(diffs, highs, out=diffs)
    diffs -= points
    return np.einsum("qf,qf->q", diffs, diffs)


def _clip_coordinates(points: np.ndarray) -> np.ndarray:
    return points.clip(-_MAX_COORDINATE, _MAX_COORDINATE)
