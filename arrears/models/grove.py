"""Classification tree training: per-node label histograms computed from blocks, and the splits chosen from them.

A row's bootstrap weight is a hash of its id and the tree, and a node's candidate features come from a hash of its
path. Trees are therefore independent of partitioning, and truncating a deep tree gives the corresponding shallow one.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from arrears.functions.draws import poisson_counts, derive_random_bits
from arrears.models.blocks import UNSPLIT, Binning, Block
from arrears.models.branches import SHALLOW, Branch, leaf_codes
from arrears.models.ensemble import Trees

UNLIMITED_DEPTH = 2**31 - 1

# ``counts`` holds the row counts for labels 0 and 1: the left child's part of ``total`` in a split, all rows in a node.
_FIELDS = [
    ("feature", np.int16),
    ("cut", np.uint8),
    ("gain", float),
    ("counts", np.int64, 2),
]
SPLIT = np.dtype([*_FIELDS, ("total", np.int64, 2)])
_NODE = np.dtype(
    [
        *_FIELDS,
        ("tree", np.int16),
        ("left", np.int32),
        ("depth", np.int32),
        ("path", np.uint64),
    ]
)
_NODES_PER_PASS = 1_024
_CUTS_AT_ONCE = 2**15
# A per-row gain below this threshold is floating-point noise.
_LEAST_GAIN = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``min_leaf`` and ``min_split`` are the minimum rows per leaf and to split a node."""

    trees: int = 1
    max_depth: int = 5
    min_leaf: int = 1
    min_split: int = 2
    impurity: str = "gini"
    seed: int = 12345

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf) < 1 or self.impurity not in (
            "gini",
            "entropy",
        ):
            raise ValueError(
                "Trees need a number, depth and leaf size of at least 1, and Gini or entropy as impurity"
            )


@dataclass(frozen=True)
class Sapling:
    """A single tree of a ``Frontier``, with its nodes and slots reindexed from 0."""

    draw_no: int | None
    height: int
    width: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    slots: np.ndarray
    tried: np.ndarray

    @property
    def identity(self) -> tuple:
        """Deduplication key: trees with equal keys produce the same histograms from the same rows."""
        arrays = self.feature, self.cut, self.left, self.slots, self.tried
        return self.width, *(array.tobytes() for array in arrays)

    def slot_identities(self) -> list[object]:
        """Return each slot's deduplication key: its split path and candidate features. Deep trees get unique keys."""
        if self.height > SHALLOW:
            return [object() for _ in self.tried]
        paths = {0: ()}
        for node, (*split, left) in enumerate(
            zip(self.feature.tolist(), self.cut.tolist(), self.left.tolist())
        ):
            if left != node:
                paths[left], paths[left + 1] = (*paths[node], *split, 0), (
                    *paths[node],
                    *split,
                    1,
                )
        active_nodes = np.flatnonzero(self.slots >= 0).tolist()
        return [
            (paths[node], *features)
            for node, features in zip(active_nodes, self.tried.tolist())
        ]

    def only(self, slots: Sequence[int]) -> "Sapling":
        """Return a copy of the tree restricted to the given slots."""
        slot_map = np.full(len(self.tried) + 1, -1)
        slot_map[slots] = np.arange(len(slots))
        return replace(self, slots=slot_map[self.slots], tried=self.tried[slots])

    def count(
        self,
        bins: np.ndarray,
        row: np.ndarray,
        label: np.ndarray,
        weight: np.ndarray,
        hist: np.ndarray,
    ) -> None:
        """Accumulate a block's sampled rows into ``hist``, indexed by candidate feature, slot, label and bin."""
        slot = self._slots_of(bins, row)
        if slot.min(initial=0) < 0:
            active_idx = np.flatnonzero(slot >= 0)
            slot, row, label, weight = (
                column.take(active_idx) for column in (slot, row, label, weight)
            )
        bin_offset = (
            slot.astype(np.min_scalar_type(hist[0].size)) * 2 + label
        ) * self.width
        if len(self.tried) == 1:
            columns = (bins[feature].take(row) for feature in self.tried[0])
        else:
            slot, feature_offsets = slot.astype(
                np.intp, copy=False
            ), self.tried.T * np.intp(bins.shape[1])
            columns = (
                bins.take(offsets.take(slot) + row) for offsets in feature_offsets
            )
        for feature_hist, column in zip(hist, columns):
            np.add.at(feature_hist.reshape(-1), bin_offset + column, weight)

    def _slots_of(self, bins: np.ndarray, row: np.ndarray) -> np.ndarray:
        if self.height <= SHALLOW:
            return leaf_codes(self._branches, bins).view(np.int8).take(row)
        node = 0
        offsets = self.feature * np.intp(bins.shape[1])
        for _ in range(self.height):
            node = self.left.take(node) + (
                bins.take(offsets.take(node) + row) > self.cut.take(node)
            )
        return self.slots.take(node)

    @cached_property
    def _branches(self) -> Branch:
        """The tree pruned to the splits that lead to a slot, with slot indices as leaf codes."""
        feature, cut, left, codes = (
            arr.tolist()
            for arr in (self.feature, self.cut, self.left, self.slots % 256)
        )

        def build_subtree(node: int) -> Branch:
            if left[node] == node:
                return codes[node]
            children = build_subtree(left[node]), build_subtree(left[node] + 1)
            return (
                children[0]
                if children[0] == children[1]
                else (feature[node], cut[node], *children)
            )

        return build_subtree(0)


@dataclass(frozen=True)
class Frontier:
    """The state that tasks need for one training pass of a ``TreeGroup``.

    Roots come first, and a leaf is its own ``left`` child. ``slots`` indexes the nodes to be split and is -1 for all
    others. ``tried`` lists each slot's candidate features. ``draw_nos`` is empty unless rows are bootstrapped.
    """

    settings: ForestSettings
    draw_nos: Sequence[int]
    height: int
    width: int
    tree: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    slots: np.ndarray
    tried: np.ndarray

    @property
    def shape(self) -> tuple[int, ...]:
        """The histogram shape: (label, slot, candidate feature, bin)."""
        return 2, *self.tried.shape, self.width

    def saplings(self) -> Iterator[tuple[np.ndarray, Sapling]]:
        """Yield (frontier slots, tree) for each tree that has nodes to split."""
        for tree in np.unique(self.tree[self.slots >= 0]):
            nodes = np.flatnonzero(self.tree == tree)
            is_active = self.slots[nodes] >= 0
            slots = self.slots[nodes[is_active]]
            local_slots = np.where(is_active, is_active.cumsum() - 1, -1)
            splits = (
                self.feature[nodes],
                self.cut[nodes],
                nodes.searchsorted(self.left[nodes]),
            )
            draw_no = self.draw_nos[tree] if self.draw_nos else None
            yield slots, Sapling(
                draw_no,
                self.height,
                int(self.width),
                *splits,
                local_slots,
                self.tried[slots],
            )

    def best_splits(self, counts: np.ndarray) -> np.ndarray:
        """Return each slot's best split from the global histograms. Ties go to the first; gain 0 means no split."""
        chunk_size = max(_CUTS_AT_ONCE // math.prod(self.shape[2:]), 1)
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(self.tried), chunk_size)
        )
        return np.concatenate(
            [self._best_of(counts[:, chunk], self.tried[chunk]) for chunk in chunks]
        )

    def _best_of(self, counts: np.ndarray, tried: np.ndarray) -> np.ndarray:
        left = counts.cumsum(axis=3, dtype=float).reshape(2, len(tried), -1)
        total = left[:, :, -1:]
        right = total - left
        gains = self._impurity(*total) - (
            self._impurity(*left) + self._impurity(*right)
        )
        gains *= (
            np.minimum(left[0] + left[1], right[0] + right[1]) >= self.settings.min_leaf
        )
        slot = np.arange(len(gains))
        best = gains.argmax(axis=1)
        splits = np.zeros(len(slot), SPLIT)
        splits["feature"], splits["cut"] = (
            tried[slot, best // self.width],
            best % self.width,
        )
        splits["gain"] = gains[slot, best] * (
            gains[slot, best] > _LEAST_GAIN * total.sum(axis=(0, 2))
        )
        splits["counts"], splits["total"] = left[:, slot, best].T, total[:, :, 0].T
        return splits

    def _impurity(self, n_neg: np.ndarray, n_pos: np.ndarray) -> np.ndarray:
        """Return the impurity of nodes with these label counts, weighted by row count."""
        if self.settings.impurity == "gini":
            return 2 * (n_neg * n_pos) / np.maximum(n_neg + n_pos, 1)
        total_term, *label_terms = (
            count * np.log2(np.maximum(count, 1))
            for count in (n_neg + n_pos, n_neg, n_pos)
        )
        return total_term - (label_terms[0] + label_terms[1])


class _LabelCounter:
    """Accumulates label histograms for trees that share a sample. Nodes common to several trees are counted once.

    ``sums`` is indexed by candidate feature, distinct node, label and bin. ``places`` maps each tree's slots to their
    distinct-node indices.
    """

    def __init__(self, trees: Sequence[Sapling]):
        by_tree = {}
        by_slot = {}
        self.places = []
        self._counted = []
        for tree in trees:
            if (tree_key := tree.identity) not in by_tree:
                start = len(by_slot)
                by_tree[tree_key] = [
                    by_slot.setdefault(key, len(by_slot))
                    for key in tree.slot_identities()
                ]
                if new_slots := [
                    slot for slot, idx in enumerate(by_tree[tree_key]) if idx >= start
                ]:
                    self._counted.append(
                        (tree.only(new_slots), slice(start, len(by_slot)))
                    )
            self.places.append(by_tree[tree_key])
        # A task processes only a few dozen blocks, so the summed sample weights cannot overflow uint32.
        self.sums = np.zeros(
            (trees[0].tried.shape[1], len(by_slot), 2, trees[0].width), np.uint32
        )

    def add(self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        row = np.flatnonzero(weights > 0)
        label = labels.take(row)
        weight = weights.take(row)
        for tree, node_slice in self._counted:
            tree.count(bins, row, label, weight, self.sums[:, node_slice])


def count_labels(
    frontiers: Mapping[int, Frontier], blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each frontier's label histograms over training blocks that all the frontiers share.

    Models that differ only in hyperparameters or fold use the same bootstrap samples and often grow identical nodes,
    especially on large datasets. Each sample is drawn once, and each distinct node is counted once. Consecutive
    duplicate rows traverse a tree as a single row with their sample weights summed.
    """
    trees_by_draw = defaultdict(list)
    partials = defaultdict(list)
    for frontier_no, frontier in frontiers.items():
        for slots, tree in frontier.saplings():
            trees_by_draw[tree.draw_no].append((frontier_no, slots, tree))
    counters = {
        draw_no: _LabelCounter([tree for *_, tree in entries])
        for draw_no, entries in trees_by_draw.items()
    }
    for draw_no, counter in counters.items():
        for (frontier_no, slots, _), node_indices in zip(
            trees_by_draw.pop(draw_no), counter.places
        ):
            partials[frontier_no].append((slots, counter.sums, node_indices))
    for block in blocks:
        run_ends = block.run_ends()
        bins = block.bins.take(run_ends, axis=1)
        labels = block.labels.take(run_ends)
        duplicates = np.delete(np.arange(len(block.labels)), run_ends)
        keys = block.keys.take(np.append(run_ends, duplicates))
        run_idx = run_ends.searchsorted(duplicates)
        for draw_no, counter in counters.items():
            row_weights = (
                np.ones(len(keys))
                if draw_no is None
                else poisson_counts(derive_random_bits(keys, draw_no))
            )
            run_weights = row_weights[: len(run_ends)].astype(np.uint32)
            np.add.at(
                run_weights, run_idx, row_weights[len(run_ends) :].astype(np.uint32)
            )
            counter.add(bins, labels, run_weights)
    for frontier_no, frontier in frontiers.items():
        counts = np.empty(frontier.shape, np.uint32)
        for slots, hist, node_indices in partials[frontier_no]:
            counts[:, slots] = hist.take(node_indices, axis=1).transpose(2, 1, 0, 3)
        yield frontier_no, downcast_counts(counts)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast the counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max()), copy=False)


class TreeGroup:
    """A subset of one model's trees. ``randomize`` enables bootstrap sampling and per-node feature subsampling."""

    def __init__(
        self,
        settings: ForestSettings,
        binning: Binning,
        tree_nos: Sequence[int],
        randomize: bool,
    ):
        draw_nos = [(settings.seed << 32) + tree_no for tree_no in tree_nos]
        self._settings = settings
        self._widths = binning.widths
        self._draw_nos = draw_nos if randomize else []
        self._tries = (
            math.ceil(math.sqrt(len(self._widths))) if randomize else len(self._widths)
        )
        self.nodes = np.zeros(0, _NODE)
        self.waiting = self._add_nodes(
            derive_random_bits(np.array(draw_nos).astype(np.uint64), 0),
            depth=0,
            counts=0,
        )
        self.nodes["tree"] = self.waiting

    def frontier(self) -> Frontier:
        active = self.waiting[:_NODES_PER_PASS]
        slots = np.full(len(self.nodes), -1, np.int16)
        slots[active] = np.arange(len(active))
        hashes = derive_random_bits(
            self.nodes["path"][active, None]
            + np.arange(len(self._widths), dtype=np.uint64),
            2,
        )
        hashes[:, self._widths == 1] = np.iinfo(np.uint64).max
        candidate_features = np.sort(
            hashes.argsort(axis=1, kind="stable")[:, : self._tries]
        ).astype(np.int16)
        splits = (
            self.nodes[name].copy() for name in ("tree", "feature", "cut", "left")
        )
        height = self.nodes["depth"][active].max()
        return Frontier(
            self._settings,
            self._draw_nos,
            height,
            self._widths.max(),
            *splits,
            slots,
            candidate_features,
        )

    def settle(self, splits: np.ndarray) -> None:
        """Apply the result of ``Frontier.best_splits`` and enqueue the children that can be split further."""
        active, self.waiting = np.split(self.waiting, [len(splits)])
        self.nodes["counts"][active] = splits["total"]
        is_split = (splits["gain"] > 0) & self._may_split(active)
        parents = active[is_split]
        splits = splits[is_split]
        for name in ("feature", "cut", "gain"):
            self.nodes[name][parents] = splits[name]
        paths = np.column_stack(
            [derive_random_bits(self.nodes["path"][parents], side) for side in (0, 1)]
        ).ravel()
        counts = np.stack(
            [splits["counts"], splits["total"] - splits["counts"]], axis=1
        ).reshape(-1, 2)
        children = self._add_nodes(
            paths, self.nodes["depth"][parents].repeat(2) + 1, counts
        )
        self.nodes["left"][parents] = children[::2]
        self.nodes["tree"][children] = self.nodes["tree"][parents].repeat(2)
        self.waiting = np.append(self.waiting, children[self._may_split(children)])

    def _add_nodes(
        self, paths: np.ndarray, depth: np.ndarray | int, counts: np.ndarray | int
    ) -> np.ndarray:
        new_nodes = np.zeros(len(paths), _NODE)
        indices = len(self.nodes) + np.arange(len(paths))
        new_nodes["cut"], new_nodes["left"] = UNSPLIT, indices
        new_nodes["path"], new_nodes["depth"], new_nodes["counts"] = (
            paths,
            depth,
            counts,
        )
        self.nodes = np.append(self.nodes, new_nodes)
        return indices

    def _may_split(self, indices: np.ndarray) -> np.ndarray:
        nodes = self.nodes[indices]
        settings = self._settings
        has_min_rows = nodes["counts"].sum(axis=1) >= max(
            settings.min_split, 2 * settings.min_leaf
        )
        return (
            has_min_rows
            & nodes["counts"].all(axis=1)
            & (nodes["depth"] < settings.max_depth)
        )


def assemble_trees(kind: str, groups: Sequence[TreeGroup], binning: Binning) -> Trees:
    """Merge one model's tree groups into an ensemble that scores unbinned feature values."""
    sizes = np.array([len(group.nodes) for group in groups])
    nodes = np.concatenate([group.nodes for group in groups])
    feature, cut, gain = (nodes[name].copy() for name in ("feature", "cut", "gain"))
    left = nodes["left"] + (sizes.cumsum() - sizes).repeat(sizes)
    rows = nodes["counts"].sum(axis=1)
    children = np.column_stack([left, left + (cut != UNSPLIT)]).astype(np.int32)
    roots = np.flatnonzero(nodes["depth"] == 0)
    probs = nodes["counts"][:, 1] / np.maximum(rows, 1)
    return Trees(
        kind,
        binning.features,
        roots,
        children,
        feature,
        binning.thresholds(feature, cut),
        probs,
        rows,
        gain,
    )
