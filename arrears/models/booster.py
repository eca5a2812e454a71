"""Histogram computation and split finding for gradient-boosted trees.

Trees use a binary heap layout: node 1 is the root and node i has children 2i and 2i + 1. An unsplit node sends all
its rows left. Split gains and leaf values use the second-order formulas of Chen and Guestrin (KDD 2016). Each row's
gradient and Hessian are packed into the real and imaginary parts of a complex number, so one addition sums both.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np

from arrears.functions.draws import derive_random_bits
from arrears.models.blocks import UNSPLIT, Binning, Block
from arrears.models.ensemble import Trees

LEAF_PENALTY = 1.0
MIN_CHILD_CURVATURE = 1.0
# The heap array doubles in size with each level, so the depth is capped.
MAX_DEPTH = 12

_LEAST_GAIN = 1e-6
# Gradients and Hessians are quantized to this many steps per unit, so sums don't depend on aggregation order.
_STEPS = np.float32(2**24)
# Models are processed in batches small enough for their working arrays to fit in the CPU cache.
_MARGINS_AT_ONCE = 40_000
# Feature bundling only helps when there are far fewer joint bins than rows.
_ROWS_PER_JOINT_BIN = 6
_MOST_JOINT_BINS = 1_100


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    ``row_share`` and ``feature_share`` are per-tree subsampling rates. A split's gain must exceed ``min_gain``.
    """

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    min_gain: float = 0.0
    seed: int = 12345

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree and a depth from 1 to {MAX_DEPTH}"
            )


class PassRequest(NamedTuple):
    """The state sent to tasks for one training pass of a ``BoosterGroup``.

    ``feature``, ``cut`` and ``leaf`` are indexed by tree, model and node. They hold the trees completed since the
    margins were cached; ``feature`` and ``cut`` also include the tree in progress. ``slots`` maps each node at the
    current ``level`` to its histogram index, or to -1 if the node isn't aggregated.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    level: int
    slots: np.ndarray
    widths: np.ndarray
    row_shares: np.ndarray
    draw_no: int


def update_margins(
    request: PassRequest, block: Block, margins: np.ndarray
) -> np.ndarray:
    """Return a block's cached margins (log odds by model and row) plus the outputs of newly completed trees."""
    traverser = _TreeTraverser(request, block)
    return np.vstack(
        [
            traverser.advanced(margins, models)
            for models in _batch_models(range(len(margins)), block)
        ]
    )


def compute_histogram(
    request: PassRequest, block: Block, margins: np.ndarray
) -> np.ndarray:
    """Return a block's cumulative gradient and Hessian histogram for each slot.

    Each output row holds the sums to the left of every cut of every feature, followed by the node total.
    Identical models are deduplicated, and bundled features are aggregated together using their joint bins.
    """
    traverser = _TreeTraverser(request, block)
    slots = request.slots.reshape(len(margins), -1)
    num_rows = len(block.labels)
    canonical_models = _find_canonical_models(request, margins)
    random_values = (derive_random_bits(block.keys, request.draw_no) >> 11) / 2**53
    unique_slots, inverse = np.unique(
        slots[canonical_models][slots >= 0], return_inverse=True
    )
    slot_indices = np.where(slots >= 0, unique_slots.searchsorted(slots), -1)
    bundles = _bundle_features(
        request.widths,
        min(margins.size // (_ROWS_PER_JOINT_BIN * len(inverse)), _MOST_JOINT_BINS),
    )
    joint_bins = [_joint_bins(block, request.widths, bundle) for bundle in bundles]
    histograms = [
        np.zeros((len(unique_slots), request.widths[bundle].prod()), complex)
        for bundle in bundles
    ]

    for models in _batch_models(np.unique(canonical_models), block):
        slot_idx = slot_indices[models].take(traverser.nodes(-1, models, request.level))
        sampled = np.flatnonzero(
            (random_values < request.row_shares[models, None]) & (slot_idx >= 0)
        )
        slot_idx, row_idx = (
            slot_idx.take(sampled),
            sampled - sampled // num_rows * num_rows,
        )
        probability = 1 / (
            1 + np.exp(-traverser.advanced(margins, models).take(sampled).clip(-80, 80))
        )
        grad_hess = np.empty(len(sampled), complex)
        grad_hess.real = (
            np.rint((probability - block.labels.take(row_idx)) * _STEPS) / _STEPS
        )
        grad_hess.imag = np.rint(probability * (1 - probability) * _STEPS) / _STEPS
        offsets = {
            width: slot_idx * width
            for width in {histogram.shape[1] for histogram in histograms}
        }
        for bins, histogram in zip(joint_bins, histograms):
            np.add.at(
                histogram.ravel(),
                offsets[histogram.shape[1]] + bins.take(row_idx),
                grad_hess,
            )

    cumulative = {}
    for bundle, remaining in zip(bundles, histograms):
        for feature in bundle[:-1]:
            joint = remaining.reshape(len(unique_slots), request.widths[feature], -1)
            cumulative[feature], remaining = joint.sum(axis=2).cumsum(
                axis=1
            ), joint.sum(axis=1)
        cumulative[bundle[-1]] = remaining.cumsum(axis=1)
    left_sums = np.hstack(
        [
            *(cumulative[feature][:, :-1] for feature in sorted(cumulative)),
            cumulative[0][:, -1:],
        ]
    )
    return left_sums[inverse[slots[slots >= 0].argsort()]]


class BoosterGroup:
    """Models that share a training set, depth, tree count and seed, and so can be trained in lockstep.

    Each pass splits one level of each model's current tree. Only the sibling with the smaller Hessian sum is
    aggregated; the other's histogram is derived by subtracting it from the parent's.
    """

    def __init__(self, model_settings: Sequence[BoostingSettings], binning: Binning):
        self._members = model_settings
        self._binning = binning
        self._widths = binning.widths
        shape = (
            model_settings[0].trees,
            len(model_settings),
            2 ** model_settings[0].max_depth,
        )
        self._feature = np.zeros(shape, np.int16)
        self._cut = np.full(shape, UNSPLIT, np.uint8)
        self._gain, self._leaf = np.zeros((2, *shape), np.float32)
        self._feature_of_cut = np.arange(len(self._widths)).repeat(self._widths - 1)
        self._rates, self._row_shares, self._feature_shares, self._min_gains = (
            np.transpose(
                [
                    (
                        settings.learning_rate,
                        settings.row_share,
                        settings.feature_share,
                        max(settings.min_gain, _LEAST_GAIN),
                    )
                    for settings in model_settings
                ]
            )
        )
        self.base_margin = math.log(
            (binning.defaults + 0.5) / (binning.rows - binning.defaults + 0.5)
        )
        self.size = len(model_settings)
        self._start_tree(0)

    @property
    def is_growing(self) -> bool:
        return self.completed < len(self._cut)

    def request(self, num_cached_trees: int) -> PassRequest:
        uncached = slice(num_cached_trees, self.completed + 1)
        trees = self._feature[uncached], self._cut[uncached], self._leaf[uncached][:-1]
        return PassRequest(
            *trees,
            self._level,
            self._slots,
            self._widths,
            self._row_shares,
            self._draw_no,
        )

    def settle(self, histogram: np.ndarray) -> None:
        """Choose this level's splits from the global histogram, then advance to the next level or tree."""
        node_histograms = (
            np.vstack([histogram, self._parents - histogram])
            if self._level
            else histogram
        )
        model, node_offset = np.divmod(self._open, 2**self._level)
        best_cut, gain = self._best_cuts(node_histograms, model)
        split_indices = np.flatnonzero(gain > self._min_gains[model])
        best_cut = best_cut[split_indices]
        parents = self._open[split_indices]
        node = (
            self.completed,
            model[split_indices],
            2**self._level + node_offset[split_indices],
        )
        feature = self._feature_of_cut[best_cut]
        self._feature[node], self._gain[node] = feature, gain[split_indices]
        self._cut[node] = best_cut - self._feature_of_cut.searchsorted(feature)

        self._totals[self._open] = node_histograms[:, -1]
        left_totals = self._totals.copy()
        left_totals[parents] = node_histograms[split_indices, best_cut]
        self._totals = np.column_stack(
            [left_totals, self._totals - left_totals]
        ).ravel()
        self._level += 1
        if self._level == self._members[0].max_depth or not len(split_indices):
            leaf_weights = (
                -self._totals.real / (self._totals.imag + LEAF_PENALTY)
            ).reshape(self.size, -1)
            self._leaf[self.completed, :, :: self._leaf.shape[2] >> self._level] = (
                self._rates[:, None] * leaf_weights
            )
            self._start_tree(self.completed + 1)
        else:
            smaller_children = 2 * parents + (
                self._totals[2 * parents + 1].imag < self._totals[2 * parents].imag
            )
            self._open, self._parents = (
                np.append(smaller_children, smaller_children ^ 1),
                node_histograms[split_indices],
            )
            self._slots = np.full(len(self._totals), -1, np.int32)
            self._slots[smaller_children] = np.arange(len(smaller_children))

    def trees(self, model_idx: int) -> Trees:
        """Export a trained model that scores unbinned feature values.

        Unsplit nodes are bypassed, and the base margin is added to the leaves of the first tree.
        """
        num_trees, _, heap_size = self._cut.shape
        node_ids = np.arange(num_trees * 2 * heap_size, dtype=np.int32).reshape(
            num_trees, 2 * heap_size
        )
        children = np.stack([node_ids, node_ids], axis=2)
        for node in range(heap_size - 1, 0, -1):
            children[:, node] = node_ids[:, 2 * node : 2 * node + 2]
            node_ids[:, node] = np.where(
                self._cut[:, model_idx, node] == UNSPLIT,
                node_ids[:, 2 * node],
                node_ids[:, node],
            )
        # Tile each tree's arrays twice: the first copy is indexed by split nodes and the second by leaves.
        node_arrays = self._feature, self._cut, self._gain, self._leaf
        feature, cut, gain, leaf = (
            np.tile(array[:, model_idx], 2).ravel() for array in node_arrays
        )
        leaf[: 2 * heap_size] += self.base_margin
        splits = feature, self._binning.thresholds(feature, cut)
        return Trees(
            "boosting",
            self._binning.features,
            node_ids[:, 1],
            children.reshape(-1, 2),
            *splits,
            leaf,
            gain=gain,
        )

    def _start_tree(self, tree: int) -> None:
        self.completed, self._level, self._draw_no = (
            tree,
            0,
            (self._members[0].seed << 32) + tree,
        )
        self._open = self._slots = np.arange(self.size, dtype=np.int32)
        self._totals = np.zeros(self.size, complex)
        ranks = (
            derive_random_bits(
                np.arange(len(self._widths), dtype=np.uint64), self._draw_no
            )
            .argsort()
            .argsort()
        )
        num_sampled_features = np.maximum(
            np.floor(self._feature_shares * len(ranks)), 1
        )
        self._is_allowed = (
            np.append(ranks[self._feature_of_cut], len(ranks))
            < num_sampled_features[:, None]
        )

    def _best_cuts(
        self, histograms: np.ndarray, model: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best cut and its gain. Ties go to the first cut."""
        left = np.stack([histograms.real, histograms.imag])
        right = left[:, :, -1:] - left
        scores = _structure_score(*left)
        scores += _structure_score(*right)
        scores *= (
            self._is_allowed[model]
            & (left[1] >= MIN_CHILD_CURVATURE)
            & (right[1] >= MIN_CHILD_CURVATURE)
        )
        best_cut = scores.argmax(axis=1)
        return best_cut, scores[np.arange(len(best_cut)), best_cut] - _structure_score(
            *left[:, :, -1]
        )


class _TreeTraverser:
    """Routes a block's rows through a request's trees using bitmasks, evaluating each distinct split once."""

    def __init__(self, request: PassRequest, block: Block):
        unique_splits, split_indices = np.unique(
            request.feature * np.int32(UNSPLIT + 1) + request.cut, return_inverse=True
        )
        feature = unique_splits // (UNSPLIT + 1)
        cut = unique_splits.astype(np.uint8)
        right_masks = (
            block.bins[feature_idx] > cut[feature == feature_idx, None]
            for feature_idx in np.unique(feature)
        )
        self._goes_right = np.vstack(
            [np.packbits(mask, axis=1) for mask in right_masks]
        )
        self._split_nos = split_indices.reshape(request.cut.shape)
        self._leaf = request.leaf
        self._rows = len(block.labels)

    def nodes(self, tree: int, models: np.ndarray, depth: int) -> np.ndarray:
        """Return the node reached at ``depth`` for each model and row, as a flat index across ``models``."""
        node_masks = np.full(
            (len(models), 1, self._goes_right.shape[1]), 0xFF, np.uint8
        )
        node = np.arange(len(models), dtype=np.min_scalar_type(len(models) << depth))[
            :, None
        ]
        for level in range(depth):
            right_masks = (
                node_masks
                & self._goes_right[
                    self._split_nos[tree, models, 2**level : 2 ** (level + 1)]
                ]
            )
            node = (
                node
                + node
                + np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1), axis=1, count=self._rows
                )
            )
            if level + 1 < depth:
                node_masks = np.concatenate(
                    [node_masks ^ right_masks, right_masks], axis=2
                ).reshape(len(models), 2 << level, -1)
        return np.broadcast_to(node, (len(models), self._rows))

    def advanced(self, margins: np.ndarray, models: np.ndarray) -> np.ndarray:
        updated_margins = margins[models]
        for tree, leaf in enumerate(self._leaf):
            updated_margins += leaf[models].take(
                self.nodes(tree, models, leaf.shape[1].bit_length() - 1)
            )
        return updated_margins


def _batch_models(models: Sequence[int], block: Block) -> Iterator[np.ndarray]:
    return map(np.array, batched(models, max(_MARGINS_AT_ONCE // len(block.labels), 1)))


def _find_canonical_models(request: PassRequest, margins: np.ndarray) -> np.ndarray:
    """Map each model to the first model with the same sampled rows, node assignments and margins."""
    first_by_state = {}
    canonical_models = np.arange(len(margins))
    for model_idx, is_open in enumerate(request.slots.reshape(len(margins), -1) >= 0):
        state = (
            request.feature[:, model_idx],
            request.cut[:, model_idx],
            request.leaf[:, model_idx],
            request.row_shares[model_idx],
            is_open,
        )
        first_idx = first_by_state.setdefault(
            b"".join(part.tobytes() for part in state), model_idx
        )
        if first_idx < model_idx and np.array_equal(
            margins[first_idx], margins[model_idx]
        ):
            canonical_models[model_idx] = first_idx
    return canonical_models


def _bundle_features(widths: np.ndarray, capacity: int) -> list[list[int]]:
    """Greedily pack features into bundles of at most ``capacity`` joint bins, with the widest feature last.

    A feature that exceeds ``capacity`` by itself gets its own bundle.
    """
    bundles, bin_counts = [], widths.tolist()
    for feature in np.argsort(-widths).tolist():
        candidates = (
            candidate
            for candidate in bundles
            if bin_counts[feature] * math.prod(bin_counts[i] for i in candidate)
            <= capacity
        )
        if bundle := next(candidates, None):
            bundle.insert(0, feature)
        else:
            bundles.append([feature])
    return bundles


def _joint_bins(block: Block, widths: np.ndarray, bundle: Sequence[int]) -> np.ndarray:
    return reduce(
        lambda acc, feature: acc * np.uint16(widths[feature]) + block.bins[feature],
        bundle[1:],
        block.bins[bundle[0]],
    )


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient * gradient / (hessian + LEAF_PENALTY)
