"""Label counting and traversal run only once for trees shared by several candidate models."""

import numpy as np

from arrears.models.blocks import Binning, Block
from arrears.models.ensemble import CandidateBatch, Trees
from arrears.models.grove import (
    ForestSettings,
    TreeGroup,
    Sapling,
    count_labels,
    assemble_trees,
)

RNG = np.random.default_rng(0)
BINS = RNG.integers(0, 8, (5, 2_000), dtype=np.uint8)
LABELS = (BINS.sum(axis=0) + RNG.integers(0, 9, 2_000) > 22).astype(np.uint8)
BLOCK = Block(BINS, LABELS, RNG.integers(0, 2**63, 2_000).astype(np.uint64))
BINNING = Binning(
    tuple("abcde"), np.tile([*range(7), np.inf], (5, 1)), 2_000, int(LABELS.sum())
)


def train_forests(*leaf_sizes):
    groups = [
        TreeGroup(ForestSettings(max_depth=3, min_leaf=size), BINNING, range(4), True)
        for size in leaf_sizes
    ]
    while frontiers := {
        i: group.frontier() for i, group in enumerate(groups) if len(group.waiting)
    }:
        for i, counts in count_labels(frontiers, [BLOCK]):
            groups[i].settle(frontiers[i].best_splits(counts))
    return [assemble_trees("forest", [group], BINNING) for group in groups]


def spy_on_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(name) or original(*args)
    )
    return calls


def test_identical_trees_are_counted_once_and_distinct_trees_separately(monkeypatch):
    expected = [train_forests(size)[0].outlines() for size in (1, 2, 400)]
    assert [
        forest.outlines() for forest in train_forests(1, 2, 400)
    ] == expected and expected[0] == expected[1] != expected[2]
    count_calls = spy_on_calls(monkeypatch, Sapling, "count")
    train_forests(1, 2)
    assert len(count_calls) == 4 * 3


def test_candidate_batch_traverses_identical_trees_once_and_scores_each_candidate(
    monkeypatch,
):
    candidates = [
        (forest, n_trees) for forest in train_forests(1, 2, 400) for n_trees in (2, 4)
    ]
    matrix = BINS.T.astype(float)
    traversal_calls = spy_on_calls(monkeypatch, Trees, "leaf_values")
    scores = dict(CandidateBatch(candidates).scores(matrix))
    assert len(traversal_calls) == 2 * 4
    for i, (forest, n_trees) in enumerate(candidates):
        np.testing.assert_array_equal(
            scores[i], forest.staged_scores(matrix, [n_trees])[0]
        )
