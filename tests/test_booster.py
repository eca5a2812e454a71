"""Tests that feature bundling and shared histograms exactly match computing each model and feature separately."""

import itertools

import numpy as np

from arrears.models import booster
from arrears.models.blocks import Binning, Block
from arrears.models.booster import BoostingSettings, BoosterGroup

BIN_COUNTS = np.array([32, 2, 32, 1, 5, 2, 32, 2])
RNG = np.random.default_rng(0)
BINS = RNG.integers(0, BIN_COUNTS[:, None], (len(BIN_COUNTS), 9_001)).astype(np.uint8)
LABELS = (BINS[0] + 9 * BINS[1] + RNG.integers(0, 40, 9_001) > 50).astype(np.uint8)
BLOCK = Block(BINS, LABELS, RNG.integers(0, 2**63, 9_001).astype(np.uint64))


def train_tree_outlines(model_settings):
    bin_edges = np.where(np.arange(32) < BIN_COUNTS[:, None] - 1, np.arange(32), np.inf)
    group = BoosterGroup(
        model_settings,
        Binning(tuple("abcdefgh"), bin_edges, len(LABELS), int(LABELS.sum())),
    )
    margins = np.full((group.size, len(LABELS)), group.base_margin, np.float32)
    while group.is_growing:
        group.settle(booster.compute_histogram(group.request(0), BLOCK, margins))
    return [group.trees(i).outlines() for i in range(group.size)]


def test_bundles_low_and_high_cardinality_features_together():
    bundles = booster._bundle_features(BIN_COUNTS, capacity=256)
    assert len(bundles) == 3 and sorted(itertools.chain(*bundles)) == list(
        range(len(BIN_COUNTS))
    )


def test_bundling_and_shared_histograms_match_independent_training(monkeypatch):
    param_grid = itertools.product([0.8, 1.0], [0.0, 0.01, 20.0])
    model_settings = [
        BoostingSettings(trees=3, max_depth=4, row_share=subsample, min_gain=gain)
        for subsample, gain in param_grid
    ]
    joint_outlines = train_tree_outlines(model_settings)
    monkeypatch.setattr(booster, "_MOST_JOINT_BINS", 0)
    assert (
        joint_outlines
        == [train_tree_outlines([settings])[0] for settings in model_settings]
        and joint_outlines[0] == joint_outlines[1] != joint_outlines[2]
    )
