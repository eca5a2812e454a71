"""Tests that rows identical after binning are co-located and share a single tree traversal."""

import numpy as np

from arrears.functions.draws import (
    _POISSON_CDF_THRESHOLDS,
    poisson_counts,
    derive_random_bits,
)
from arrears.models.blocks import Binning, Block, FittingSets
from arrears.models.grove import ForestSettings, TreeGroup, Sapling, count_labels


def test_duplicate_rows_traverse_tree_once_with_summed_bootstrap_weights(monkeypatch):
    traversed_row_counts = []
    original_count = Sapling.count

    def spy_count(self, bins, row_indices, *args):
        traversed_row_counts.append(len(row_indices))
        original_count(self, bins, row_indices, *args)

    monkeypatch.setattr(Sapling, "count", spy_count)
    bins, labels = np.divmod(np.arange(8, dtype=np.uint8).repeat(500), 2)
    block = Block(bins[None], labels, np.arange(4_000, dtype=np.uint64))
    binning = Binning(("x",), np.array([[0, 1, 2, np.inf]]), 4_000, 2_000)
    frontier = TreeGroup(ForestSettings(), binning, [0], True).frontier()
    counts = dict(count_labels({0: frontier}, [block]))[0]
    bootstrap_weights = poisson_counts(
        derive_random_bits(block.keys, frontier.draw_nos[0])
    )
    assert counts[:, 0, 0].T.tolist() == bootstrap_weights.reshape(4, 2, 500).sum(
        axis=2
    ).tolist() and traversed_row_counts == [8]


def test_duplicate_rows_share_a_block_unless_skewed(spark):
    df = spark.range(0, 8_000, numPartitions=2).selectExpr(
        "0 AS set_no",
        "id",
        "0 AS label",
        "array(double(IF(id % 2 = 0, 0, id % 200))) AS vector",
    )
    training_sets = FittingSets(
        df, [Binning(("x",), np.array([[*range(200), np.inf]]), 8_000, 0)]
    )
    rows = training_sets.blocks([0], block_rows=1_000, in_runs=True)[0].collect()
    blocks = [Block.from_buffers(row.bins, row.labels, row["keys"]) for row in rows]
    assert len(set(np.concatenate([block.keys for block in blocks]))) == 8_000
    assert sum(len(block.run_ends()) for block in blocks) == 100 + 8
    assert max(len(block.labels) for block in blocks) < 1_500


def test_poisson_counts_increment_at_each_cdf_threshold():
    thresholds = _POISSON_CDF_THRESHOLDS.astype(np.uint64) << 32
    assert poisson_counts(thresholds - 1).tolist() == list(range(12))
    assert poisson_counts(thresholds).tolist() == list(range(1, 13))
