"""Gradient-boosted trees with logistic loss, training many models in shared passes over the data.

MLlib's GBT has no split or leaf regularization and no per-tree feature subsampling, and it scans the data
once per level, tree, candidate and fold: about 86,000 times for the default search. In this implementation:

* rows are binned to one byte per value, packed into blocks and cached with their margins (log odds);
* in each pass, every task computes its blocks' gradient histograms for all models, and ``treeReduce`` merges them;
* each pass splits one level of every model's current tree, so the default search takes at most 1,200 passes.

Every split is chosen over all rows, using gradients that reflect all previous trees. As in MLlib, the training loop
runs on an RDD, because query planning would take longer than most passes.
"""

import gc
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from arrears.models.blocks import BLOCK_ROWS, Block, FittingSets
from arrears.models.booster import (
    BoostingSettings,
    PassRequest,
    BoosterGroup,
    update_margins,
    compute_histogram,
)
from arrears.models.ensemble import Trees
from arrears.models.tree_search import FitSpec, search_trees
from arrears.models.tuning import Candidate, Folds, Search
from arrears.session import share
from arrears.sources.workspace import LoopState

BINS = 32
SEARCH_SEED = 42

_PASSES_PER_UPDATE = 12
# Maximum number of upstream tasks whose histograms a single task merges.
_FAN_IN = 32

# A block's buffers and its margins, keyed by booster group index.
_CachedBlock = tuple[tuple[bytes, ...], dict[int, np.ndarray]]


def fit_boosting(
    df: DataFrame, features: Sequence[str], settings: BoostingSettings | None = None
) -> Trees:
    """Fit one model to a DataFrame of (id, label, vector)."""
    spec = FitSpec(0, settings or BoostingSettings())
    return grow_boosted([spec], FittingSets.single(df, features, BINS))[spec]


def tune_boosting(
    datasets: Sequence[Folds],
    candidates: Sequence[Candidate],
    metric: str = "recall",
    seed: int = SEARCH_SEED,
) -> list[tuple[Trees, Search]]:
    """Cross-validate the candidates on each dataset and refit the best one on that full dataset.

    Candidates that differ only in tree count are evaluated as prefixes of a single model.
    """
    candidate_settings = [
        BoostingSettings(**{"seed": seed, **candidate}) for candidate in candidates
    ]
    training_settings = [
        replace(settings, trees=max(other.trees for other in candidate_settings))
        for settings in candidate_settings
    ]
    train_fn = partial(grow_boosted, sets=FittingSets.of_folds(datasets, BINS))
    return search_trees(
        datasets, candidates, metric, candidate_settings, training_settings, train_fn
    )


def grow_boosted(
    specs: Sequence[FitSpec], sets: FittingSets, block_rows: int = BLOCK_ROWS
) -> dict[FitSpec, Trees]:
    """Train all models in shared passes over the data.

    Cached margins are updated every few passes. Between updates, tasks apply the few newer trees on the fly, so a
    pass depends only on the cached state and can be retried on any executor.
    """
    specs_by_group: dict[tuple, list[FitSpec]] = {}
    for spec in specs:
        specs_by_group.setdefault(
            (
                spec.set_no,
                spec.settings.max_depth,
                spec.settings.trees,
                spec.settings.seed,
            ),
            [],
        ).append(spec)
    groups = [
        BoosterGroup(
            [spec.settings for spec in group_specs],
            sets.binnings[group_specs[0].set_no],
        )
        for group_specs in specs_by_group.values()
    ]
    margin_specs = [(group.size, group.base_margin) for group in groups]
    blocks_df, num_tasks = sets.blocks(
        [group_specs[0].set_no for group_specs in specs_by_group.values()], block_rows
    )
    reduce_depth = max(math.ceil(math.log(num_tasks, _FAN_IN)), 1)
    kernel = share(blocks_df.sparkSession, _compute_histograms)

    def build_requests() -> dict[int, PassRequest]:
        return {
            group_idx: group.request(cached_tree_counts[group_idx])
            for group_idx, group in enumerate(groups)
            if group.is_growing
        }

    with LoopState(
        blocks_df.sparkSession,
        blocks_df.rdd.map(partial(_with_base_margins, margin_specs)),
    ) as state:
        cached_tree_counts, passes_since_update = [0] * len(groups), 0
        while any(group.is_growing for group in groups):
            if passes_since_update == _PASSES_PER_UPDATE:
                state.update(partial(_update_cached_margins, build_requests()))
                cached_tree_counts, passes_since_update = [
                    group.completed for group in groups
                ], 0
            partition_fn = partial(
                _run_kernel,
                kernel,
                {
                    group_idx: tuple(request)
                    for group_idx, request in build_requests().items()
                },
            )
            for group_idx, histogram in (
                state.rows.mapPartitions(partition_fn)
                .treeReduce(_merge_histograms, reduce_depth)
                .items()
            ):
                groups[group_idx].settle(histogram)
            passes_since_update += 1
    return {
        spec: group.trees(model_idx)
        for group, group_specs in zip(groups, specs_by_group.values())
        for model_idx, spec in enumerate(group_specs)
    }


def _with_base_margins(
    margin_specs: Sequence[tuple[int, float]], block: Row
) -> _CachedBlock:
    margins = {
        group_idx: np.full(
            (margin_specs[group_idx][0], len(block.labels)),
            margin_specs[group_idx][1],
            np.float32,
        )
        for group_idx in block.units
    }
    return (block.bins, block.labels, block["keys"]), margins


def _update_cached_margins(
    requests: Mapping[int, PassRequest], stored: _CachedBlock
) -> _CachedBlock:
    buffers, margins_by_group = stored
    block = Block.from_buffers(*buffers)
    return buffers, {
        group_idx: update_margins(requests[group_idx], block, margins)
        for group_idx, margins in margins_by_group.items()
        if group_idx in requests
    }


def _run_kernel(
    kernel: Broadcast, requests: Mapping[int, tuple], blocks: Iterator[_CachedBlock]
) -> list[dict]:
    """Run the kernel on one partition. It is broadcast once because pickling it for every pass is expensive."""
    # Workers run garbage collection after every task. Freezing the loaded modules saves about 50 ms each time.
    if not gc.get_freeze_count():
        gc.freeze()
    return [kernel.value(requests, blocks)]


def _compute_histograms(
    requests: Mapping[int, tuple], blocks: Iterator[_CachedBlock]
) -> dict[int, np.ndarray]:
    def compute_block_histograms(stored: _CachedBlock) -> dict[int, np.ndarray]:
        block = Block.from_buffers(*stored[0])
        return {
            group_idx: compute_histogram(
                PassRequest(*requests[group_idx]), block, margins
            )
            for group_idx, margins in stored[1].items()
            if group_idx in requests
        }

    return reduce(_merge_histograms, map(compute_block_histograms, blocks), {})


def _merge_histograms(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return left | {
        group_idx: left[group_idx] + histogram if group_idx in left else histogram
        for group_idx, histogram in right.items()
    }
