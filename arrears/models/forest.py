"""Decision trees and random forests, training many models in shared passes over the data.

Rows are binned once. In each pass, every task counts the labels in its blocks by tree, node, feature and bin, Spark
aggregates the counts, and only the chosen splits are collected. One pass splits one level of every tree across all
folds and candidates, whereas MLlib would rebin and rescan the data for each model.

Trees are grown greedily top-down, so a tree with a lower ``max_depth`` or higher ``min_split`` is a pruned version of
the largest tree, and a smaller forest is a prefix of a larger one. A search therefore trains only one model per fold,
impurity and leaf size, and derives the other candidates from it. For shallow trees, folds also share the blocks of
their real rows, so each such row is binned and sampled once, and counted once for any node the folds have in common.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.models.blocks import BLOCK_ROWS, Block, FittingSets
from arrears.models.branches import SHALLOW
from arrears.models.ensemble import Trees, check_broadcast_size
from arrears.models.grove import (
    SPLIT,
    ForestSettings,
    Frontier,
    TreeGroup,
    count_labels,
    assemble_trees,
    downcast_counts,
)
from arrears.models.tree_search import FitSpec, search_trees
from arrears.models.tuning import Candidate, Folds, Search
from arrears.session import default_settings, share, task_slots
from arrears.sources.workspace import cached

BINS = {"tree": 64, "forest": 32}
DEFAULT_SETTINGS = {
    "tree": ForestSettings(min_leaf=10),
    "forest": ForestSettings(trees=100, min_leaf=4),
}

_TREES_PER_GROVE = 25
# Maximum number of upstream tasks whose counts a single task merges for one tree group.
_FAN_IN = 256
_PAYLOADS = "grove int, payload binary"
# Cap Arrow batches by bytes: each block is one row, so the row limit alone would load all of a task's blocks at once.
_FEW_BLOCKS_AT_ONCE = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    kind: str,
    settings: ForestSettings | None = None,
) -> Trees:
    """Fit a 'tree' to all rows and features, or a 'forest' to bootstrap samples and random feature subsets."""
    spec = FitSpec(0, settings or DEFAULT_SETTINGS[kind])
    return grow_forests([spec], FittingSets.single(rows, features, BINS[kind]), kind)[
        spec
    ]


def tune_forest(
    datasets: Sequence[Folds],
    kind: str,
    candidates: Sequence[Candidate],
    metric: str = "recall",
) -> list[tuple[Trees, Search]]:
    """Cross-validate the candidates on each dataset and refit the best one on that full dataset."""
    candidate_settings = [
        replace(DEFAULT_SETTINGS[kind], **candidate) for candidate in candidates
    ]
    max_trees = max(settings.trees for settings in candidate_settings)
    max_depth = max(settings.max_depth for settings in candidate_settings)
    training_settings = [
        replace(settings, trees=max_trees, max_depth=max_depth, min_split=2)
        for settings in candidate_settings
    ]
    train_fn = partial(
        grow_forests, sets=FittingSets.of_folds(datasets, BINS[kind]), kind=kind
    )
    return search_trees(
        datasets,
        candidates,
        metric,
        candidate_settings,
        training_settings,
        train_fn,
        _prune_trees,
    )


def grow_forests(
    specs: Sequence[FitSpec], sets: FittingSets, kind: str, block_rows: int = BLOCK_ROWS
) -> dict[FitSpec, Trees]:
    """Train all models in shared passes over the data."""

    def build_tree_groups(spec: FitSpec) -> list[TreeGroup]:
        tree_batches = batched(
            range(spec.settings.trees if kind == "forest" else 1), _TREES_PER_GROVE
        )
        return [
            TreeGroup(
                spec.settings,
                sets.binnings[spec.set_no],
                tree_indices,
                kind == "forest",
            )
            for tree_indices in tree_batches
        ]

    groups_by_spec = {spec: build_tree_groups(spec) for spec in specs}
    groups = [group for spec_groups in groups_by_spec.values() for group in spec_groups]
    group_set_indices = [
        spec.set_no for spec, spec_groups in groups_by_spec.items() for _ in spec_groups
    ]
    # Deep trees share few nodes across folds, and have too many nodes for one task to count several folds at once.
    is_shallow = all(spec.settings.max_depth <= SHALLOW for spec in specs)
    blocks_df, num_tasks = sets.blocks(
        group_set_indices, block_rows, in_runs=True, shared=is_shallow
    )
    with cached(blocks_df), default_settings(
        blocks_df.sparkSession, _FEW_BLOCKS_AT_ONCE
    ):
        while frontiers := {
            group_idx: group.frontier()
            for group_idx, group in enumerate(groups)
            if len(group.waiting)
        }:
            check_broadcast_size(sum(len(group.nodes) for group in groups))
            for result in _best_splits(blocks_df, num_tasks, frontiers).to_pylist():
                groups[result["grove"]].settle(np.frombuffer(result["payload"], SPLIT))
    return {
        spec: assemble_trees(kind, spec_groups, sets.binnings[spec.set_no])
        for spec, spec_groups in groups_by_spec.items()
    }


def _prune_trees(trees: Trees, settings: ForestSettings) -> Trees:
    return trees.pruned(settings.max_depth, settings.min_split)


def _best_splits(
    blocks_df: DataFrame, num_tasks: int, frontiers: Mapping[int, Frontier]
) -> pa.Table:
    """Run one pass: count labels per partition, aggregate the counts by tree group and return the best splits."""
    broadcast_frontiers = share(blocks_df.sparkSession, frontiers)

    def count_partition_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for group_indices, group_rows in groupby(rows, key=lambda row: row[0].as_py()):
            blocks = (
                Block.from_buffers(*(buffer.as_buffer() for buffer in buffers))
                for _, *buffers in group_rows
            )
            active_frontiers = {
                group_idx: broadcast_frontiers.value[group_idx]
                for group_idx in group_indices
                if group_idx in broadcast_frontiers.value
            }
            yield from (
                _serialize_arrays([group_counts])
                for group_counts in count_labels(active_frontiers, blocks)
            )

    def sum_counts_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["grove"].to_pylist(), batch["payload"])
        )
        for group_idx, group_rows in groupby(rows, key=lambda row: row[0]):
            shape, buffers = broadcast_frontiers.value[group_idx].shape, (
                payload.as_buffer() for _, payload in group_rows
            )
            partial_counts = (
                np.frombuffer(buffer, f"u{len(buffer) // math.prod(shape)}")
                for buffer in buffers
            )
            yield group_idx, sum(partial_counts, np.uint64(0)).reshape(shape)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _serialize_arrays([(group_idx, downcast_counts(counts))])
            for group_idx, counts in sum_counts_by_group(batches)
        )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_arrays(
            (group_idx, broadcast_frontiers.value[group_idx].best_splits(counts))
            for group_idx, counts in sum_counts_by_group(batches)
        )

    counts_df = blocks_df.mapInArrow(count_partition_labels, _PAYLOADS)
    while num_tasks > _FAN_IN:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        counts_df = counts_df.withColumn(
            "task", F.spark_partition_id()
        ).repartitionById(num_tasks, "task")
        counts_df = counts_df.sortWithinPartitions("grove").mapInArrow(
            merge_counts, _PAYLOADS
        )
    counts_df = counts_df.repartitionById(
        min(len(frontiers), task_slots(blocks_df.sparkSession)), "grove"
    )
    try:
        return (
            counts_df.sortWithinPartitions("grove")
            .mapInArrow(select_splits, _PAYLOADS)
            .toArrow()
        )
    finally:
        broadcast_frontiers.destroy()


def _serialize_arrays(arrays: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Serialize arrays to a record batch with one binary payload row per tree group."""
    payloads = {group_idx: array.tobytes() for group_idx, array in arrays}
    return pa.record_batch(
        {
            "grove": pa.array(list(payloads), pa.int32()),
            "payload": pa.array(payloads.values(), pa.binary()),
        }
    )
