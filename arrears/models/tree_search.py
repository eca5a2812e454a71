"""Cross-validation for tree models, deriving candidates by pruning a few larger models."""

import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.models.booster import BoostingSettings
from arrears.models.ensemble import CandidateBatch, Trees, check_broadcast_size
from arrears.models.grove import ForestSettings
from arrears.models.tuning import Candidate, Folds, Search
from arrears.operators.metrics import (
    CONFUSION_CELLS,
    DECISION_THRESHOLD,
    roll_up_counts,
)
from arrears.session import run_concurrently, share

Settings = BoostingSettings | ForestSettings


class FitSpec(NamedTuple):
    """A model to train, identified by its training set and hyperparameters."""

    set_no: int
    settings: Settings


def search_trees(
    datasets: Sequence[Folds],
    candidates: Sequence[Candidate],
    metric: str,
    candidate_settings: Sequence[Settings],
    base_settings: Sequence[Settings],
    train: Callable[[Sequence[FitSpec]], Mapping[FitSpec, Trees]],
    prune: Callable[[Trees, Settings], Trees] = lambda trees, settings: trees,
) -> list[tuple[Trees, Search]]:
    """For each dataset, return the best candidate refitted on all rows, along with the search results.

    ``candidate_settings`` holds each candidate's hyperparameters. During cross-validation, a candidate is evaluated
    by applying ``prune`` to the model trained with its ``base_settings`` entry and using the first n trees. Training
    sets are numbered consecutively across all datasets.
    """
    offsets = list(accumulate((folds.count + 1 for folds in datasets), initial=0))
    fold_sets = [
        range(offset, offset + folds.count) for offset, folds in zip(offsets, datasets)
    ]
    fitted = train(
        [
            FitSpec(no, base)
            for sets in fold_sets
            for no in sets
            for base in dict.fromkeys(base_settings)
        ]
    )

    @functools.cache
    def get_pruned(spec: FitSpec, settings: Settings) -> Trees:
        return prune(fitted[spec], settings)

    def get_models(set_no: int) -> list[tuple[Trees, int]]:
        pairs = zip(candidate_settings, base_settings)
        return [
            (
                get_pruned(FitSpec(set_no, base), replace(cand, trees=base.trees)),
                cand.trees,
            )
            for cand, base in pairs
        ]

    def cross_validate(dataset: tuple[Folds, range]) -> Search:
        folds, sets = dataset
        fold_counts = (
            _validation_counts(folds, fold, get_models(set_no))
            for fold, set_no in enumerate(sets)
        )
        counts = roll_up_counts(
            functools.reduce(DataFrame.unionByName, fold_counts),
            ["candidate_no", "set_no"],
        )
        return Search.from_counts(counts, candidates, folds.count, metric)

    searches = run_concurrently(
        datasets[0].rows.sparkSession, cross_validate, zip(datasets, fold_sets)
    )
    best_specs = [
        FitSpec(sets.stop, candidate_settings[search.best_no])
        for sets, search in zip(fold_sets, searches)
    ]
    final_models = train(best_specs)
    return [(final_models[spec], search) for spec, search in zip(best_specs, searches)]


def _validation_counts(
    folds: Folds, fold: int, candidates: Sequence[tuple[Trees, int]]
) -> DataFrame:
    """Return per-partition confusion counts on one fold. Each candidate is a (model, number of trees) pair."""
    check_broadcast_size(
        sum({id(model): len(model.value) for model, _ in candidates}.values())
    )
    broadcast_models = share(folds.rows.sparkSession, CandidateBatch(candidates))
    num_candidates = len(candidates)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = {
            cell: np.zeros(num_candidates, dtype=np.int64) for cell in CONFUSION_CELLS
        }
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy()
            for candidate_no, scores in broadcast_models.value.scores(
                to_matrix(batch["vector"])
            ):
                predictions = scores > DECISION_THRESHOLD
                for cell, (label, prediction) in CONFUSION_CELLS.items():
                    counts[cell][candidate_no] += np.count_nonzero(
                        (labels == label) & (predictions == prediction)
                    )
        yield pa.record_batch({"candidate_no": np.arange(num_candidates), **counts})

    schema = ", ".join(f"{name} bigint" for name in ("candidate_no", *CONFUSION_CELLS))
    validation_df = (
        folds.held_out().filter(f"set_no = {fold}").select("label", "vector")
    )
    return validation_df.mapInArrow(evaluate_partition, schema).withColumn(
        "set_no", F.lit(fold)
    )
