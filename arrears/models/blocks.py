"""Fitting rows in the form that growing trees reads again and again: one byte per value, packed in blocks."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.functions.draws import derive_random_bits
from arrears.functions.sql import map_lookup
from arrears.models.tuning import QUANTILES, Folds, feature_quantiles
from arrears.operators.parcels import PACKET_SCHEMA, address, pack, unpack
from arrears.session import run_concurrently, task_slots

BLOCK_ROWS = 32_768
# Sentinel split bin for a node that isn't split. No bin index exceeds it, so all rows go left.
UNSPLIT = 255

_BLOCKS_PER_SLOT = 4
_BLOCKS_PER_TASK = 32
_BATCHES_PER_FLUSH = 16
# Duplicate rows that would fill more than this fraction of a block are spread across several blocks.
_MAX_DUPLICATE_FRACTION = 1 / 16
# Each extra training set that a row belongs to adds about this fraction of work, so shared blocks hold fewer rows.
_COST_PER_EXTRA_SET = 0.15


class Block(NamedTuple):
    """A block of training rows: their ``bins`` as a (feature, row) matrix, their labels and their hashed ids."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    @classmethod
    def from_buffers(cls, bins: bytes, labels: bytes, keys: bytes) -> "Block":
        matrix = np.frombuffer(bins, np.uint8).reshape(-1, len(labels))
        return cls(
            matrix, np.frombuffer(labels, np.uint8), np.frombuffer(keys, np.uint64)
        )

    def run_ends(self) -> np.ndarray:
        """Return the last index of each run of consecutive rows with identical bins and label."""
        differs_from_next = (self.bins[:, 1:] != self.bins[:, :-1]).any(axis=0) | (
            self.labels[1:] != self.labels[:-1]
        )
        return np.flatnonzero(np.append(differs_from_next, True))


@dataclass(frozen=True)
class Binning:
    """Row counts and bin edges of a training set. ``edges[feature, j]`` is the upper edge of the feature's bin j."""

    features: tuple[str, ...]
    edges: np.ndarray
    rows: int
    defaults: int

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.isfinite(self.edges).sum(axis=1) + 1

    def thresholds(self, feature: np.ndarray, split_bin: np.ndarray) -> np.ndarray:
        return self.edges[feature, np.where(split_bin == UNSPLIT, 0, split_bin)]


class RowGroup(NamedTuple):
    """A group of rows that belong to the same training sets, all of which share their bin edges."""

    set_nos: Sequence[int]
    rows: int
    defaults: int


@dataclass(frozen=True)
class FittingSets:
    """Training sets as rows of (set_no, id, label, vector), with the binning of each set.

    When sets overlap, ``distinct`` holds each row once, and its set_no is the key of its row group in ``parts``.
    """

    rows: DataFrame
    binnings: Sequence[Binning]
    distinct: DataFrame | None = None
    parts: Mapping[int, RowGroup] | None = None

    @classmethod
    def single(cls, df: DataFrame, features: Sequence[str], bins: int) -> "FittingSets":
        feature_specs = [(features, feature_quantiles(df))]
        df = df.withColumn("set_no", F.lit(0))
        return cls(df, _fit_binnings(_counted(df, [[0]]), feature_specs, bins))

    @classmethod
    def of_folds(cls, datasets: Sequence[Folds], bins: int) -> "FittingSets":
        """Build the training sets of all datasets, numbered consecutively. Sets of one dataset share bin edges."""
        set_dfs = []
        group_dfs = []
        feature_specs = []
        sets_by_group = []
        for folds, quantiles in zip(
            datasets,
            run_concurrently(datasets[0].rows.sparkSession, _get_quantiles, datasets),
        ):
            set_nos = range(len(feature_specs), len(feature_specs) + folds.count + 1)
            set_dfs.append(
                _offset_set_numbers(set_nos.start, folds.fitting(range(len(set_nos))))
            )
            feature_specs += [(folds.features, quantiles)] * len(set_nos)
            group_dfs.append(_offset_set_numbers(len(sets_by_group), folds.held_out()))
            sets_by_group += [
                [set_no for set_no in set_nos if set_no != excluded]
                for excluded in set_nos[:-1]
            ]
            if folds.synthetic is not None:
                group_dfs.append(
                    _offset_set_numbers(len(sets_by_group), folds.synthetic)
                )
                sets_by_group += [[set_no] for set_no in set_nos]
        training_df, distinct_df = (
            reduce(DataFrame.unionByName, dfs) for dfs in (set_dfs, group_dfs)
        )
        groups = _counted(distinct_df, sets_by_group)
        return cls(
            training_df, _fit_binnings(groups, feature_specs, bins), distinct_df, groups
        )

    def blocks(
        self,
        set_by_unit: Sequence[int],
        block_rows: int = BLOCK_ROWS,
        in_runs: bool = False,
        shared: bool = False,
    ) -> tuple[DataFrame, int]:
        """Return the blocks as rows of (units, bins, labels, keys), and the number of tasks they are partitioned into.

        A unit is a group of trees or models trained on one set. If there are too few blocks to saturate the cluster,
        each is replicated into lanes and its units are assigned to them round-robin. Rows are binned before their only
        shuffle, and each task gets consecutive blocks so that it emits partial sums for few sets. Sums over blocks are
        exact, so models don't depend on block boundaries or partitioning. With ``in_runs``, rows that are identical
        after binning are stored contiguously. With ``shared``, a row that belongs to several sets is stored in one
        block, which lists the units of all those sets.
        """
        source_df = self.rows
        groups = {
            set_no: RowGroup([set_no], binning.rows, binning.defaults)
            for set_no, binning in enumerate(self.binnings)
        }
        if shared and self.parts:
            source_df, groups = self.distinct, self.parts
        num_slots = task_slots(source_df.sparkSession)
        units_by_set = _group_units_by_set(set_by_unit)
        units = {}
        block_counts = {}
        edges = {}
        for group_no, group in groups.items():
            if active_sets := [
                set_no for set_no in group.set_nos if set_no in units_by_set
            ]:
                units[group_no] = [
                    unit for set_no in active_sets for unit in units_by_set[set_no]
                ]
                block_counts[group_no] = math.ceil(
                    group.rows
                    * (1 + _COST_PER_EXTRA_SET * (len(active_sets) - 1))
                    / block_rows
                )
                edges[group_no] = self.binnings[active_sets[0]].edges
        block_offsets = dict(
            zip(block_counts, np.cumsum([0, *block_counts.values()]).tolist())
        )
        num_blocks = sum(block_counts.values())
        num_lanes = min(
            *map(len, units.values()),
            math.ceil(_BLOCKS_PER_SLOT * num_slots / num_blocks),
        )
        num_tasks = min(
            num_blocks * num_lanes,
            num_slots * math.ceil(num_blocks / (num_slots * _BLOCKS_PER_TASK)),
        )
        dtypes = {
            group_no: np.dtype(
                [("key", np.uint64), ("bytes", np.uint8, (1 + len(edges[group_no]),))]
            )
            for group_no in units
        }

        def bin_batch(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
            group_nos = batch["set_no"].to_numpy()
            records_by_group = {}
            for group_no in np.unique(group_nos).tolist():
                rows = batch.filter(group_nos == group_no)
                bins = [
                    np.searchsorted(feature_edges, values)
                    for feature_edges, values in zip(
                        edges[group_no], to_matrix(rows["vector"]).T
                    )
                ]
                records = records_by_group[group_no] = np.empty(
                    len(rows), dtypes[group_no]
                )
                records["key"] = rows["key"].to_numpy().view(np.uint64)
                records["bytes"] = np.array([rows["label"].to_numpy(), *bins]).T
            return records_by_group

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for binned_batches in batched(map(bin_batch, batches), _BATCHES_PER_FLUSH):
                for group_no in set().union(*binned_batches):
                    records = np.concatenate(
                        [
                            by_group[group_no]
                            for by_group in binned_batches
                            if group_no in by_group
                        ]
                    )
                    block_nos = (
                        _assign_blocks(records, block_counts[group_no])
                        if in_runs
                        else records["key"] % block_counts[group_no]
                    )
                    yield from pack(
                        [(group_no, block_offsets[group_no] + block_nos, records)]
                    ).to_batches()

        def assemble_block(packets: pa.Table) -> pa.Table:
            group_no = address(packets)[0]
            lane = packets["lane"][0].as_py()
            records = unpack(packets, dtypes[group_no])
            if in_runs:
                records = records.take(_hash_records(records).argsort())
            return pa.table(
                {
                    "units": pa.array(
                        [units[group_no][lane::num_lanes]], pa.list_(pa.int32())
                    ),
                    "bins": [records["bytes"][:, 1:].T.tobytes()],
                    "labels": [records["bytes"][:, 0].tobytes()],
                    "keys": [records["key"].tobytes()],
                }
            )

        blocks_df = (
            source_df.filter(F.col("set_no").isin(list(units)))
            .selectExpr("set_no", "label", "vector", "xxhash64(id) AS key")
            .mapInArrow(pack_batches, PACKET_SCHEMA)
            .selectExpr("*", f"explode(sequence(0, {num_lanes - 1})) AS lane")
            .withColumn(
                "task",
                F.expr(
                    f"int((place * {num_lanes}L + lane) * {num_tasks} DIV {num_blocks * num_lanes})"
                ),
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "topic", "lane", "place")
            .applyInArrow(
                assemble_block,
                "units array<int>, bins binary, labels binary, keys binary",
            )
        )
        return blocks_df, num_tasks


def _offset_set_numbers(offset: int, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"set_no + {offset} AS set_no", "id", "label", "vector")


def _counted(
    df: DataFrame, sets_by_group: Sequence[Sequence[int]]
) -> dict[int, RowGroup]:
    """Return the non-empty row groups with their row and positive label counts, in ascending group order."""
    counts_df = df.groupBy("set_no").agg(
        F.count("*"), F.expr("coalesce(sum(label), 0)")
    )
    counts_by_group = {group_no: counts for group_no, *counts in counts_df.collect()}
    return {
        group_no: RowGroup(set_nos, *counts_by_group[group_no])
        for group_no, set_nos in enumerate(sets_by_group)
        if group_no in counts_by_group
    }


def _fit_binnings(
    groups: Mapping[int, RowGroup],
    feature_specs: Sequence[tuple[Sequence[str], np.ndarray]],
    bins: int,
) -> list[Binning]:
    binnings = []
    for set_no, (features, quantiles) in enumerate(feature_specs):
        counts = [
            (group.rows, group.defaults)
            for group in groups.values()
            if set_no in group.set_nos
        ]
        if not counts:
            raise ValueError("There are too few rows: a fitting set is empty")
        binnings.append(
            Binning(
                tuple(features),
                _compute_bin_edges(quantiles, bins),
                *map(sum, zip(*counts)),
            )
        )
    return binnings


def _hash_records(records: np.ndarray) -> np.ndarray:
    """Hash each record's label and bins."""
    words = np.zeros(
        (len(records), math.ceil(records["bytes"].shape[1] / 8)), np.uint64
    )
    words.view(np.uint8)[:, : records["bytes"].shape[1]] = records["bytes"]
    return reduce(lambda acc, word: derive_random_bits(acc ^ word, 0), words.T, 0)


def _assign_blocks(records: np.ndarray, num_blocks: int) -> np.ndarray:
    """Assign each record to a block. Duplicates are co-located, but very frequent ones are salted to avoid skew."""
    hashes, inverse, counts = np.unique(
        _hash_records(records), return_inverse=True, return_counts=True
    )
    num_salts = 1 + (
        (counts - 1) * num_blocks / (len(records) * _MAX_DUPLICATE_FRACTION)
    ).astype(np.uint64)
    return (
        hashes[inverse] % num_blocks + records["key"] % num_salts[inverse]
    ) % num_blocks


def _get_quantiles(folds: Folds) -> np.ndarray:
    return folds.quantiles()


def _compute_bin_edges(quantiles: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges from quantiles. The minimum is always an edge, so any non-constant feature can be split."""
    distinct_edges = [
        np.setdiff1d(values[:: QUANTILES // bins], values[-1]) for values in quantiles
    ]
    return np.array(
        [
            np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)
            for edges in distinct_edges
        ]
    )


def _group_units_by_set(set_by_unit: Sequence[int]) -> Mapping[int, list[int]]:
    units_by_set: dict[int, list[int]] = {}
    for unit, set_no in enumerate(set_by_unit):
        units_by_set.setdefault(set_no, []).append(unit)
    return units_by_set
