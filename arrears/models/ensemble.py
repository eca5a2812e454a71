"""Scoring, explanation and table serialization for fitted decision trees, random forests and boosted trees."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix
from arrears.models.branches import SHALLOW, Branch, leaf_codes
from arrears.session import share
from arrears.sources.tables import create_small_df

LEAF = -1
MAX_NODES = 20_000_000
_WALKS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as parallel node arrays. A row goes left if its value is at most the threshold.

    ``children`` holds each node's (left, right) indices, and a leaf points to itself. ``value`` is the fraction of
    positive labels or, for boosting, a log-odds contribution. ``rows`` is the number of training rows at a node and
    ``gain`` is the total impurity or loss reduction from its split. Neither is required for scoring.
    """

    kind: str
    features: tuple[str, ...]
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    rows: np.ndarray | None = None
    gain: np.ndarray | None = None

    @classmethod
    def from_nodes(
        cls, kind: str, features: Sequence[str], nodes: pd.DataFrame
    ) -> "Trees":
        """Build a model from the columns tree_no, node_no, feature_no, threshold, left_node, right_node and value."""
        nodes = nodes.sort_values(["tree_no", "node_no"])
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        child_keys = [
            pd.MultiIndex.from_frame(nodes[["tree_no", column]])
            for column in ("left_node", "right_node")
        ]
        children = np.column_stack(
            [node_index.get_indexer(keys) for keys in child_keys]
        )
        is_leaf = nodes["left_node"].to_numpy() == LEAF
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        if (children < 0).any():
            raise ValueError(f"The {kind} model refers to nodes that it doesn't have")
        return cls(
            kind,
            tuple(features),
            np.flatnonzero(nodes["node_no"] == 0),
            children,
            np.where(is_leaf, 0, nodes["feature_no"]),
            **{
                name: nodes[name].to_numpy()
                for name in ("threshold", "value", "rows", "gain")
                if name in nodes
            },
        )

    @classmethod
    def from_table(cls, nodes_df: DataFrame, kind: str) -> "Trees":
        """Load one model from a node table, validating its size because it is broadcast for scoring."""
        nodes = (
            nodes_df.where(F.col("model_kind") == kind)
            .limit(MAX_NODES + 1)
            .toArrow()
            .to_pandas()
        )
        if not 0 < len(nodes) <= MAX_NODES:
            raise ValueError(f"Expected a saved {kind} model of 1 to {MAX_NODES} nodes")
        features = sorted(nodes.loc[nodes["left_node"] != LEAF, "feature"].unique())
        nodes = nodes.assign(
            feature_no=pd.Index(features).get_indexer(nodes["feature"]),
            value=nodes["leaf_value"],
        )
        return cls.from_nodes(kind, features, nodes)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Each tree's root is node 0, and leaves have feature '' and children -1."""
        tree, node = (np.concatenate(column) for column in zip(*self._levels()))
        node_numbers = np.zeros(len(self.value), dtype=np.int64)
        node_numbers[node] = pd.Series(tree).groupby(tree).cumcount()
        is_leaf = self.children[node, 0] == node
        nodes = {
            "model_kind": np.full(len(node), self.kind),
            "tree_no": tree,
            "node_no": node_numbers[node],
            "feature": np.array([*self.features, ""])[
                np.where(is_leaf, -1, self.feature[node])
            ],
            "threshold": np.where(is_leaf, 0.0, self.threshold[node]),
            "left_node": np.where(is_leaf, LEAF, node_numbers[self.children[node, 0]]),
            "right_node": np.where(is_leaf, LEAF, node_numbers[self.children[node, 1]]),
            "leaf_value": np.where(is_leaf, self.value[node], 0).astype(float),
        }
        if self.gain is not None:
            nodes["gain"] = np.where(is_leaf, 0, self.gain[node]).astype(float)
        return spark.createDataFrame(pa.table(nodes)).coalesce(1)

    def score(self, rows: DataFrame) -> DataFrame:
        broadcast_model = share(rows.sparkSession, replace(self, rows=None, gain=None))

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.staged_scores(
                    to_matrix(vectors), [len(broadcast_model.value.roots)]
                )[0]
            )

        return rows.withColumn("score", predict_probability("vector")).drop("vector")

    def staged_scores(
        self, matrix: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Score a batch of rows using the first n trees, for each n in ``tree_counts``."""
        counts = np.array(tree_counts)
        chunk_size = max(_WALKS_AT_ONCE // len(self.roots), 1)
        height = sum(1 for _ in self._levels()) - 1
        leaf_sums = np.zeros((len(counts), len(matrix)))
        for start in range(0, len(matrix), chunk_size):
            chunk = matrix[start : start + chunk_size]
            values = chunk.ravel()
            row_offsets = np.arange(len(chunk)) * matrix.shape[1]
            node = self.roots[:, None].repeat(len(chunk), axis=1)
            for _ in range(height):
                goes_right = values.take(
                    row_offsets + self.feature.take(node)
                ) > self.threshold.take(node)
                node = self.children.take(2 * node + goes_right)
            leaf_sums[:, start : start + chunk_size] = self.value.take(node).cumsum(
                axis=0, dtype=float
            )[counts - 1]
        return self.scores_from(leaf_sums, counts[:, None])

    def scores_from(self, leaf_sums: np.ndarray, trees: np.ndarray | int) -> np.ndarray:
        """Convert summed leaf values to scores: the sigmoid for boosting, otherwise the mean over ``trees`` trees."""
        return (
            np.exp(-np.logaddexp(0, -leaf_sums))
            if self.kind == "boosting"
            else leaf_sums / trees
        )

    def leaf_values(self, tree_no: int, height: int, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf value in one tree. ``columns`` is indexed by feature and row."""
        node, leaves = self.roots[tree_no], []
        if height <= SHALLOW:
            codes = leaf_codes(self._branch(node, leaves), columns)
            return self.value[leaves].take(codes)
        row_idx = np.arange(columns.shape[1])
        for _ in range(height):
            goes_right = columns.take(
                self.feature.take(node) * np.intp(len(row_idx)) + row_idx
            ) > self.threshold.take(node)
            node = self.children.take(2 * node + goes_right).astype(np.intp)
        return self.value.take(node)

    def outlines(self) -> list[tuple[int, bytes]]:
        """Return each tree's height and a byte signature of its splits and leaves. Equal trees share a signature."""
        levels = [
            (trees, nodes, np.full(len(nodes), depth))
            for depth, (trees, nodes) in enumerate(self._levels())
        ]
        tree, node, depth = (np.concatenate(column) for column in zip(*levels))
        is_leaf = self.children[node, 0] == node
        feature = np.where(is_leaf, LEAF, self.feature[node])
        records = np.column_stack(
            [depth, feature, np.where(is_leaf, self.value[node], self.threshold[node])]
        )
        records_by_tree = np.split(
            records[tree.argsort(kind="stable")], np.bincount(tree).cumsum()[:-1]
        )
        return [
            (int(tree_records[-1, 0]), tree_records.tobytes())
            for tree_records in records_by_tree
        ]

    def reading(self, features: Sequence[str]) -> "Trees":
        """Return a copy with feature indices remapped to ``features``, which must include all the model's features."""
        positions = np.array([features.index(name) for name in self.features] or [0])
        return replace(self, features=tuple(features), feature=positions[self.feature])

    def pruned(self, max_depth: int, min_split: int = 0) -> "Trees":
        """Return a pruned copy, as if training had stopped at ``max_depth`` and at nodes below ``min_split`` rows."""
        children = self.children.copy()
        for depth, (_, nodes) in enumerate(self._levels()):
            new_leaves = nodes[(self.rows[nodes] < min_split) | (depth >= max_depth)]
            children[new_leaves] = new_leaves[:, None]
        return replace(self, children=children)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's fraction of the total split gain, ranked from 1. Ties keep the feature order."""
        if self.gain is None:
            raise ValueError("This model was saved without the gains of its splits")
        nodes = np.concatenate([nodes for _, nodes in self._levels()])
        split_nodes = nodes[self.children[nodes, 0] != nodes]
        gains = np.bincount(
            self.feature[split_nodes], self.gain[split_nodes], len(self.features)
        )
        ranking = enumerate(np.argsort(-gains, kind="stable"), start=1)
        rows = [
            (
                self.kind,
                rank,
                self.features[feature_idx],
                gains[feature_idx] / (gains.sum() or 1),
            )
            for rank, feature_idx in ranking
        ]
        return create_small_df(
            spark,
            rows,
            "model_kind string, rank_no int, feature string, importance double",
        )

    def rules(self, spark: SparkSession, max_depth: int = 3) -> DataFrame:
        """Return the first tree's nodes down to ``max_depth``. A path is 'T' for the root, then 'L' or 'R' per step."""
        if self.rows is None:
            raise ValueError(
                "Rules need the row counts that only a freshly fitted tree or forest has"
            )
        rows, queue = [], [("T", self.roots[0])]
        while queue:
            path, node = queue.pop(0)
            is_split = self.children[node, 0] != node
            n = int(self.rows[node])
            n_defaults = round(self.rows[node] * self.value[node])
            rule = (
                (self.features[self.feature[node]], self.threshold[node])
                if is_split
                else (None, None)
            )
            gini = 2 * (n_defaults / n) * (1 - n_defaults / n)
            rows.append(
                (
                    path,
                    len(path) - 1,
                    *rule,
                    n,
                    n_defaults,
                    gini,
                    int(2 * n_defaults > n),
                )
            )
            if is_split and len(path) <= max_depth:
                queue += zip((path + "L", path + "R"), self.children[node])
        schema = """node_path string, depth int, feature string, threshold double, n bigint, n_defaults bigint,
                    impurity double, prediction int"""
        return create_small_df(spark, rows, schema)

    def _branch(self, node: int, leaves: list[int]) -> Branch:
        """Convert a subtree to a ``Branch``. Leaves are appended to ``leaves`` and encoded by their index in it."""
        left, right = self.children[node].tolist()
        if left == node:
            leaves.append(node)
            return len(leaves) - 1
        return (
            self.feature[node],
            self.threshold[node],
            self._branch(left, leaves),
            self._branch(right, leaves),
        )

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (tree indices, node indices) for the reachable nodes at each depth."""
        trees = np.arange(len(self.roots))
        nodes = self.roots
        while len(nodes):
            yield trees, nodes
            is_split = self.children[nodes, 0] != nodes
            trees = trees[is_split].repeat(2)
            nodes = self.children[nodes[is_split]].ravel()


class CandidateBatch:
    """Scores several candidates together. Each candidate is a model and the number of leading trees to use.

    Identical models are deduplicated, and a tree that several models have at the same position is evaluated once.
    """

    def __init__(self, candidates: Sequence[tuple[Trees, int]]):
        unique_models, model_index_by_id = {}, {}
        for model in {id(model): model for model, _ in candidates}.values():
            model_index_by_id[id(model)], _ = unique_models.setdefault(
                (model.kind, *model.outlines()), (len(unique_models), model)
            )
        self._models = [model for _, model in unique_models.values()]
        groups_by_position = [
            defaultdict(list)
            for _ in range(max(num_trees for _, num_trees in candidates))
        ]
        self._complete = defaultdict(list)
        for idx, (model, num_trees) in enumerate(candidates):
            self._complete[num_trees].append((idx, model_index_by_id[id(model)]))
        for idx, (_, *signatures) in enumerate(unique_models):
            for model_groups, signature in zip(groups_by_position, signatures):
                model_groups[signature].append(idx)
        self._sharing = [
            [
                (height, model_indices)
                for (height, _), model_indices in model_groups.items()
            ]
            for model_groups in groups_by_position
        ]

    def scores(self, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (candidate index, scores) for a batch of rows."""
        leaf_sums = np.zeros((len(self._models), len(matrix)))
        columns = np.ascontiguousarray(matrix.T)
        for tree_no, model_groups in enumerate(self._sharing):
            for height, model_indices in model_groups:
                values = self._models[model_indices[0]].leaf_values(
                    tree_no, height, columns
                )
                for model_idx in model_indices:
                    leaf_sums[model_idx] += values
            for candidate_idx, model_idx in self._complete[tree_no + 1]:
                yield candidate_idx, self._models[model_idx].scores_from(
                    leaf_sums[model_idx], tree_no + 1
                )


def check_broadcast_size(num_nodes: int) -> None:
    if num_nodes > MAX_NODES:
        raise ValueError(
            f"Trees are broadcast, so those used together may have at most {MAX_NODES} nodes"
        )
