"""Connected components of a graph with 64-bit node ids, by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the minimum hash among itself and its neighbors, which merges a constant
fraction of the nodes regardless of graph topology. Spark's hash of a single bigint is a bijection, so only
connected nodes can share a label. The minimum is aggregated before the shuffle and every join is salted, which
prevents skew from high-degree nodes and large components. Every iteration ends with a reliable
checkpoint.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrears.llm.groups import salted_left_join, with_salt
from arrears.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return each ``node`` that has a neighbor, with its ``component`` id."""
    label_history = []
    edges, num_edges = _materialize_edges(input_edges)
    while num_edges:
        labels, contracted_edges = _contract_edges(edges)
        label_history.append(labels)
        edges, num_edges = _materialize_edges(contracted_edges)

    components = input_edges.selectExpr("a AS node", "a AS component").limit(0)
    final_label_expr = "name"
    for labels in reversed(label_history):
        label_components = components.withColumnRenamed("node", "name")
        component_expr = f"coalesce(component, {final_label_expr}) AS component"
        components = salted_left_join(
            labels, label_components, ["name"], spread_by="node"
        ).selectExpr("node", component_expr)
        # Rehash fully contracted components once per later iteration so their ids cannot collide with other labels.
        final_label_expr = f"xxhash64({final_label_expr})"
    return components


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run a task-local union-find: add the edges to ``roots`` and return the smallest index connected to each node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the new label (``name``) of each ``node`` and the relabeled edges."""
    edges = with_salt(edges, "a, b")
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        "least(xxhash64(a), xxhash64(b)) AS name",
        "salt",
    )
    labels = materialize(
        endpoints.groupBy("node").agg(
            F.min("name").alias("name"), F.collect_set("salt").alias("salts")
        )
    )
    for endpoint in ("a", "b"):
        salted_labels = labels.selectExpr(
            f"node AS {endpoint}", "name", "explode(salts) AS salt"
        )
        edges = (
            edges.join(salted_labels, [endpoint, "salt"])
            .drop(endpoint)
            .withColumnRenamed("name", endpoint)
        )
    return labels.drop("salts"), edges.drop("salt")


def _materialize_edges(input_edges: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    edges = (
        input_edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized = materialize(edges.observe(observation, F.count("*").alias("rows")))
    return materialized, observation.get.get("rows", 0)
