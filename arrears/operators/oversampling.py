"""SMOTE (Chawla et al., 2002): balance the classes by interpolating between minority-class neighbours."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.arrow import to_matrix, to_vectors
from arrears.functions.draws import choice, uniform
from arrears.functions.sql import array, literal_array, map_lookup, quoted
from arrears.operators.neighbors import EXACT, neighbor_lists
from arrears.operators.ordering import shuffled_positions
from arrears.operators.rows import with_vector
from arrears.session import get_shuffle_partitions
from arrears.sources.splits import get_train_rows
from arrears.sources.workspace import materialize

NEIGHBORS = 5
SEED = 42

_DRAWS_PER_TASK = 100_000
# For much wider vectors, Spark's codegen emits a method too large for the JVM to compile, so a NumPy UDF is cheaper.
_MOST_FEATURES_IN_SQL = 16


class ClassDeficit(NamedTuple):
    """A subset's minority label, its row count, and the number of rows needed to match the majority class."""

    label: int
    rows: int
    lacking: int


def compute_class_deficits(rows: DataFrame) -> dict[int, ClassDeficit]:
    """Return the class deficit of each subset listed in ``subsets``. On a tie, label 1 is the minority class."""
    exploded_df = rows.selectExpr("explode(subsets) AS set_no", "label")
    counts_df = exploded_df.groupBy("set_no").agg(
        F.expr("count_if(label = 0)"), F.expr("count_if(label = 1)")
    )
    return {
        set_no: ClassDeficit(
            int(positives <= negatives),
            min(negatives, positives),
            abs(negatives - positives),
        )
        for set_no, negatives, positives in counts_df.collect()
    }


def knn_self_join(
    rows: DataFrame, k: int = NEIGHBORS, reach: float = EXACT
) -> DataFrame:
    """Find each row's k nearest neighbours, excluding itself, in the ``neighbor_lists`` schema.

    Ids must be unique within a subset.
    """
    exclude_self_expr = f"slice(filter(found, one -> one.neighbor_id != id), 1, {k})"
    return neighbor_lists(rows, rows, k + 1, reach).withColumn(
        "found", F.expr(exclude_self_expr)
    )


def minority_neighbors(
    train: DataFrame, features: Sequence[str], k: int = NEIGHBORS
) -> DataFrame:
    """Return each minority row's k nearest same-class neighbours as (id, rank_no, neighbor_id, distance)."""
    sets = _as_single_set(train, features)
    neighbors_df = knn_self_join(
        _filter_minority_rows(sets, compute_class_deficits(sets)), k
    ).selectExpr("id", "posexplode(found)")
    return neighbors_df.selectExpr(
        "id", "pos + 1 AS rank_no", "col.neighbor_id", "col.distance"
    )


def synthetic_vectors(
    sets: DataFrame, dtypes: Sequence[str], reach: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Generate the synthetic rows that balance each ``set_no``, given rows of (subsets, id, label, vector).

    All subsets share the same Spark jobs, and a vector is shuffled once, however many subsets contain it.

    A synthetic row is base + gap * (neighbour - base) for a random minority row, one of its five nearest minority
    neighbours and a gap in [0, 1). All three are hashes of ``synthetic_no``, so the result is deterministic. Values
    are coerced back to the features' ``dtypes``: integers are truncated and booleans are true unless 0.
    """
    deficits = {
        set_no: deficit
        for set_no, deficit in compute_class_deficits(sets).items()
        if deficit.lacking
    }
    if any(deficit.rows <= NEIGHBORS for deficit in deficits.values()):
        raise ValueError(
            f"Oversampling needs at least {NEIGHBORS + 1} rows of the rarer label"
        )
    if not deficits:
        columns = [
            "0 AS set_no",
            "0L AS synthetic_no",
            "id AS base_id",
            "id AS neighbor_id",
            "0D AS gap",
        ]
        return sets.filter("false").selectExpr(*columns, "label", "vector")

    minority_df = materialize(_filter_minority_rows(sets, deficits))
    neighbors_df = knn_self_join(minority_df, NEIGHBORS, reach).selectExpr(
        "subset_no AS set_no",
        "id",
        "found.neighbor_id AS fellows",
        "size(found) - size(array_remove(found.distance, 0D)) AS copies",
    )
    bases_df = shuffled_positions(
        materialize(neighbors_df), ["set_no"], "id", seed
    ).drop("group_size")
    sampled_df = (
        _draw_parent_pairs(sets, deficits, seed)
        .join(bases_df, ["set_no", "position"])
        .filter("rank_no <= size(fellows)")
    )
    # Duplicate rows share the same few neighbours, which would be hot keys. Join on the row's own identical vector instead.
    parents_df = sampled_df.withColumn(
        "neighbor_id", F.expr("get(fellows, rank_no - 1)")
    ).selectExpr(
        "set_no",
        "synthetic_no",
        "id AS base_id",
        "neighbor_id",
        "IF(rank_no <= copies, id, neighbor_id) AS donor_id",
    )
    for join_key, vector_col in (("donor_id", "neighbor"), ("base_id", "vector")):
        vectors_df = minority_df.selectExpr(
            f"id AS {join_key}", "subsets", f"vector AS {vector_col}"
        )
        parents_df = (
            parents_df.join(vectors_df, join_key)
            .filter("array_contains(subsets, set_no)")
            .drop("subsets")
        )
    label_expr = map_lookup(
        "set_no", {set_no: deficit.label for set_no, deficit in deficits.items()}
    )
    with_gap_df = parents_df.selectExpr(
        "*", f"{uniform(seed, 'synthetic_no', '3')} AS gap", f"{label_expr} AS label"
    )
    lineage_cols = ["set_no", "synthetic_no", "base_id", "neighbor_id", "gap"]
    return with_gap_df.select(
        *lineage_cols, "label", _interpolate_vector(dtypes).alias("vector")
    )


def synthetic_rows(
    train: DataFrame, features: Sequence[str], reach: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Generate the rows that balance a training set, with their parent ids, gap and one column per feature."""
    dtypes = [dict(train.dtypes)[name] for name in features]
    synthetic = synthetic_vectors(_as_single_set(train, features), dtypes, reach, seed)
    feature_exprs = (
        f"CAST(get(vector, {i}) AS {dtypes[i]}) AS {quoted(name)}"
        for i, name in enumerate(features)
    )
    return synthetic.selectExpr(
        "synthetic_no", "base_id", "neighbor_id", "gap", "label", *feature_exprs
    )


def with_synthetic(splits: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Append the output of ``synthetic_rows`` to the train split.

    New numeric ids are lower than all existing ids; new string ids have the form 'synthetic-N'.
    """
    if dict(splits.dtypes)["id"] == "string":
        id_expr = "concat('synthetic-', synthetic_no)"
    else:
        id_expr = f"{min(splits.agg(F.min('id')).first()[0] or 0, 0)} - synthetic_no"
    new_rows_df = synthetic.selectExpr("*", f"{id_expr} AS id", "'train' AS split_name")
    return splits.unionByName(new_rows_df.select(*splits.columns))


def oversample(
    splits: DataFrame, features: Sequence[str], reach: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Balance the classes in the train split with SMOTE. Test rows are unchanged."""
    return with_synthetic(
        splits, synthetic_rows(get_train_rows(splits), features, reach, seed)
    )


def _as_single_set(train: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_vector(train, features, keep=["id", "label"]).withColumn(
        "subsets", F.array(F.lit(0))
    )


def _filter_minority_rows(
    sets: DataFrame, deficits: dict[int, ClassDeficit]
) -> DataFrame:
    """Keep rows that are in the minority class of any subset, and restrict ``subsets`` to those subsets."""
    subsets_by_label = [
        F.array(
            *(
                F.lit(set_no)
                for set_no, deficit in deficits.items()
                if deficit.label == label
            )
        )
        for label in (0, 1)
    ]
    minority_subsets = (
        F.when(F.col("label") == 0, subsets_by_label[0])
        .when(F.col("label") == 1, subsets_by_label[1])
        .cast("array<int>")
    )
    candidates_df = sets.filter(
        F.col("label").isin(sorted({deficit.label for deficit in deficits.values()}))
    )
    return candidates_df.select(
        F.array_intersect("subsets", minority_subsets).alias("subsets"), "id", "vector"
    ).filter("size(subsets) > 0")


def _draw_parent_pairs(
    sets: DataFrame, deficits: dict[int, ClassDeficit], seed: int
) -> DataFrame:
    """Sample the base row's ``position`` and the neighbour's ``rank_no`` for each synthetic row."""
    spark = sets.sparkSession
    max_deficit = max(deficit.lacking for deficit in deficits.values())
    range_df = spark.range(
        1,
        max_deficit + 1,
        numPartitions=min(
            1 + max_deficit // _DRAWS_PER_TASK, get_shuffle_partitions(spark)
        ),
    )
    minority_count_expr = map_lookup(
        "set_no", {set_no: deficit.rows for set_no, deficit in deficits.items()}
    )
    deficit_expr = map_lookup(
        "set_no", {set_no: deficit.lacking for set_no, deficit in deficits.items()}
    )
    return (
        range_df.selectExpr(
            "id AS synthetic_no", f"explode({literal_array(deficits)}) AS set_no"
        )
        .filter(f"synthetic_no <= {deficit_expr}")
        .selectExpr(
            "set_no",
            "synthetic_no",
            f"{choice(minority_count_expr, seed, 'synthetic_no', '1')} AS position",
            f"int({choice(str(NEIGHBORS), seed, 'synthetic_no', '2')}) + 1 AS rank_no",
        )
    )


def _interpolate_vector(dtypes: Sequence[str]) -> Column:
    """Interpolate linearly from ``vector`` to ``neighbor`` by ``gap``, coercing each value to its feature's type."""
    if len(dtypes) <= _MOST_FEATURES_IN_SQL:
        return F.expr(
            array(_interpolate_value_expr(i, dtype) for i, dtype in enumerate(dtypes))
        ).cast("array<double>")
    is_boolean = np.array(dtypes) == "boolean"
    is_integer = np.char.endswith(dtypes, "int")

    @F.arrow_udf("array<double>")
    def interpolate(bases: pa.Array, neighbors: pa.Array, gaps: pa.Array) -> pa.Array:
        base_matrix = to_matrix(bases)
        values = base_matrix + gaps.to_numpy()[:, None] * (
            to_matrix(neighbors) - base_matrix
        )
        return to_vectors(
            np.where(
                is_boolean, values != 0, np.where(is_integer, np.trunc(values), values)
            )
        )

    return interpolate("vector", "neighbor", "gap")


def _interpolate_value_expr(no: int, kind: str) -> str:
    value_expr = f"get(vector, {no}) + gap * (get(neighbor, {no}) - get(vector, {no}))"
    if kind == "boolean":
        return f"double({value_expr} != 0)"
    return f"double(bigint({value_expr}))" if kind.endswith("int") else value_expr
