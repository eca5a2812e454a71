"""Tests for oversampling overlapping subsets that share a single copy of their rows."""

from arrears.operators.oversampling import synthetic_vectors
from tests.support import collect_sorted_rows


def test_oversampling_overlapping_subsets_matches_separate_runs(spark):
    # Label 1 is the minority class in subset 0, and label 0 in subset 1.
    subsets_expr = "IF(id % 4 = 0 OR id < 20, array(0, 1), array(0)) AS subsets"
    df = spark.range(200).selectExpr(
        subsets_expr,
        "id",
        "int(id % 4 = 0) AS label",
        "array(round(sin(id), 1)) AS vector",
    )
    subset_df = df.filter("array_contains(subsets, 1)").selectExpr(
        "array(1) AS subsets", "id", "label", "vector"
    )
    synthetic_rows = collect_sorted_rows(synthetic_vectors(df, ["double"]))
    assert [(row[0], row[5]) for row in synthetic_rows] == [(0, 1)] * 100 + [
        (1, 0)
    ] * 35
    assert synthetic_rows[100:] == collect_sorted_rows(
        synthetic_vectors(subset_df, ["double"])
    )
