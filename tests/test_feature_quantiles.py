"""Tests for computing exact bin edges without shuffling every distinct value."""

import numpy as np

from arrears.functions.arrow import to_matrix
from arrears.models import tuning


def test_quantiles_are_exact_without_full_sort(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "array(tan(id), IF(id % 3 = 0, 0D, sin(id)), double(id = 7), 5D) AS vector"
    )
    sorted_row_counts = []
    original_values_at = tuning.values_at

    def spy_values_at(counts_df, *args):
        sorted_row_counts.append(counts_df.count())
        return original_values_at(counts_df, *args)

    monkeypatch.setattr(tuning, "values_at", spy_values_at)
    expected = np.sort(to_matrix(df.toArrow()["vector"]).T)[
        :, np.arange(65) * 59_999 // 64
    ]
    np.testing.assert_array_equal(tuning.feature_quantiles(df), expected)
    assert sorted_row_counts[0] < 20_000
