"""Tests for profiling, distributions and metrics on cases small enough to verify by hand."""

import math

import numpy as np
import pytest
from pytest import approx

from arrears.functions.special import digamma
from arrears.jobs.evaluation import build_evaluation_tables
from arrears.operators import curves, distributions, metrics, moments, profiling
from arrears.plans import evaluation, evaluation_sql, exploration, preparation_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SCORED_SCHEMA = "score double, label int, prediction int"


def make_crosstab(spark, levels):
    rows = [("x", level, *counts) for level, counts in levels.items()]
    return spark.createDataFrame(
        rows, "feature string, level string, n_0 bigint, n_1 bigint"
    )


def counted(spark, values):
    df = spark.createDataFrame(
        [("x", float(value)) for value in values], "feature string, value double"
    )
    return distributions.count_values(df, ["feature"])


def test_rare_levels_are_merged_into_existing_others_level(spark):
    counts_df = make_crosstab(
        spark, {"a": (970, 0), "others": (11, 0), "b": (4, 6), "c": (9, 0)}
    )
    lumped_df = profiling.lump_rare_levels(counts_df).select("level", "n", "n_levels")
    assert collect_sorted_rows(lumped_df) == [
        ("a", 970, 1),
        ("b", 10, 1),
        ("others", 20, 2),
    ]


def test_chi_square_applies_continuity_correction_to_2x2_table(spark):
    result = profiling.chi_square_tests(
        make_crosstab(spark, {"a": (30, 10), "b": (20, 40)})
    ).first()
    assert (result.dof, result.chi2, result.min_expected, result.cramers_v) == approx(
        (1, 15.041667, 20, 0.387836)
    )
    assert result.p_value == approx(math.erfc(math.sqrt(result.chi2 / 2)), rel=1e-12)


@pytest.mark.parametrize("levels", [{"a": (3, 4)}, {"a": (3, 0), "b": (4, 0)}])
def test_chi_square_is_degenerate_with_single_level_or_label(spark, levels):
    result = profiling.chi_square_tests(make_crosstab(spark, levels)).first()
    assert (
        result.n,
        result.dof,
        result.chi2,
        result.p_value,
        result.min_expected,
        result.cramers_v,
    ) == (7, 0, 0, 1, 3, None)


def test_chi_square_does_not_overflow_bigint_on_large_counts(spark):
    result = profiling.chi_square_tests(
        make_crosstab(spark, {"a": (10**11, 0), "b": (0, 10**11), "c": (0, 0)})
    ).first()
    assert (result.p_value, result.cramers_v) == approx((0, 1))


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0, 2, 5, 10], [1, 1, 1, 0, 1]), ([3, 3], [0, 0, 2, 0, 0])],
)
def test_histogram_bins(spark, values, expected):
    counts_df = counted(spark, values)
    histogram_df = distributions.histogram(
        counts_df, distributions.value_axes(counts_df, ["feature"], "5")
    )
    assert [
        n for _, n in collect_sorted_rows(histogram_df.select("bin_no", "n"))
    ] == expected


def test_box_plot_whiskers_exclude_outliers(spark):
    stats_df = distributions.box_stats(
        counted(spark, [1, 2, 3, 4, 5, 100]), ["feature"]
    )
    assert collect_sorted_rows(stats_df) == [("x", 6, 1, 2.25, 3.5, 4.75, 5)]


def test_stddev_of_single_value_is_null(spark):
    assert collect_sorted_rows(
        distributions.describe(counted(spark, [4]), ["feature"])
    ) == [("x", 1, 4, None, 4, 4, 4, 4, 4)]


def test_approximate_quartiles_stay_within_rank_error(spark, medium_dir):
    cleaned = run_sql(preparation_sql.CLEAN_ACCOUNTS, medium_dir).to_pandas()
    estimates = exploration.approx_quartiles_by_label(spark, medium_dir).collect()
    assert len(estimates) == 28
    for row in estimates:
        values = np.sort(cleaned.loc[cleaned["label"] == row.label, row.feature])
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in distributions.QUARTILES.items():
            min_rank = math.floor((quantile - 0.001) * row.n)
            max_rank = math.ceil((quantile + 0.001) * row.n) + 1
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_correlation_handles_large_offsets_many_batches_and_constant_columns(spark):
    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "1e9 + sin(id) AS a", "sin(id) + id / 1e4 AS b", "0.1D AS c"
    )
    result = moments.correlate(df, ["a", "b", "c"])
    values = df.toArrow().to_pandas().to_numpy()
    np.testing.assert_allclose(
        result.matrix[:2, :2], np.corrcoef(values[:, :2].T), rtol=1e-5
    )
    assert (result.mean[2], result.deviation[2], result.matrix[2].tolist()) == (
        0.1,
        0,
        [0, 0, 0],
    )
    assert (
        moments.correlation_matrix(df, ["a", "c"]).where("correlation IS NULL").count()
        == 3
    )


def test_evaluation_tables_match_hand_computed_values(spark):
    pairs = [(0.8, 1), (0.5, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.2, 0), (0.1, 0)]
    scored_df = spark.createDataFrame(
        [(score, label, int(score > 0.5)) for score, label in pairs], SCORED_SCHEMA
    )
    tables = build_evaluation_tables(scored_df)
    expected = dict(
        n=7,
        tp=1,
        fp=0,
        fn=2,
        tn=4,
        accuracy=5 / 7,
        precision=1,
        recall=1 / 3,
        f1=0.5,
        roc_auc=17 / 24,
    )
    expected.update(actual_default_rate=3 / 7, predicted_default_rate=1 / 7)
    expected.update(average_precision=0.7, mean_precision=0.646939)
    assert tables["metrics"].first().asDict() == approx(expected)
    assert collect_sorted_rows(tables["roc_curve"].select("threshold")) == [
        (0.1,),
        (0.35,),
        (0.4,),
        (0.5,),
        (0.8,),
        (math.inf,),
    ]
    assert tables["precision_recall_curve"].count() == 7
    assert collect_sorted_rows(metrics.prediction_counts(scored_df)) == [
        ("Default", 1),
        ("No Default", 6),
    ]


def test_predictions_without_scores_have_metrics_but_no_curves(spark):
    tables = build_evaluation_tables(
        spark.createDataFrame([(None, 1, 1), (None, 0, 1)], SCORED_SCHEMA)
    )
    assert (tables["metrics"].first().accuracy, tables["metrics"].first().roc_auc) == (
        0.5,
        None,
    )
    assert tables["metrics"].first().average_precision is None
    assert tables["roc_curve"].count() == tables["precision_recall_curve"].count() == 0


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approximate_auc_stays_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        evaluation.approx_roc_auc(spark, data_dir),
        run_sql(evaluation_sql.ROC_AUC, data_dir),
        atol=0.002,
    )


def test_approximate_auc_stays_within_error_bound_with_compressed_sketches(spark):
    scored_df = spark.range(300_000).selectExpr(
        "int(id % 5 = 0) AS label", "1 - pow(rand(1) / (1 + label), 9) AS score"
    )
    exact_auc = curves.curve_areas(curves.threshold_counts(scored_df)).first().roc_auc
    assert curves.approx_roc_auc(scored_df).first().roc_auc == approx(
        exact_auc, abs=0.002
    )


def test_digamma_matches_harmonic_number_identity():
    harmonic = np.append(0, np.cumsum(1 / np.arange(1, 1000)))
    np.testing.assert_allclose(
        digamma(np.arange(1, 1001)), harmonic - np.euler_gamma, atol=1e-9
    )
