"""Tests for PCA, mutual information estimators and feature selection against NumPy reference implementations."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from arrears.functions.draws import normal_noise
from arrears.functions.special import digamma
from arrears.operators import components, information, selection
from arrears.operators.neighbor_information import (
    neighbor_redundancy,
    neighbor_relevance,
)
from arrears.plans import features, preparation_sql
from arrears.schema import FEATURES
from tests.support import (
    to_sorted_pandas,
    matrix_of,
    reference_pca,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def loadings(awkward_dir):
    encoded = run_sql(preparation_sql.ENCODE_ACCOUNTS, awkward_dir).to_pandas()
    return reference_pca(matrix_of(encoded))[1][:, :5]


def rank_top_features(values, count):
    return [FEATURES[i] for i in np.argsort(-values.round(9), kind="stable")[:count]]


def test_pca_dataset_and_scree_table_match_svd(spark, awkward_dir, splits):
    rows = to_sorted_pandas(splits, "id")
    variance_ratios, _, project = reference_pca(
        matrix_of(rows[rows["split_name"] == "train"])
    )
    expected = project(matrix_of(rows))
    actual = to_sorted_pandas(
        features.build_pca_dataset(spark, awkward_dir), "id", "component"
    )
    np.testing.assert_allclose(actual["component_value"], expected.ravel(), atol=1e-9)
    scree = to_sorted_pandas(features.pca_variance(spark, awkward_dir), "component")
    np.testing.assert_allclose(scree["variance_share"], variance_ratios, atol=1e-12)
    assert (scree["kept"].sum(), scree["cumulative_share"].iloc[-1]) == (
        expected.shape[1],
        approx(1),
    )
    assert scree["variance_share"].iloc[-5:].tolist() == [0] * 5


def test_pca_loadings_match_reference(spark, awkward_dir, loadings):
    report = features.pca_loadings_report(spark, awkward_dir).toPandas()
    actual = report.pivot(index="feature", columns="component", values="loading").loc[
        list(FEATURES)
    ]
    np.testing.assert_allclose(actual, loadings, atol=1e-9)


def test_pca_loading_rankings_match_reference(spark, awkward_dir, loadings):
    top = to_sorted_pandas(
        features.pca_top_loadings(spark, awkward_dir), "component", "rank_no"
    )
    assert top["feature"].tolist() == [
        name for column in loadings.T for name in rank_top_features(abs(column), 20)
    ]
    signed = to_sorted_pandas(
        features.pca_signed_contributors(spark, awkward_dir),
        "component",
        "side",
        "rank_no",
    )
    expected = [
        name
        for column in loadings.T
        for sign in (1, -1)
        for name in rank_top_features(sign * column, 5)
    ]
    assert signed["feature"].tolist() == expected
    overall = to_sorted_pandas(
        features.pca_feature_ranking(spark, awkward_dir), "rank_no"
    )
    assert overall["feature"].tolist() == rank_top_features(
        abs(loadings).sum(axis=1), 10
    )


def test_pca_loading_stats_by_feature_group(spark, awkward_dir, loadings):
    stats_df = features.pca_group_stats(spark, awkward_dir)
    delay_loadings = loadings[[name.endswith("_delay") for name in FEATURES], 1]
    expected = np.round(
        [
            abs(delay_loadings).mean(),
            abs(delay_loadings).max(),
            abs(delay_loadings).sum(),
            delay_loadings.mean(),
        ],
        3,
    )
    assert stats_df.count() == 50
    assert stats_df.where("component = 2 AND feature_group = 'Payment_Delays'").first()[
        2:
    ] == (6, *expected)


def test_feature_report_joins_loadings_and_selection(spark, awkward_dir, loadings):
    report = (
        features.feature_report(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    np.testing.assert_allclose(
        report["loading_weight"], abs(loadings).sum(axis=1), atol=1e-8
    )
    assert sorted(report["selection_rank"].dropna()) == list(range(1, 21))


def test_collinear_columns_yield_one_component_at_any_scale(spark):
    pca = components.fit_components(
        spark.range(9).selectExpr("id * 1e-9 AS a", "-1e9 * id AS b"), ["a", "b"]
    )
    assert (pca.shares.tolist(), pca.count_for()) == (approx([1, 0]), 1)
    assert pca.projection().weights.ravel() == approx([0.5**0.5, -(0.5**0.5)])


def test_binned_mutual_info_of_label_copy_constant_and_unique_key(spark):
    df = spark.range(100).selectExpr(
        "int(id % 2) AS label", "id % 2 = 0 AS copy", "1D AS constant", "id AS key"
    )
    actual = collect_sorted_rows(
        information.label_mutual_info(df, ["constant", "copy", "key"])
    )
    assert actual == [
        ("constant", 0, 3),
        ("copy", approx(math.log(2)), 1),
        ("key", approx(math.log(2)), 2),
    ]


@pytest.mark.parametrize("k", [3, 10])
def test_neighbor_relevance_matches_brute_force(spark, k):
    rng = np.random.default_rng(k)
    label = (rng.random(1500) < 0.2).astype(np.int32)
    columns = {
        "shifted": rng.normal(label),
        "noise": rng.lognormal(size=1500),
        "apart": rng.random(1500) + label,
    }
    columns["strays"] = rng.random(1500) + 5 * label * (np.arange(1500) > 12)

    def estimate_mutual_info(x):
        distances = abs(x[:, None] - x)
        radius = np.sort(np.where(label[:, None] == label, distances, np.inf))[:, [k]]
        digamma_terms = digamma(np.bincount(label)[label]) + digamma(
            (distances < radius).sum(axis=1)
        )
        return max(digamma(1500) + digamma(k) - digamma_terms.mean(), 0)

    df = spark.createDataFrame(
        pa.table({"id": np.arange(1500), "label": label, **columns})
    )
    actual = [
        value
        for _, value in collect_sorted_rows(
            neighbor_relevance(df, list(columns), k, range_rows=40)
        )
    ]
    assert actual == approx(
        [estimate_mutual_info(x) for x in columns.values()], abs=1e-9
    )


def test_neighbor_relevance_approximates_binned_mutual_info_on_tied_values(
    spark, medium_dir
):
    knn_estimates = dict(features.mutual_info_neighbors(spark, medium_dir).collect())
    binned_estimates = dict(
        features.mutual_info_binned(spark, medium_dir).drop("rank_no").collect()
    )
    assert knn_estimates == approx(binned_estimates, abs=0.03)


def test_neighbor_relevance_requires_more_than_k_rows_per_label(spark):
    df = spark.range(20).selectExpr("id", "int(id < 3) AS label", "double(id) AS x")
    assert collect_sorted_rows(neighbor_relevance(df, ["x"])) == [(0, None)]


def test_neighbor_redundancy_recovers_known_mutual_info(spark):
    x, noise, independent = np.random.default_rng(0).normal(size=(3, 6000))
    columns = {
        "x": x,
        "related": 1000 * (0.8 * x + 0.6 * noise),
        "other": independent,
        "sign": x > 0,
        "same": x <= 0,
    }
    df = spark.createDataFrame(pa.table({"id": np.arange(6000), **columns}))
    actual = information.to_symmetric_matrix(
        neighbor_redundancy(df, list(columns), k=10), 5
    )
    assert [
        actual[0, 1],
        actual[0, 2],
        actual[0, 3],
        actual[2, 3],
        actual[3, 4],
    ] == approx([-math.log(0.6), 0, math.log(2), 0, math.log(2)], abs=0.03)


@pytest.mark.parametrize(("rows", "range_rows"), [(5_000, 10**6), (1_500, 60)])
def test_neighbor_redundancy_matches_brute_force(spark, rows, range_rows):
    rng, k = np.random.default_rng(1), 10
    bill = np.round(rng.lognormal(3, 1.5, rows)) * (rng.random(rows) < 0.7)
    paid = np.round(bill * rng.choice([0, 0.1, 1], rows)) + (
        rng.random(rows) < 0.3
    ) * rng.integers(0, 50, rows)
    late = np.append(np.minimum(paid[:-4] // 10, 3), [7, 8, 8, 8]).astype(np.int32)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(rows), "late": late, "bill": bill, "paid": paid})
    )
    keys = (
        to_sorted_pandas(df.selectExpr("id", "xxhash64(12345L, id) AS key"), "id")[
            "key"
        ]
        .to_numpy()
        .view(np.uint64)
    )
    scales = [
        np.ldexp(np.rint(m * 2**20), e - 20)
        for m, e in (np.frexp(1 / values.std()) for values in (bill, paid))
    ]
    x, y = np.array([bill * scales[0], paid * scales[1]]) + 1j * normal_noise(keys, 2)

    def compute_mutual_info_terms(row):
        marginal_distances = [
            np.maximum(values - values[row], values[row] - values) for values in (x, y)
        ]
        joint_radius = np.partition(np.maximum(*marginal_distances), k)[k]
        class_indices = np.flatnonzero(late == late[row])
        class_k = min(k, len(class_indices) - 1)
        neighbor_counts = [
            (distances < np.partition(distances[class_indices], class_k)[class_k]).sum()
            for distances in marginal_distances
        ]
        mixed_terms = [
            class_k
            and digamma([rows, class_k, len(class_indices), count]) @ [1, 1, -1, -1]
            for count in neighbor_counts
        ]
        return *mixed_terms, digamma(
            [
                rows,
                k,
                *((distances < joint_radius).sum() for distances in marginal_distances),
            ]
        ) @ [1, 1, -1, -1]

    actual = collect_sorted_rows(
        neighbor_redundancy(df, ["late", "bill", "paid"], k, range_rows=range_rows)
    )
    assert [value for *_, value in actual] == approx(
        np.mean(list(map(compute_mutual_info_terms, range(rows))), axis=0), abs=1e-9
    )


def test_neighbor_relevance_is_robust_to_single_outlier(spark):
    df = spark.range(6_000).selectExpr(
        "id", "int(id % 4 = 0) AS label", "sin(id * id) + int(id % 4 = 0) AS x"
    )
    df = df.selectExpr("*", "IF(id = 7, 1e15, x) AS spoiled")
    [(_, baseline), (_, with_outlier)] = collect_sorted_rows(
        neighbor_relevance(df, ["x", "spoiled"])
    )
    assert baseline > 0.2 and with_outlier == approx(baseline, abs=0.002)


def test_mrmr_neighbor_ranking_starts_with_delay_feature_and_skips_constants(
    spark, medium_dir
):
    ranking = to_sorted_pandas(
        features.mrmr_neighbor_ranking(spark, medium_dir), "step"
    )
    assert ranking["feature"].nunique() == 20 and "education_others" not in set(
        ranking["feature"]
    )
    assert (
        ranking["feature"][0].endswith("_delay")
        and ranking["redundancy"].isna().tolist() == [True] + [False] * 19
    )


def make_feature_stats(**relevance):
    """Build mutual information statistics in which only the first two features are redundant with each other."""
    redundancy = np.full((len(relevance), len(relevance)), 0.1)
    redundancy[0, 1] = redundancy[1, 0] = 5
    return selection.MutualInformation(relevance, redundancy)


@pytest.mark.parametrize(
    ("relevance", "chosen"),
    [
        (dict(a=0.9, twin=0.8, b=0.2, c=0.2, avg_bill=0.0), ["a", "b", "avg_bill"]),
        (dict(a=0.9, twin=0.8, b=0.2, avg_bill=0.3), ["a", "avg_bill", "twin"]),
        (dict(a=0.9, twin=0.8, b=0.2, c=0.3), ["a", "c", "b"]),
        (dict(a=0.9, avg_bill=0.8), ["a", "avg_bill"]),
    ],
)
def test_select_features_reserves_slot_for_avg_bill(relevance, chosen):
    assert selection.select_features(make_feature_stats(**relevance), count=3) == chosen


def test_top_features_puts_avg_bill_last_if_not_constant():
    assert selection.top_features(dict(a=0.1, avg_bill=0.9, b=0.2), count=2) == [
        "b",
        "avg_bill",
    ]
    assert selection.top_features(dict(a=0.1, b=0.2, c=0.1 + 1e-14), count=2) == [
        "b",
        "a",
    ]
