"""Tests for reports on tables small enough to verify by hand. All rows are synthetic test data."""

import math
import random

from pytest import approx

from arrears.jobs import evaluation as evaluation_jobs
from arrears.jobs import exploration
from arrears.operators import uploads
from arrears.operators.scaling import standardize
from arrears.plans import evaluation
from arrears.schema import NUMERIC_COLUMNS
from arrears.sources.tables import MODEL_SCORES_SCHEMA, create_small_df
from tests.awkward_tables import make_raw_account
from tests.support import collect_sorted_rows


def upload_lines(spark, files):
    rows = [
        (upload_id, line_no, file[0], line)
        for upload_id, file in enumerate(files)
        for line_no, line in enumerate(file[1:], start=2)
    ]
    return create_small_df(
        spark,
        rows + rows[:1],
        "upload_id bigint, line_no bigint, header_line string, line_text string",
    )


def make_score_log(spark, events):
    rows = [
        (score_id, run_id, account_id, None, *outcome)
        for score_id, (run_id, account_id, *outcome) in enumerate(events)
    ]
    return create_small_df(spark, rows + rows[:1], MODEL_SCORES_SCHEMA)


def two_point_kde_height(span, bins):
    """Return the KDE height at either of two values ``span`` apart, with bandwidth span / sqrt(2) * 2^-0.2."""
    bandwidth = span * 2**-0.7
    return (
        span
        / bins
        * (1 + math.exp(-((span / bandwidth) ** 2) / 2))
        / (bandwidth * math.sqrt(2 * math.pi))
    )


def test_headers_are_validated_against_detected_layout(spark):
    lines_df = upload_lines(
        spark, [["ID,Limit Bal", "1,2", "3,4"], ["PAY_1_delay", "0"]]
    )
    raw, encoded = sorted(uploads.check_headers(lines_df).collect())
    assert (raw.layout, raw.n_columns, raw.n_lines, raw.accepted) == (
        "raw",
        2,
        2,
        False,
    )
    assert (
        raw.missing_columns.startswith("age,bill_amt1,")
        and raw.missing_columns.count(",") == 21
    )
    assert (encoded.layout, encoded.accepted, encoded.missing_columns.count(",")) == (
        "encoded",
        True,
        40,
    )


def test_type_inference_picks_first_type_matching_all_values(spark):
    lines_df = upload_lines(
        spark, [["a,b,c,d,e", 'n/a,TRUE,+1,1,"1,5"', ",false, 02 ,1e3,2", "too,short"]]
    )
    expected = [
        ("a", 0, "empty"),
        ("b", 2, "boolean"),
        ("c", 2, "integer"),
        ("d", 2, "double"),
        ("e", 2, "string"),
    ]
    assert (
        collect_sorted_rows(
            uploads.infer_column_types(lines_df).drop("upload_id", "column_no")
        )
        == expected
    )


def test_standardize_fits_on_train_rows_only(spark):
    rows = [("train", 1.0, 5), ("train", 5.0, 5), ("test", 9.0, 7)]
    scaled_df = standardize(
        create_small_df(spark, rows, "split_name string, x double, constant int"),
        ["x", "constant"],
    )
    assert collect_sorted_rows(scaled_df) == [
        ("test", 3, 2),
        ("train", -1, 0),
        ("train", 1, 0),
    ]


def test_runs_are_ranked_within_model_kind(spark):
    events = [
        (1, 7, 1, 1, 0.6),
        (1, 8, 0, 1, 0.6),
        (1, 9, 0, 0, 0.1),
        (2, 7, 1, 1, 0.9),
        (2, 8, 0, 0, 0.2),
    ]
    runs_df = create_small_df(
        spark,
        [(1, "tree"), (2, "tree"), (3, "tree")],
        "run_id bigint, model_kind string",
    )
    expected = [
        (1, "tree", 3, 0.75, 2),
        (2, "tree", 2, 1, 1),
        (3, "tree", 0, None, None),
    ]
    assert (
        collect_sorted_rows(
            evaluation_jobs.compare_variants(make_score_log(spark, events), runs_df)
        )
        == expected
    )


def test_density_requires_two_distinct_values_per_label(spark):
    values = [(0, 1_000.0), (0, 3_000.0), (1, 2_000.0), (1, 2_000.0)]
    columns = (f"x AS {name}" for name in NUMERIC_COLUMNS)
    accounts_df = create_small_df(spark, values, "label int, x double").selectExpr(
        "label", *columns
    )
    last_point_df = exploration.compute_densities(
        exploration.count_numeric_values(accounts_df)
    ).filter("point_no = 200 AND feature = 'bill_amt1'")
    assert collect_sorted_rows(last_point_df.select("label", "x", "height")) == [
        (0, 3_000, approx(two_point_kde_height(2_000, bins=30)))
    ]


def test_segment_metrics_and_score_density_on_small_log(spark, tmp_path):
    accounts = [
        {**make_raw_account(random.Random(0), i), "id": i, "sex": sex}
        for i, sex in enumerate([1, 2, 9])
    ]
    spark.createDataFrame(accounts).write.parquet(f"{tmp_path}/card_accounts.parquet")
    events = [
        (1, 0, 1, 1, 0.75),
        (1, 0, 0, 1, None),
        (1, 1, 1, 0, 0.25),
        (1, 2, 1, 1, math.nan),
        (1, 1, None, 1, None),
    ]
    make_score_log(spark, events).write.parquet(f"{tmp_path}/model_scores.parquet")
    by_sex_df = (
        evaluation.metrics_by_segment(spark, str(tmp_path))
        .filter("feature = 'sex'")
        .drop("run_id", "feature")
    )
    assert collect_sorted_rows(by_sex_df) == [
        ("female", 1, 1, 0, 0, 0),
        ("male", 2, 0.5, 1, 0.5, 1),
    ]
    first_point_df = evaluation.score_density(spark, str(tmp_path)).filter(
        "point_no = 1"
    )
    assert collect_sorted_rows(first_point_df.select("x", "height")) == [
        (0.25, approx(two_point_kde_height(0.5, bins=20)))
    ]
