"""Tests for batch job outputs, reruns and recovery after an interruption."""

import json
from pathlib import Path

import pytest
from pytest import approx

from arrears.jobs import datasets, evaluation, exploration, exports, scoring, training
from arrears.models.scorer import Scorer
from arrears.operators.cleaning import clean
from arrears.operators.components import Projection
from arrears.operators.encoding import encode, restore_types
from arrears.operators.exports import parse_export_lines
from arrears.operators.sampling import holdout_quotas
from arrears.plans import evaluation_sql, exploration_sql, preparation_sql, uploads_sql
from arrears.sources.csv_files import read_csv
from arrears.sources.splits import SPLIT_KEYS, get_test_rows, read_splits
from arrears.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

SMALL_GRIDS = {
    "knn": {"k": [4, 30]},
    "tree": {"max_depth": [3, 4], "min_leaf": [10]},
    "forest": {"impurity": ["entropy"], "trees": [5, 10]},
    "boosting": {"max_depth": [2], "trees": [3, 6], "learning_rate": [0.5]},
}
EVALUATION_TABLES = {
    "metrics",
    "confusion_matrix",
    "classification_report",
    "roc_curve",
    "precision_recall_curve",
}


class SimulatedInterruption(Exception):
    pass


def stop(*args):
    raise SimulatedInterruption


def list_file_names(directory):
    return {path.name for path in Path(directory).iterdir()}


def list_part_files(directory):
    return {path for path in Path(directory).rglob("part-*")}


def test_cleaning_rerun_overwrites_output_and_row_count(accounts, output):
    datasets.clean_accounts(accounts, output)
    stored_df = datasets.clean_accounts(accounts.where("id < 500"), output)
    assert_same_rows(stored_df, clean(accounts.where("id < 500")), atol=0)
    assert json.loads(Path(output, "cleaned.json").read_text()) == {
        "rows_kept": stored_df.count()
    }
    assert all(
        path.read_text().startswith("id,limit_bal,sex,")
        for path in list_part_files(output)
    )
    assert datasets.clean_accounts(accounts.where("false"), output).count() == 0


def test_cleaning_raises_on_missing_required_columns(accounts, output):
    with pytest.raises(ValueError, match="sex, label"):
        datasets.clean_accounts(
            accounts.drop("sex", "default_payment_next_month"), output
        )


def test_every_export_line_is_skipped_quarantined_or_valid(spark, awkward_dir, output):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    valid_df = exports.clean_export_files(lines_df, output)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    skipped_df = parse_export_lines(lines_df).where("status = 'skipped'")
    line_keys = [
        collect_sorted_rows(df.select("file_name", "line_no"))
        for df in (valid_df, quarantine_df, skipped_df)
    ]
    assert sorted(sum(line_keys, [])) == collect_sorted_rows(
        lines_df.select("file_name", "line_no")
    )
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("incomplete",),
        ("malformed",),
    ]
    assert_same_rows(
        read_csv(spark, f"{output}/cleaned", valid_df.schema), valid_df, atol=0
    )


def test_export_merge_is_order_independent_resumable_and_idempotent(
    spark, awkward_dir, output, monkeypatch
):
    lines_df = read_table(spark, awkward_dir, "export_lines")
    exports.merge_export_files(
        lines_df.where("file_name IN ('new.csv', 'b.csv')"), output, batches=1
    )
    original_apply = exports.BatchTable.apply

    def fail_on_applied_files_write(table, *args):
        return (
            stop()
            if table.path.endswith("applied_files")
            else original_apply(table, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(exports.BatchTable, "apply", fail_on_applied_files_write)
        exports.merge_export_files(lines_df, output)
    expected = run_sql(preparation_sql.MERGE_EXPORT_FILES, awkward_dir)
    assert_same_rows(exports.merge_export_files(lines_df, output), expected)
    files_before_rerun = list_part_files(output)
    assert_same_rows(exports.merge_export_files(lines_df, output), expected)
    assert list_part_files(output) == files_before_rerun


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stored_split_contains_each_encoded_account_once(
    spark, accounts, output, file_format
):
    split_df = datasets.build_training_split(accounts, output, file_format=file_format)
    encoded_df = encode(clean(accounts))
    assert_same_rows(split_df.drop("split_name"), encoded_df, atol=0)
    quotas = holdout_quotas(dict(encoded_df.groupBy("label").count().collect()))
    assert (
        dict(
            get_test_rows(spark.read.parquet(f"{output}/class_balance"))
            .select("label", "n")
            .collect()
        )
        == quotas
    )
    reloaded_df = restore_types(read_splits(spark, output, file_format))
    assert_same_rows(
        reloaded_df.selectExpr("string(id) AS id", *split_df.columns[1:]),
        split_df,
        atol=0,
    )


def test_feature_constant_in_train_is_dropped_from_both_splits(spark, splits, output):
    assert splits.where("education_others").count() > 0
    datasets.drop_constant_features(splits, output)
    reduced_df = read_splits(spark, output)
    assert set(splits.columns) - set(reduced_df.columns) == {"education_others"}
    assert_same_rows(reduced_df, splits.select(*reduced_df.columns), atol=0)


def test_resumed_dataset_build_matches_uninterrupted_run(
    spark, accounts, tmp_path, monkeypatch
):
    baseline_dir = str(tmp_path / "whole")
    resumed_dir = str(tmp_path / "resumed")
    sizes_df = datasets.build_all_datasets(accounts, baseline_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(datasets, "select_features", stop)
        datasets.build_all_datasets(accounts, resumed_dir)
    files_before_resume = list_part_files(resumed_dir)
    assert_same_rows(datasets.build_all_datasets(accounts, resumed_dir), sizes_df)
    assert files_before_resume < list_part_files(resumed_dir)

    original_df = read_splits(spark, f"{baseline_dir}/original")
    for name in datasets.DATASETS:
        stored_df = read_splits(spark, f"{resumed_dir}/{name}")
        assert_same_rows(stored_df, read_splits(spark, f"{baseline_dir}/{name}"))
        assert_same_rows(stored_df.select(*SPLIT_KEYS), original_df.select(*SPLIT_KEYS))
    projection = Projection.from_table(
        read_table(spark, f"{baseline_dir}/pca", "saved_projection")
    )
    projected_df = projection.transform(original_df, SPLIT_KEYS)
    assert_same_rows(
        read_splits(spark, f"{baseline_dir}/pca").select(*projected_df.columns),
        projected_df,
    )
    selection = json.loads(Path(baseline_dir, "mrmr/selection.json").read_text())
    assert spark.read.parquet(f"{baseline_dir}/mrmr/train").columns == [
        "id",
        *selection["chosen"],
        "label",
    ]
    assert selection["constant"] == ["education_others"]
    feature_counts = dict(sizes_df.select("dataset", "n_features").collect())
    assert feature_counts == {
        "original": 42,
        "pca": len(projection.components),
        "mrmr": 15,
    }


def test_exploration_tables_match_reference_sql(spark, accounts, awkward_dir, output):
    exploration.write_exploration_report(accounts, output)
    assert len(list_file_names(output)) == 12
    for name in list_file_names(output) - {"summary"}:
        expected = run_sql(getattr(exploration_sql, name.upper()), awkward_dir)
        assert_same_rows(spark.read.parquet(f"{output}/{name}"), expected)


def test_loadings_report_has_one_column_per_component(spark, accounts, output):
    exploration.write_loadings_report(accounts, output)
    loadings_df = read_csv(spark, f"{output}/loadings")
    assert (loadings_df.columns, loadings_df.count()) == (
        ["feature", "pc1", "pc2", "pc3", "pc4", "pc5"],
        42,
    )


def test_evaluation_tables_match_reference_sql_for_listed_runs(
    spark, awkward_dir, output
):
    evaluation.evaluate_runs(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("model_scores", "model_runs")
        ),
        output,
    )
    assert list_file_names(output) == EVALUATION_TABLES
    for name in EVALUATION_TABLES - {"metrics"}:
        expected_sql = f"SELECT * FROM ({getattr(evaluation_sql, name.upper())}) SEMI JOIN model_runs USING (run_id)"
        assert_same_rows(
            spark.read.parquet(f"{output}/{name}"), run_sql(expected_sql, awkward_dir)
        )


def test_rejected_uploads_are_reported(spark, awkward_dir, output):
    lines_df = read_table(spark, awkward_dir, "upload_lines")
    scoring.score_uploads(lines_df, Scorer.load(spark, awkward_dir, "tree"), output)
    rejected_sql = f"SELECT upload_id, missing_columns FROM ({uploads_sql.CHECK_UPLOAD_HEADERS}) WHERE NOT accepted"
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected_uploads"),
        run_sql(rejected_sql, awkward_dir),
    )


def test_sample_scoring_scores_only_complete_accounts(
    spark, accounts, awkward_dir, output
):
    forest = Scorer.load(spark, awkward_dir, "forest")
    sample_df = scoring.score_account_sample(accounts, forest, output)
    all_scores_df = forest.score(encode(clean(accounts))).selectExpr(
        "bigint(id) AS id", "label", "score", "prediction"
    )
    assert_same_rows(
        sample_df.drop("draw_no"),
        sample_df.select("id").distinct().join(all_scores_df, "id", "left"),
    )
    scored_pdf = to_sorted_pandas(sample_df, "draw_no").dropna()
    assert len(
        scored_pdf
    ) < sample_df.count() == 200 and EVALUATION_TABLES < list_file_names(output)
    auc = pairwise_auc(scored_pdf["label"], scored_pdf["score"])
    assert spark.read.parquet(f"{output}/metrics").first().roc_auc == approx(auc)


@pytest.mark.parametrize(
    ("kind", "dataset", "extra_tables"),
    [
        ("bayes", "pca", set()),
        ("knn", "pca", {"candidates", "validation_curve"}),
        (
            "tree",
            "mrmr",
            {
                "candidates",
                "winner",
                "fold_scores",
                "validation_curve",
                "feature_importance",
                "rules",
            },
        ),
        (
            "forest",
            "mrmr",
            {"candidates", "winner", "validation_curve", "feature_importance"},
        ),
        (
            "boosting",
            "pca",
            {"candidates", "winner", "validation_curve", "feature_importance"},
        ),
    ],
)
def test_training_writes_model_and_reports_and_meets_min_auc(
    spark, medium_dir, output, kind, dataset, extra_tables
):
    splits_df = read_table(spark, medium_dir, "feature_splits")
    scored_pdf = training.train_model(
        splits_df, output, kind, dataset, smote=True, grid=SMALL_GRIDS.get(kind)
    ).toPandas()
    assert list_file_names(output) >= {
        "model",
        "predictions",
        *EVALUATION_TABLES,
        *extra_tables,
    }
    auc = pairwise_auc(scored_pdf["label"], scored_pdf["score"])
    assert len(scored_pdf) == 600 and auc > 0.6
    assert spark.read.parquet(f"{output}/metrics").first().roc_auc == approx(auc)


def test_test_rows_do_not_leak_into_training(spark, splits, tmp_path):
    subset_df = splits.where("split_name = 'train' OR id % 2 = 0").repartition(2)
    full_scores_df = training.train_model(
        splits, str(tmp_path / "all"), "bayes", "pca", smote=True
    )
    subset_scores_df = training.train_model(
        subset_df, str(tmp_path / "fewer"), "bayes", "pca", smote=True
    )
    assert_same_rows(subset_scores_df, full_scores_df.where("id % 2 = 0"), atol=1.1e-9)
