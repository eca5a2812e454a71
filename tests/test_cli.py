"""End-to-end CLI tests, from CSV input to scores. The accounts are synthetic."""

import random

import pytest

from arrears.cli import main
from arrears.schema import RAW_COLUMNS
from tests.awkward_tables import csv_line, encode_raw_account, make_raw_account
from tests.support import assert_same_rows, collect_sorted_rows


def write_csv_rows(path, rows):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(map(csv_line, rows)))


def test_pipeline_from_spreadsheet_exports_to_scored_uploads(spark, tmp_path, capsys):
    def run_job(job, source, target, *options):
        main(
            [
                job,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{target}",
                *options,
            ]
        )

    rng = random.Random(3)
    csv_option = "--input-format=csv"
    accounts = [make_raw_account(rng, account_id) for account_id in range(120)]
    header = [name.upper() for name in RAW_COLUMNS]
    write_csv_rows(
        tmp_path / "exports/march.csv",
        [["Portfolio"], header, *(account.values() for account in accounts)],
    )
    encoded = encode_raw_account(accounts[0])
    write_csv_rows(tmp_path / "uploads/raw.csv", [header, accounts[0].values()])
    write_csv_rows(tmp_path / "uploads/encoded.csv", [encoded.keys(), encoded.values()])
    write_csv_rows(tmp_path / "uploads/wrong.csv", [["ID", "AGE"], [1, 30]])

    run_job("clean-exports", "exports", "sheet", csv_option, "--show=1")
    assert "march.csv" in capsys.readouterr().out
    run_job(
        "split",
        "sheet/cleaned",
        "split",
        csv_option,
        "--cleaned",
        "--output-format=csv",
    )
    run_job(
        "train",
        "split",
        "trained",
        csv_option,
        "--kind=tree",
        "--dataset=pca",
        '--grids={"tree": {"min_leaf": [5]}}',
    )
    model_option = f"--model={tmp_path}/trained/model"
    run_job("score-uploads", "uploads", "scored", csv_option, model_option)
    run_job("score", "uploads/raw.csv", "table", csv_option, model_option)

    def read_output(name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{name}").select(*columns)
        )

    assert read_output("trained/metrics", "n") == [(24,)]
    assert (
        read_output("scored/predictions", "score")
        == read_output("table/predictions", "score") * 2
    )
    assert read_output("table/feature_importance", "*") == read_output(
        "trained/feature_importance", "*"
    )
    assert read_output("table/score_histogram", "n") == [(0,)] * 19 + [(1,)]
    assert (
        len(read_output("scored/uploads", "file_name")),
        len(read_output("scored/rejected_uploads", "upload_id")),
    ) == (3, 1)


@pytest.mark.parametrize(
    ("job", "dataset"),
    [(["pca", "--components=4"], "pca"), (["standardize"], "standardized")],
)
def test_model_trained_on_saved_dataset_scores_raw_uploads(
    spark, small_dir, tmp_path, job, dataset
):
    def train_and_score(name, source, *options):
        main(
            [
                "train",
                f"--input={source}",
                f"--output={tmp_path}/{name}",
                "--kind=bayes",
                *options,
            ]
        )
        model_option = f"--model={tmp_path}/{name}/model"
        input_option = f"--input={small_dir}/upload_lines.parquet"
        main(
            [
                "score-uploads",
                input_option,
                model_option,
                f"--output={tmp_path}/{name}/scored",
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{name}/scored/predictions")

    splits_path = f"{small_dir}/feature_splits.parquet"
    dataset_path = f"{tmp_path}/dataset"
    main([*job, f"--input={splits_path}", f"--output={dataset_path}"])
    expected_df = train_and_score(
        "direct", splits_path, f"--dataset={dataset}", *job[1:]
    )
    assert_same_rows(train_and_score("stored", dataset_path), expected_df, atol=1.1e-9)
    with pytest.raises(ValueError, match="already scaled"):
        main(["select", f"--input={dataset_path}", f"--output={tmp_path}/again"])


@pytest.mark.parametrize(
    ("job", "table", "options", "result"),
    [
        ("clean", "card_accounts", [], "cleaned"),
        ("merge-exports", "export_lines", ["--batches=1"], "accounts"),
        ("pca", "feature_splits", ["--components=2"], "train"),
        ("select", "feature_splits", ["--features=3", "--estimator=neighbors"], "test"),
        ("select-relevant", "feature_splits", ["--features=3"], "test"),
        (
            "spot-check",
            "card_accounts",
            ["--model={data}", "--model-kind=tree", "--size=20"],
            "metrics",
        ),
        ("evaluate", "model_scores", ["--runs={data}/model_runs.parquet"], "roc_curve"),
        ("stream-latest", "model_scores", [], "latest_scores"),
    ],
)
def test_jobs_run_on_parquet_tables(
    spark, small_dir, tmp_path, job, table, options, result
):
    options = [option.format(data=small_dir) for option in options]
    main(
        [job, f"--input={small_dir}/{table}.parquet", f"--output={tmp_path}", *options]
    )
    assert list((tmp_path / result).rglob("part-*"))
