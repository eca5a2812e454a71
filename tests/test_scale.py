"""Query plan properties that only matter on a large cluster."""

import re

import pytest

from arrears.operators import curves, oversampling, rows, score_log
from arrears.operators.neighbors import nearest_neighbors
from arrears.plans import evaluation, exploration, preparation, uploads
from arrears.session import default_settings
from tests.support import assert_same_rows, get_executed_plan

# Simulate a cluster: neither join side is small enough to broadcast and there are many partitions.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
}


def get_max_task_share(spark, df):
    """Return the fraction of rows produced by the largest task of the final stage."""
    with default_settings(spark, CLUSTER_LIKE_CONF):
        partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()[
            "task"
        ]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.fixture
def hot_log(spark):
    """A skewed score log in which one account has a third of the rows."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS score_id",
        "id DIV 30000 AS run_id",
        "IF(id % 3 = 0, 5, id) AS id",
        "1 AS label",
        "1 AS prediction",
        "0.7D AS score",
    )


def test_attach_outcomes_spreads_skewed_key_across_tasks(spark, hot_log):
    joined_df = score_log.attach_outcomes(
        hot_log, spark.range(30_000).selectExpr("id", "1 AS label")
    )
    assert get_max_task_share(spark, joined_df) < 0.1 and joined_df.count() == 30_000


def test_lookup_too_large_to_broadcast_spreads_skewed_key(spark, hot_log, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", 0)
    lookup_df = spark.range(20_000).selectExpr(
        "id", "explode(array(0, 1)) AS label", "-id AS detail"
    )
    joined_df = rows.Lookup.of(lookup_df, ["id", "label"]).attach_to(
        hot_log, spread_by="score_id"
    )
    assert get_max_task_share(spark, joined_df) < 0.1
    assert_same_rows(joined_df, hot_log.join(lookup_df, ["id", "label"]))


@pytest.mark.parametrize(
    "query",
    [
        evaluation.score_histogram,
        evaluation.score_density,
        uploads.prepare_uploads,
        preparation.merge_export_files,
    ],
)
def test_results_are_unchanged_without_broadcast_lookups(
    spark, awkward_dir, monkeypatch, query
):
    broadcast_result = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(query(spark, awkward_dir), broadcast_result)


def test_skewed_key_is_pre_aggregated_before_segment_join(hot_log, accounts):
    plan = get_executed_plan(score_log.metrics_by_segment(hot_log, accounts))
    assert re.search(
        r"Join .*HashAggregate\(keys=\[id#\d+L, run_id#\d+L\]", plan, re.DOTALL
    )


def test_threshold_counts_of_single_run_are_spread_across_tasks(spark, hot_log):
    scored_df = hot_log.selectExpr("run_id", "label", "pow(sin(score_id), 8) AS score")
    assert (
        get_max_task_share(spark, curves.threshold_counts(scored_df, ["run_id"])) < 0.2
    )


def test_duplicate_vectors_are_searched_and_oversampled_in_linear_time(spark):
    train_df = spark.range(200_000).selectExpr(
        "id", "int(id % 3 = 0) AS label", "0D AS x"
    )
    assert oversampling.synthetic_rows(train_df, ["x"]).count() == 200_000 - 2 * 66_667
    duplicates_df = train_df.selectExpr("id", "array(x) AS vector")
    neighbors_df = nearest_neighbors(
        duplicates_df, duplicates_df, k=2, tile_rows=10_000
    )
    assert dict(neighbors_df.groupBy("neighbor_id").count().collect()) == {
        0: 200_000,
        1: 200_000,
    }


@pytest.mark.parametrize(
    "query", [evaluation.roc_curve, evaluation.roc_auc, preparation.stratified_folds]
)
def test_rows_are_sorted_only_within_range_partitions(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    topmost_window = next(line for line in plan.splitlines() if " Window " in line)
    assert re.search(r"\], \[\w+#\d+L?, range_no#\d+\], \[", topmost_window)
    assert "SinglePartition" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, small_dir):
    read_schema = (
        "ReadSchema: struct<score_id:bigint,run_id:bigint,label:int,prediction:int>"
    )
    assert read_schema in get_executed_plan(evaluation.binary_metrics(spark, small_dir))
    assert "EqualTo(split_name,train)" in get_executed_plan(
        preparation.stratified_folds(spark, small_dir)
    )


def test_all_categorical_columns_are_profiled_in_one_scan(spark, small_dir):
    assert (
        get_executed_plan(exploration.chi_square_tests(spark, small_dir)).count(
            "FileScan"
        )
        == 1
    )
