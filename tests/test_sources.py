"""Tests for CSV readers, batch tables, stage completion markers and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from arrears.session import default_settings
from arrears.sources import workspace
from arrears.sources.batch_table import BatchTable
from arrears.sources.csv_files import read_export_files, read_upload_files
from arrears.sources.stages import StageTracker
from tests.support import get_executed_plan, collect_sorted_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": ["x,y", "", *(f"{no},é" for no in range(3000))],
        "b.csv": ["only,header"],
        "c.csv": ["z", "1"],
    }
    for file_name, lines in files.items():
        (tmp_path / file_name).write_text("\r\n".join(lines), encoding="utf-8")
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        export_df = read_export_files(spark, str(tmp_path))
        upload_df = read_upload_files(spark, str(tmp_path))
    file_name = "substring_index(file_name, '/', -1)"
    expected_export = [
        (file, line_no, line)
        for file, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(export_df.selectExpr(file_name, "line_no", "line_text"))
        == expected_export
    )
    expected_upload = [
        (*row, files[row[0]][0]) for row in expected_export if row[1] > 1
    ]
    assert (
        collect_sorted_rows(
            upload_df.selectExpr(file_name, "line_no", "line_text", "header_line")
        )
        == expected_upload
    )


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_batch_table_applies_batches_idempotently_across_compactions(spark, output):
    table = BatchTable(spark, output, "id bigint, n bigint", add_up)
    assert table.read().count() == 0
    for batch_no in (0, 1, 1, 2, 0, 2, 3, 4):
        table.apply(batch_no, spark.range(batch_no + 1).selectExpr("id", "1L AS n"))
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert table.superseded_folders() == [
        f"{output}/batch-{batch_no}" for batch_no in range(4)
    ]


@pytest.mark.parametrize("combine", [add_up, None])
def test_small_batches_do_not_rewrite_large_base_files(spark, output, combine):
    table = BatchTable(spark, output, "id bigint, n bigint", combine, keys=["id"])
    table.apply(0, spark.range(1_000).selectExpr("id", "1L AS n"))
    base_files = set(table.read().inputFiles())
    for batch_no in range(1, 19):
        table.apply(batch_no, spark.sql(f"SELECT {990 + batch_no}L AS id, 1L AS n"))
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({file.rpartition("/")[0] for file in current_files}) <= 6
    )
    expected = [(row_id, 1 + (990 < row_id < 1_000)) for row_id in range(1_009)]
    assert (
        collect_sorted_rows(table.read() if combine else add_up(table.read()))
        == expected
    )


def test_partially_written_batch_is_ignored_and_overwritten(spark, output):
    table = BatchTable(spark, output, "id bigint")
    spark.range(5).write.parquet(f"{output}/batch-0")
    Path(output, "_finished").mkdir()
    Path(output, "_finished/0").write_text('{"batch-0"')
    assert (table.read().count(), table.next_batch_no()) == (0, 0)
    table.apply(0, spark.range(2))
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="lacks the batches from 1 to 2"):
        table.apply(3, spark.range(2))


def test_stage_reruns_on_changed_settings_changed_input_or_truncated_marker(
    accounts, splits, output
):
    runs = []
    for source_df, seed in [(accounts, 1), (accounts, 1), (accounts, 2), (splits, 2)]:
        StageTracker(source_df, output).run(
            "split", lambda: runs.append(seed), {"seed": seed}
        )
    Path(output, "_stages/torn.json").write_text('{"sour')
    assert runs == [1, 2, 2] and not StageTracker(splits, output).is_finished("torn")


def test_stage_is_skipped_only_when_input_is_verifiably_unchanged(
    spark, tmp_path, output
):
    def triggers_run(source_df):
        runs = []
        StageTracker(source_df, output).run("count", lambda: runs.append(1))
        return bool(runs)

    def read(header=True):
        return spark.read.csv(str(csv_path.parent), "id int", header=header)

    csv_path = tmp_path / "sheets" / "march [1].csv"
    csv_path.parent.mkdir()
    csv_path.write_text("id\n1\n2")
    assert triggers_run(read()) and not triggers_run(read())
    csv_path.write_text("id\n3\n4")
    assert triggers_run(read()) and triggers_run(read(header=False))
    assert [
        triggers_run(read().filter(f"id > {threshold}")) for threshold in (1, 1, 3)
    ] == [True, False, True]
    for unverifiable_df in (
        spark.range(3),
        read().union(spark.range(3)),
        read().filter("id < unix_timestamp()"),
    ):
        assert triggers_run(unverifiable_df) and triggers_run(unverifiable_df)


def test_table_is_broadcast_only_below_size_limit(spark):
    def get_join_plan(max_bytes):
        return get_executed_plan(
            spark.range(9).join(
                workspace.broadcast_if_small(spark.range(100), max_bytes), "id"
            )
        )

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(
            10_000
        ) and "Broadcast" not in get_join_plan(100)


def test_loop_state_recovers_from_checkpoint_and_cleans_up_only_its_own_files(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "_UPDATES_PER_CHECKPOINT", 2)
    checkpoint_dir = Path(workspace.get_checkpoint_dir(spark))
    source_df = workspace.materialize(spark.range(3, numPartitions=2))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    with workspace.LoopState(spark, source_df.rdd.map(lambda row: row.id)) as state:
        for step in range(1, 8):
            state.update(lambda value: value + 1)
            assert state.rows.collect() == [step, step + 1, step + 2]
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert state.rows.collect() == [7, 8, 9]
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints
        and source_df.count() == 3
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
