"""Tests for binning training rows, packing them into blocks and partitioning the blocks across tasks."""

import numpy as np
import pyarrow as pa
import pytest

from arrears.models import forest
from arrears.models.blocks import Binning, Block, FittingSets
from arrears.models.grove import ForestSettings
from arrears.models.tree_search import FitSpec
from tests.support import get_executed_plan


@pytest.fixture
def sets(spark):
    df = spark.range(8_000).selectExpr(
        "int(id % 8) AS set_no", "id", "int(id % 3 = 0) AS label"
    )
    binning = Binning(("x",), np.array([[0.0, np.inf]]), rows=1_000, defaults=333)
    return FittingSets(
        df.selectExpr("*", "array(double(label)) AS vector"), [binning] * 8
    )


def test_each_partition_holds_blocks_from_few_training_sets(sets, monkeypatch):
    monkeypatch.setattr("arrears.models.blocks.task_slots", lambda spark: 4)
    blocks_df, num_tasks = sets.blocks(range(8), block_rows=125)
    rows = blocks_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert num_tasks == 4 and {(row.task, *row.units) for row in rows} == {
        (set_no // 2, set_no) for set_no in range(8)
    }
    blocks = [Block.from_buffers(row.bins, row.labels, row["keys"]) for row in rows]
    assert len(set(np.concatenate([block.keys for block in blocks]))) == 8_000
    assert all((block.bins[0] == block.labels).all() for block in blocks)


def test_rows_are_binned_before_a_single_shuffle(sets):
    plan = get_executed_plan(sets.blocks(range(8))[0])
    assert plan.count("Exchange") == 1 and "MapInArrow" in plan.split("Exchange")[1]


def test_tree_training_reads_blocks_in_bounded_batches(spark, monkeypatch):
    batch_bytes = []
    original_best_splits = forest._best_splits

    def measure_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    def spy_best_splits(blocks_df, *args):
        batch_bytes.extend(
            row.bytes
            for row in blocks_df.mapInArrow(
                measure_batch_sizes, "bytes bigint"
            ).collect()
        )
        return original_best_splits(blocks_df, *args)

    monkeypatch.setattr(forest, "_best_splits", spy_best_splits)
    monkeypatch.setattr("arrears.models.blocks.task_slots", lambda spark: 1)
    df = spark.range(300_000).selectExpr(
        "0 AS set_no", "id", "0 AS label", "array_repeat(0D, 42) AS vector"
    )
    binning = Binning(
        tuple(map(str, range(42))),
        np.tile([0.0, np.inf], (42, 1)),
        rows=300_000,
        defaults=0,
    )
    forest.grow_forests(
        [FitSpec(0, ForestSettings(max_depth=1))], FittingSets(df, [binning]), "tree"
    )
    assert sum(batch_bytes) > 15e6 and max(batch_bytes) < 6e6
