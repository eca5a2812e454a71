"""Manage intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arrears.session import get_shuffle_partitions
from arrears.sources.files import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20

_UPDATES_PER_CHECKPOINT = 8
_FOLDER_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="arrears-"))
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory path under the checkpoint directory, and delete it on exit."""
    scratch_dir = new_scratch_path(spark, prefix)
    try:
        yield scratch_dir
    finally:
        _remove_scratch_dir(spark, scratch_dir)


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """For a while, a stored copy of a table that can be grouped by ``key`` again and again without a shuffle."""
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with scratch_folder(spark, "bucketed") as path:
        try:
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, format="parquet", path=path, compression="zstd"
            )
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and measure its JSON-serialized size in bytes in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, F.expr("sum(octet_length(to_json(struct(*)))) AS bytes")
        )
    )
    return materialized_df, observation.get["bytes"] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is at most ``max_bytes``.

    Larger DataFrames fall back to a shuffle join. If the join key may be skewed, use ``operators.rows.Lookup``.
    """
    materialized_df, size_bytes = materialize_with_size(df)
    return F.broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df


class LoopState:
    """Holds the state of an iterative job as a cached RDD, ``rows``.

    Lost partitions are recomputed from a reliable checkpoint, which is written every few updates. Only the latest
    checkpoint is retained on disk. Updates are lazy and run with the next action on ``rows``.
    """

    def __init__(self, spark: SparkSession, initial: RDD):
        get_checkpoint_dir(spark)
        self._spark, self._updates = spark, 0
        self._previous: RDD | None = None
        self._checkpoint: str | None = None
        self.rows = initial.persist(StorageLevel.MEMORY_AND_DISK)

    def update(self, map_fn: Callable) -> None:
        self._release_older()
        self._previous, self.rows = self.rows, self.rows.map(map_fn).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self.rows.checkpoint()

    def __enter__(self) -> "LoopState":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release_older()
        self.rows.unpersist()
        self._keep_checkpoint(None)

    def _release_older(self) -> None:
        if self._previous is not None:
            self._previous.unpersist()
        if self.rows.isCheckpointed():
            self._keep_checkpoint(self.rows.getCheckpointFile())

    def _keep_checkpoint(self, checkpoint_path: str | None) -> None:
        if self._checkpoint:
            _remove_scratch_dir(self._spark, self._checkpoint)
        self._checkpoint = checkpoint_path


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this module."""
    fs, hadoop_path = locate(spark, path)
    fs.delete(hadoop_path, True)
