"""Read Parquet tables as streams and pass their micro-batches to idempotent writers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arrears.session import default_settings, task_slots
from arrears.sources.files import is_file

# There is no watermark, so deduplication state is never evicted. RocksDB keeps it on disk instead of on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES_PER_SLOT = 128 << 20


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema.

    Micro-batches are limited by file count if ``files_per_batch`` is set, and by size in bytes otherwise.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * task_slots(spark)
        )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so convert a single file's path to a glob matching only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def run_stream(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its batch ID, checkpointing under ``output``.

    Without ``trigger_interval``, process all available data and return. With an interval such as '1 minute', run
    until stopped. An interrupted micro-batch is replayed on restart with the same batch ID.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/_progress"
    )
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        query = writer.trigger(**trigger).start()
    query.awaitTermination()
