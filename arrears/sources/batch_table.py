"""A Parquet table that is updated incrementally by sequentially numbered batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrears.sources.files import count_entries, list_entry_names, read_json, write_json
from arrears.sources.tables import create_small_df, write_table
from arrears.sources.workspace import broadcast_if_small

COMPACTION_FAN_IN = 4

# Row count of each active folder, oldest first.
FolderSizes = dict[str, int]


@dataclass(frozen=True)
class BatchTable:
    """Upserts and running aggregates on plain Parquet, at a cost that scales with batch size.

    ``combine`` reduces rows to one per key, such as the latest record or a sum. It must be associative, giving the
    same result however the rows are grouped into calls. Without it, the table is append-only. Set ``keys`` on a
    large table so that reads re-aggregate only the changed keys.

    Batch N is written to the folder ``batch-N``. A folder is compacted with newer ones only once their combined row
    count reaches its own, so write and read amplification stay logarithmic. A batch is committed once its marker in
    ``_finished`` lists the active folders, so a failure at any earlier point leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame] | None = None
    keys: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        active_folders = list(self._state()[1])
        if not self.combine or len(active_folders) < 2:
            return self._rows(active_folders)
        if not self.keys:
            return self.combine(self._rows(active_folders))
        key_hash = F.xxhash64(*self.keys).alias("_key")
        base_df = self._rows(active_folders[:1]).select("*", key_hash)
        changes_df = self._rows(active_folders[1:])
        changed_keys = broadcast_if_small(changes_df.select(key_hash).distinct())
        unchanged_df, matched_df = (
            base_df.join(changed_keys, "_key", how).drop("_key")
            for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        )

    def next_batch_no(self) -> int:
        return self._state()[0]

    def apply(self, batch_no: int, df: DataFrame) -> None:
        """Commit a batch idempotently. Batch numbers must be consecutive, starting from 0."""
        expected_batch_no, active_folders = self._state()
        if batch_no > expected_batch_no:
            raise ValueError(
                f"{self.path} lacks the batches from {expected_batch_no} to {batch_no - 1}"
            )
        if batch_no < expected_batch_no:
            # A replayed micro-batch must still be executed so the streaming query updates its state store.
            df.write.format("noop").mode("append").save()
            return
        active_folders |= self._write(df, f"batch-{batch_no}")
        if to_compact := _select_folders_to_compact(active_folders):
            compacted = self._write(self._rows(to_compact), f"merged-{batch_no}")
            active_folders = {
                name: row_count
                for name, row_count in active_folders.items()
                if name not in to_compact
            } | compacted
        write_json(self.spark, f"{self.path}/_finished/{batch_no}", active_folders)

    def superseded_folders(self) -> list[str]:
        """List the folders of committed batches that are no longer read and can be removed by a retention job."""
        num_committed, active_folders = self._state()
        folder_names = (
            name
            for name in list_entry_names(self.spark, self.path)
            if name.startswith(("batch-", "merged-"))
        )
        return [
            f"{self.path}/{name}"
            for name in folder_names
            if name not in active_folders and int(name.split("-")[1]) < num_committed
        ]

    def _state(self) -> tuple[int, FolderSizes]:
        """Return the committed batch count and the active folders, ignoring a partially written last marker."""
        for num_committed in range(
            count_entries(self.spark, f"{self.path}/_finished"), 0, -1
        ):
            if (
                active_folders := read_json(
                    self.spark, f"{self.path}/_finished/{num_committed - 1}"
                )
            ) is not None:
                return num_committed, active_folders
        return 0, {}

    def _write(self, df: DataFrame, folder_name: str) -> FolderSizes:
        row_count = write_table(
            self.combine(df) if self.combine else df, f"{self.path}/{folder_name}"
        ).count()
        return {folder_name: row_count} if row_count else {}

    def _rows(self, folder_names: Sequence[str]) -> DataFrame:
        if not folder_names:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folder_names)
        )


def _select_folders_to_compact(active_folders: FolderSizes) -> list[str]:
    folder_names = list(active_folders)
    row_counts = list(active_folders.values())
    start_indices = (
        i
        for i in range(len(active_folders) - COMPACTION_FAN_IN + 1)
        if row_counts[i] <= sum(row_counts[i + 1 :])
    )
    return folder_names[next(start_indices, len(folder_names)) :]
