"""Map-side duplicate detection within each partition, so that a hot digest sends few rows to its shuffle group."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_task_repeats(
    df: DataFrame, order_cols: Sequence[str], location_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_repeat``: whether the partition's first row with the same ``digest`` differs in ``location_cols``.

    Rows are ordered by ``order_cols``, nulls last. No shuffle is required.
    """

    def flag_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_digest, first_location = pa.array([b""]), 0
        for batch in filter(len, batches):
            digests = pa.concat_arrays([prev_digest, batch["digest"]])
            locations = np.append(first_location, batch["place"])
            is_new_digest = np.append(
                True, pc.not_equal(digests[1:], digests[:-1]).to_numpy(False)
            )
            first_locations = locations[is_new_digest][is_new_digest.cumsum() - 1]
            prev_digest = digests[-1:]
            first_location = first_locations[-1]
            yield batch.drop_columns("place").append_column(
                "is_repeat", pa.array((locations != first_locations)[1:])
            )

    sorted_df = df.sortWithinPartitions(
        "digest", *map(F.asc_nulls_last, order_cols)
    ).withColumn("place", F.xxhash64(*location_cols))
    return sorted_df.mapInArrow(
        flag_duplicates, df.withColumn("is_repeat", F.lit(False)).schema.toNullable()
    )
