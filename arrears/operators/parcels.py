"""Shuffle NumPy records as binary packets: one row per source and destination instead of one per record."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrears.functions.arrow import to_binary_array
from arrears.session import get_shuffle_partitions

PACKET_SCHEMA = "topic int, place int, records binary"
ROUTING_KEYS = ("topic", "place")

# (topic, destination of each record, records)
RoutedRecords = tuple[int, np.ndarray, np.ndarray]


def pack(routed_records: Iterable[RoutedRecords]) -> pa.Table:
    """Serialize each group of routed records into one packet per destination, preserving record order."""
    batches = []
    for topic, destinations, records in routed_records:
        unique_destinations, counts = np.unique(destinations, return_counts=True)
        data = np.frombuffer(
            records[destinations.argsort(kind="stable")].tobytes(), np.uint8
        )
        payloads = to_binary_array(
            data,
            np.append(0, counts.cumsum()) * (len(data) // max(len(destinations), 1)),
        )
        columns = (
            np.full(len(unique_destinations), topic, np.int32),
            unique_destinations.astype(np.int32),
            payloads,
        )
        batches.append(pa.record_batch(list(columns), [*ROUTING_KEYS, "records"]))
    return pa.Table.from_batches(
        batches,
        pa.schema({"topic": pa.int32(), "place": pa.int32(), "records": pa.binary()}),
    )


def unpack(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packets["records"].to_pylist()), dtype)


def address(packets: pa.Table) -> tuple[int, int]:
    return packets["topic"][0].as_py(), packets["place"][0].as_py()


def apply_per_key(
    packets_df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    return (
        _repartition_packets(packets_df)
        .groupBy(*ROUTING_KEYS)
        .applyInArrow(func, schema)
    )


def cogroup_packets(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Cogroup two packet DataFrames and apply ``func`` for each routing key present on either side."""
    return (
        _repartition_packets(left_df)
        .groupBy(*ROUTING_KEYS)
        .cogroup(_repartition_packets(right_df).groupBy(*ROUTING_KEYS))
        .applyInArrow(func, schema)
    )


def _repartition_packets(packets_df: DataFrame) -> DataFrame:
    """Repartition by routing key with an explicit partition count.

    Packets cost far more to process than their size suggests, so AQE must not coalesce the small partitions.
    """
    return packets_df.toDF(*packets_df.columns).repartition(
        get_shuffle_partitions(packets_df.sparkSession), *ROUTING_KEYS
    )
