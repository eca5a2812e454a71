"""Zero-copy conversions between Arrow list columns and NumPy arrays, for use on executors."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Buffers this large are allocated directly from the OS: they use no memory until written and are released when freed.
_FIRST_ROOM_BYTES = 64 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    values = vectors.flatten()
    if values.null_count or vectors.null_count:
        raise ValueError(
            "Features must not be missing; clean the rows or apply zero_fill first"
        )
    return values.to_numpy().reshape(len(vectors), len(values) // max(len(vectors), 1))


def batches_to_matrix(batches: Iterable[pa.Array]) -> np.ndarray:
    """Concatenate batches of vectors into one float64 matrix, without retaining batches after they are copied."""
    matrix, num_rows = np.empty((0, 0)), 0
    for batch in map(to_matrix, filter(len, batches)):
        if num_rows + len(batch) > len(matrix):
            capacity = max(
                2 * num_rows + len(batch),
                _FIRST_ROOM_BYTES // max(8 * batch.shape[1], 1),
            )
            existing_rows = matrix[:num_rows]
            matrix = np.empty((capacity, batch.shape[1]))
            matrix[:num_rows] = existing_rows.reshape(num_rows, batch.shape[1])
            del existing_rows
        matrix[num_rows : num_rows + len(batch)] = batch
        num_rows += len(batch)
    return matrix[:num_rows]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose values are the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
