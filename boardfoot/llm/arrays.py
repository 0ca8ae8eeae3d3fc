"""Ragged NumPy arrays stored as flat values and offsets: group ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    bounds = bounds_from_sizes(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to 0."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        values.dtype if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def groups_to_list_array(
    values: pa.Array | np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return groups_to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def list_array_to_matrix(
    list_array: pa.ListArray | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding each row to ``width``."""
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(list_array).to_numpy()[:, None]] = (
        values
    )
    return matrix


def compress(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to zstd-compressed Arrow IPC, which is much smaller to shuffle or broadcast than its rows."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def decompress(payload: bytes, column_indices: Sequence[int] = ()) -> pa.RecordBatch:
    """Deserialize a batch written by ``compress``, reading the given columns (all by default)."""
    options = pa.ipc.IpcReadOptions(
        included_fields=list(column_indices), use_threads=False
    )
    return pa.ipc.open_stream(payload, options=options).read_next_batch()


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64, a bijection where each output bit depends on all input bits."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def extend_hash(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    return splitmix64(prefix_hashes) + items
