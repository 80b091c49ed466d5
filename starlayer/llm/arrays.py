"""Helpers for ragged arrays, stored as a flat array plus offsets for zero-copy sharing between NumPy and Arrow."""

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence sizes, return each element's parent sequence index and its position within that sequence."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return parent_indices, np.arange(len(parent_indices)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all the equal-length ``keys`` arrays are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def unpack_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array as a flat ``dtype`` array, along with the value offsets."""
    values = values.cast(pa.binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a matrix into one binary value."""
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(
    data: np.ndarray | pa.Array, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build a list array from the slices of ``data`` between consecutive offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets).cast(pa.int32()), data, mask=null_mask
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the list offsets. Null lists are treated as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_objects(values: pa.Array) -> list:
    """Convert string or binary values to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
