"""Ragged array helpers for NumPy and Arrow. Segment i is `values[offsets[i]:offsets[i + 1]]`."""

import math

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator, and 2**64 divided by the golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# CPUs fetch 64-byte cache lines in pairs.
_ALIGNMENT = 128


def aligned_empty(shape: tuple[int, ...], dtype=np.float32) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array, so that a 64-byte row takes one fetch instead of two."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(n_bytes + _ALIGNMENT, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _ALIGNMENT)


def add_to_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` in place to the given rows of a row-major matrix. `row_indices` must be unique.

    Rows are written back through a void-dtype view, which is faster than fancy indexing.
    """
    sums = matrix.take(row_indices, axis=0)
    row_dtype = f"V{matrix.shape[1] * matrix.itemsize}"
    sums += values
    matrix.view(row_dtype).put(row_indices, sums.view(row_dtype))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash where each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to `dtype` values and offsets. Nulls become empty segments."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array, one element per segment. Inverse of `from_binary_array`."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def rows_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to an Arrow binary array, one element per row."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array, one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
