"""Task-local helpers for ragged arrays, stored as flat NumPy values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Fixed cost added to each row's length, so that many tiny rows also fill a batch.
_ROW_OVERHEAD = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in a non-empty array."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column without nulls."""
    array = whole(column.cast(pa.large_binary()))
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: ArrayLike) -> pa.Array:
    """Build an Arrow binary array from values and offsets. Inverse of :func:`flatten`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> np.ndarray:
    """Deserialize a binary column into a matrix. Inverse of :func:`matrix_to_binary`."""
    return flatten(column, dtype)[0].reshape(len(column), -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: ArrayLike) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def encode_varints(values: np.ndarray, offsets: ArrayLike) -> pa.Array:
    """Encode each row of non-negative integers as one binary value of unsigned LEB128 varints."""
    byte_widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        encoded[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(encoded, byte_offsets[offsets])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into one flat integer array, in row order."""
    encoded = flatten(column)[0]
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.arange(len(values))
    while len(pending):
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | encoded[positions] & 127
    return values


def iter_batch_slices(column: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield row slices of a text or list column, each with up to about ``target_size`` values."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_fn(column).fill_null(0).to_numpy() + _ROW_OVERHEAD
    )
    boundaries = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(offsets, boundaries)).tolist()
    ):
        yield slice(start, end)
