"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def sum_by_row(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    totals = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sliding_uint64(data: np.ndarray, overhang: int = 0) -> np.ndarray:
    """Return the uint64 at each byte offset and ``overhang`` more offsets, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
    return np.ndarray(len(data) + overhang, "<u8", padded, strides=(1,))


def flatten_blobs(
    blobs: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a string or binary array that has no nulls."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets; the inverse of ``flatten_blobs``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(blobs: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``max_bytes`` to bound memory usage."""
    sizes = pc.binary_length(blobs).to_numpy()
    return slice_by_weight(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS), max_bytes)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into slices whose weight, excluding the last row, is below ``max_weight``."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(weights)[:-1] // max_weight)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]
