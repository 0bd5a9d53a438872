"""NumPy and Arrow helpers for work inside a task.

Many sequences are held as one flat array plus `offsets`, where sequence i is
`flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Values = pa.Array | pa.ChunkedArray

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all of them."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where sequences of these sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """For each element of sequences of these sizes, the number of its sequence."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that are equal in every column."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Cut sequences into runs of at most `max_size` elements. A longer sequence stands alone."""
    start = 0
    while start < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(fitting, start + 1)
        yield slice(start, stop)
        start = stop


def combine_chunks(values: Values) -> pa.Array:
    """A column as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_bytes(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries and their offsets. Null is empty."""
    filled = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, positions, data = filled.buffers()
    offsets = np.frombuffer(positions, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each sequence of a flat array."""
    positions = (offsets * flat.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(positions), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each sequence of a flat array as a list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def concat_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """For each sequence of lists, one list of all their elements."""
    ends = parts.offsets.to_numpy()
    return to_list_array(parts.flatten(), ends[offsets] - ends[0])


def load_unaligned(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """The integer that starts at each byte, reading zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def release_freed_memory() -> None:
    """Return what Arrow has freed to the system. A worker would keep it for all its later tasks."""
    pa.default_memory_pool().release_unused()
