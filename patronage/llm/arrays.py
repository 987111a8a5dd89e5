"""Helpers for converting between Arrow and NumPy within a task, in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1 << 20


def batch_udf(
    func: Callable[[pa.Array], pa.Array | Iterator[pa.Array]],
    return_type: str,
    max_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of at most ``max_bytes``.

    A single value over the limit is passed on its own. ``func`` may return one array or yield
    several.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch, max_bytes):
                result = func(chunk)
                yield from [result] if isinstance(result, pa.Array) else result
            release_memory()

    return F.arrow_udf(apply, return_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Python workers are reused across tasks and would otherwise hold on to their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``values``, each within ``max_bytes`` or a single value."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from slice_by_bytes(values[:mid], max_bytes)
        yield from slice_by_bytes(values[mid:], max_bytes)
    elif len(values):
        yield values


def to_byte_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array without copying ``data``. Inverse of ``to_byte_buffers``."""
    if offsets[-1] > np.iinfo(np.int32).max:
        raise ValueError("A single batch of text exceeds 2 GiB.")
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run boundary offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``.

    Each window is computed from two smaller windows, which may overlap.
    """
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
