"""Helpers for ragged NumPy arrays, stored as a flat array of values plus sequence offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def to_arrow_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per sequence, without copying the values."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, byte_offsets.buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_arrow_binary(
    strings: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_composite_keys(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate the arrays' bytes element-wise into fixed-width composite keys."""
    records = np.rec.fromarrays(arrays)
    return records.view(np.dtype(f"V{records.itemsize}"), np.ndarray)


def to_fixed_size_binary(values: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the values as an Arrow fixed-size binary array."""
    data = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(values.itemsize), len(values), [None, data])


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, where byte-identical values share a code."""
    return pc.dictionary_encode(to_fixed_size_binary(values)).indices.to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to start offsets, followed by the end offset of the last sequence."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_sequence_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
