"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> list[slice]:
    """Return slices that group the lists into chunks of at most ``chunk_size`` elements plus one list."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // chunk_size, prepend=-1)
    ).tolist()
    return [
        slice(start, end)
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(lengths)])
    ]


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list using a 64-bit accumulator. Empty lists sum to 0."""
    sums = np.zeros(
        (len(lengths), *values.shape[1:]), np.result_type(values.dtype, np.int64)
    )
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(lists: pa.ListArray) -> pa.Array:
    """Encode each integer list as one binary value of little-endian 32-bit integers."""
    offsets = pa.array(
        4 * lengths_to_offsets(lists.value_lengths().to_numpy()), pa.int32()
    )
    data = pa.py_buffer(lists.flatten().to_numpy().astype("<i4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, offsets.buffers()[1], data]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.record_batch(fields).to_struct_array()


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits; other arrays keep their dtype."""
    if values.dtype.kind == "i" and values.min(initial=0) >= 0:
        return values.astype(np.min_scalar_type(values.max(initial=0)))
    return np.ascontiguousarray(values)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``codes, uniques`` with ``uniques[codes] == values``, in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
