"""NumPy helpers for ragged arrays and 64-bit hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Return salted hashes that, barring collisions, match only if both hash and salt match."""
    return mix64(hashes + np.atleast_1d(salts).astype(np.uint64) * _HASH_INCREMENT)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice ``data[start:end]`` in 8-byte chunks."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = salt_hashes(chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)], sizes + 1)
    long_indices = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_indices] - 1) // 8
    chunk_indices = concat_ranges(1, n_extra_chunks)
    chunk_starts = np.repeat(starts[long_indices], n_extra_chunks) + 8 * chunk_indices
    chunk_sizes = np.minimum(
        np.repeat(ends[long_indices], n_extra_chunks) - chunk_starts, 8
    )
    chunk_hashes = salt_hashes(
        chunks[chunk_starts] & _BYTE_MASKS[chunk_sizes], -chunk_indices
    )
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each sequence ``hashes[start:start + size]``."""
    positions = concat_ranges(0, sizes)
    salted = salt_hashes(hashes[np.repeat(starts, sizes) + positions], positions)
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(salted)))
    return np.diff(prefix_sums[sizes_to_offsets(sizes)])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window ``hashes[i:i + width]``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _HASH_INCREMENT
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for every occurrence of a key after the first."""
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate
