"""NumPy helpers for tasks that process large batches of 64-bit hashes."""

import numpy as np

# An odd multiplier for combining hashes, and the two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of unsigned values, preserving the dtype."""
    window_count = max(len(values) - window_size + 1, 0)
    hashes = values[:window_count].copy()
    multiplier = HASH_MULTIPLIER.astype(values.dtype)
    for shift in range(1, window_size):
        hashes *= multiplier
        hashes += values[shift : shift + window_count]
    return hashes


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def count_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their stable sort order.

    ``sort`` is vectorised and ``argsort`` is not, so each index is packed into the low bits of its
    hash. A second sort corrects the order of the few hashes that collide in the remaining bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[correction], order[correction]
    return sorted_hashes, order
