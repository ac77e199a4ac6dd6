"""NumPy helpers for ragged arrays."""

from collections.abc import Iterator

import numpy as np

# The 64-bit golden ratio constant. It is odd, so multiplication is invertible, and it mixes well into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_starts(values)]


def iter_batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_batch_size``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    return mixed
