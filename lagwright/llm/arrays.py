"""NumPy helpers for vectorized processing of text batches."""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, in time independent of span length.

    Uses a polynomial hash of the unsigned values, computed from prefix sums and mixed with the
    SplitMix64 finaliser. The constant term is the span length, so trailing zeros affect the hash.
    """
    size = len(values)
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, dtype=np.uint64))
    prefix_sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * powers[size - starts]
    hashes *= np.uint64(pow(_HASH_BASE, -size, 1 << 64))
    hashes += (ends - starts).astype(np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive values."""
    starts = np.arange(len(values) - length + 1)
    return hash_spans(values, starts, starts + length)
