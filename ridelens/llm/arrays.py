"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

``bounds`` holds the ``n + 1`` offsets of ``n`` sequences: sequence ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_evenly(bounds: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each sequence into the fewest evenly sized chunks of at most ``max_length`` elements.

    Return the chunk bounds and the sequence index of each chunk.
    """
    sizes = np.diff(bounds)
    num_chunks = -(-sizes // max_length)
    seq_ids = np.repeat(np.arange(len(sizes)), num_chunks)
    starts = (
        bounds[seq_ids]
        + concat_ranges(np.zeros_like(num_chunks), num_chunks)
        * sizes[seq_ids]
        // num_chunks[seq_ids]
    )
    return np.append(starts, bounds[-1]), seq_ids


def count_per_sequence(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values.compress(is_run_start(sorted_values))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Compute a bijective 64-bit hash of integers using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def encode_tuples(*columns: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative integer columns as one integer. Codes match if and only if the rows match."""
    codes = np.zeros(len(columns[0]), np.int64)
    code_range = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if code_range * base >= 1 << 63:
            codes, code_range = pd.factorize(codes)[0], len(codes)
        codes *= base
        codes += column
        code_range *= base
    return codes
