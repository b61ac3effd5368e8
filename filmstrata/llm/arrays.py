"""Executor-side NumPy helpers for hashing and for variable-length segments in flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def random_uint64(seeds: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Return the pseudorandom number at index ``counter`` in each seed's stream."""
    return mix64(seeds + (np.atleast_1d(counter).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def range_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = MIX_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a polynomial hash of each slice of ``hashes`` in constant time per slice."""
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    sorted_values = values[order]
    ties = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    duplicate_mask = np.zeros(len(values), bool)
    duplicate_mask[order[ties]] = duplicate_mask[order[ties + 1]] = True
    return duplicate_mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment lengths into each element's segment index and position in that segment."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - lengths_to_offsets(lengths)[segment_idx],
    )


def dilate_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each true value forward to cover ``length`` positions, including its own."""
    dilated, span = mask.copy(), 1
    while span < length:
        step = min(span, length - span)
        dilated[step:] |= dilated[:-step].copy()
        span += step
    return dilated


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
