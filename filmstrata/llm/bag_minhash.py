"""BagMinHash signatures (Ertl, 2018) for texts represented as multisets of word shingles.

The weight axis is discretized into levels (0, 1], (1, 2], ... For every shingle, each level has a
Poisson process of rate 1 whose points are assigned to random signature slots. A shingle that occurs
w times covers its first w levels. Each slot stores its minimum arrival time, so the probability
that two texts match in a slot equals their weighted Jaccard similarity.

To avoid iterating over every level, a range of levels is treated as one process with their combined
rate, and is bisected only while its first arrival is early enough to affect the signature. All
randomness is seeded by the shingle and the range, so the points are consistent across texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm.arrays import random_uint64, mix64, range_hashes, expand_run_indices
from filmstrata.llm.frames import CHUNK_ROWS
from filmstrata.llm.words import TokenizedTexts

# Key layout: document index within the chunk in the high bits, shingle hash in the low bits.
_DOC_INDEX_BITS = (CHUNK_ROWS - 1).bit_length()
_SHINGLE_BITS = 64 - _DOC_INDEX_BITS

# Time is measured in integer ticks so that addition is associative.
_TICKS_PER_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max

# Offsets into a process's random stream for each kind of draw.
_FIRST_WAIT = 0
_SIDE = 1
_SEEDS_OF_HALVES = 2
_POINTS = 4

_POINTS_PER_STEP = 2**16


class ShingleBags:
    """Distinct ``shingles`` per text, with their document indices (``owners``) and ``counts``.

    Texts are ASCII-lowercased and tokenized on whitespace. A text shorter than the shingle size
    yields a single shingle, and a text with no words yields an empty bag.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        tokens = TokenizedTexts(pc.ascii_lower(texts))
        doc_idx, starts, ends = tokens.windows(shingle_words)
        hashes = range_hashes(tokens.hashes(), starts, ends) >> _DOC_INDEX_BITS
        keys = doc_idx.astype(np.uint64) << _SHINGLE_BITS | hashes
        self._keys, self.counts = np.unique(keys, return_counts=True)
        self.owners = (self._keys >> _SHINGLE_BITS).astype(np.int64)
        self.shingles = self._keys & (2**_SHINGLE_BITS - 1)
        self.weights = np.bincount(doc_idx, minlength=len(texts))

    def overlap(self, other: ShingleBags) -> np.ndarray:
        """Return each bag's multiset intersection size with the corresponding bag in ``other``."""
        positions = np.searchsorted(other._keys, self._keys)
        is_match = np.append(other._keys, np.uint64(0))[positions] == self._keys
        shared_counts = (
            np.minimum(self.counts, np.append(other.counts, 0)[positions]) * is_match
        )
        return np.bincount(self.owners, shared_counts, len(self.weights)).astype(
            np.int64
        )

    def names(self) -> pa.Array:
        """Return a 16-byte content fingerprint per bag that sorts by ascending total weight."""
        digests = np.zeros((2, len(self.weights)), np.uint64)
        entry_hashes = random_uint64(self.shingles, self.counts)
        np.add.at(digests[0], self.owners, entry_hashes)
        np.add.at(digests[1], self.owners, mix64(entry_hashes))
        digests[0] = self.weights.astype(np.uint64) << 32 | digests[0] >> 32
        data = pa.py_buffer(digests.T.astype(">u8").tobytes())
        return pa.Array.from_buffers(
            pa.binary(16), len(self.weights), [None, data]
        ).cast("binary")

    def signatures(self, size: int) -> np.ndarray:
        """Compute one signature per bag: the minimum arrival time in each of ``size`` slots."""
        min_times = np.full((len(self.weights), size), _INFINITE_TIME)
        # About 90% of bags fill every slot by this time. The rest retry with a longer horizon.
        fill_time = size * (math.log(size) + 2.3) / np.maximum(self.weights, 1)
        horizon = np.ceil(fill_time * _TICKS_PER_UNIT).astype(np.int64)
        pending = np.arange(len(self.owners))
        while len(pending):
            entries = self.owners[pending], self.shingles[pending], self.counts[pending]
            _update_min_arrival_times(
                min_times, *_find_active_levels(*entries, horizon), horizon
            )
            pending = pending[(min_times.max(axis=1) > horizon)[self.owners[pending]]]
            horizon = np.minimum(horizon, _INFINITE_TIME // 4) * 2
        return min_times


def _find_active_levels(
    doc_idx: np.ndarray, shingles: np.ndarray, counts: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the document index, seed and first arrival time of each active level.

    A level is active if the shingle's count covers it and it has a point within the horizon.
    """
    # Start with the root ranges (0, 1], (1, 2], (2, 4], (4, 8], ... needed to cover each count.
    entry_idx, range_idx = expand_run_indices(np.frexp(counts - 1)[1] + 1)
    low = (1 << range_idx) >> 1
    width = np.maximum(low, 1)
    seed = random_uint64(shingles[entry_idx], range_idx)
    time = _sample_exponential(random_uint64(seed, _FIRST_WAIT), width)

    levels = []
    while len(entry_idx):
        is_active = (low < counts[entry_idx]) & (time <= horizon[doc_idx[entry_idx]])
        leaf_idx = np.flatnonzero(is_active & (width == 1))
        split_idx = np.flatnonzero(is_active & (width > 1))
        levels.append((doc_idx[entry_idx[leaf_idx]], seed[leaf_idx], time[leaf_idx]))

        # One half inherits the parent's first arrival. The other samples an extra waiting time.
        parent_idx = np.repeat(split_idx, 2)
        is_upper = np.tile([0, 1], len(split_idx))
        needs_sample = random_uint64(seed[parent_idx], _SIDE) & 1 != is_upper
        entry_idx = entry_idx[parent_idx]
        width = width[parent_idx] // 2
        low = low[parent_idx] + is_upper * width
        seed = random_uint64(seed[parent_idx], _SEEDS_OF_HALVES + is_upper)
        time = time[parent_idx] + needs_sample * _sample_exponential(
            random_uint64(seed, _FIRST_WAIT), width
        )
    return [np.concatenate(column) for column in zip(*levels)]


def _update_min_arrival_times(
    min_times: np.ndarray,
    doc_idx: np.ndarray,
    seed: np.ndarray,
    time: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Simulate each level up to the horizon, updating ``min_times`` in place.

    Each step samples more points per level as fewer levels remain active.
    """
    size, num_sampled = min_times.shape[1], 0
    while len(doc_idx):
        batch_size = min(max(_POINTS_PER_STEP // len(doc_idx), 1), num_sampled + 1)
        random_bits = random_uint64(
            seed, _POINTS + num_sampled + np.arange(batch_size)[:, None]
        )
        slot = ((random_bits & (2**24 - 1)) * size >> 24).view(np.int64)
        wait_times = _sample_exponential(random_bits, 1)
        next_times = time + wait_times.cumsum(axis=0)
        np.minimum.at(
            min_times.ravel(),
            (doc_idx * size + slot).ravel(),
            (next_times - wait_times).ravel(),
        )
        active = np.flatnonzero(next_times[-1] <= horizon[doc_idx])
        doc_idx = doc_idx[active]
        seed = seed[active]
        time = next_times[-1][active]
        num_sampled = num_sampled + batch_size


def _sample_exponential(random_bits: np.ndarray, rate: np.ndarray | int) -> np.ndarray:
    """Sample exponential waiting times in ticks, using the upper 40 bits of each random value."""
    uniform = ((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40
    return (np.log(uniform) * (-_TICKS_PER_UNIT / rate)).astype(np.int64)
