"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search over one shard."""

from __future__ import annotations

import numpy as np

from filmstrata.llm.arrays import lengths_to_offsets, expand_run_indices

# Sentinel that terminates the indexed sequence and sorts before every symbol. Also pads phrases.
END = 0


class FmIndex:
    """Finds all occurrences of phrases in a sequence of positive symbols below ``alphabet_size``.

    Stores the Burrows-Wheeler transform in a wavelet tree and samples the suffix array every
    ``sample_interval`` positions of the sequence.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_interval: int = 16
    ):
        terminated = np.append(symbols, END).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(terminated)
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1], alphabet_size)
        self._first_row = lengths_to_offsets(
            np.bincount(terminated, minlength=alphabet_size)
        )
        is_sampled = suffix_array % sample_interval == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of each match, given right-padded phrase rows."""
        ranges = np.repeat([[0], [self._size]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            to_update = active[column[active] != END]
            symbols = column[to_update]
            ranks = self._transform.rank(symbols, ranges[:, to_update])
            ranges[:, to_update] = self._first_row[symbols] + ranks
            active = active[ranges[0, active] < ranges[1, active]]
        phrase_idx, offsets = expand_run_indices(ranges[1] - ranges[0])
        return phrase_idx, self._locate(ranges[0, phrase_idx] + offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to sequence positions by following the LF mapping to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            positions[pending] += 1
            symbols, ranks = self._transform.get_with_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """Answers symbol rank queries with one bit vector rank query per bit of the symbol.

    The nodes of a level share one bit vector, with zero-branch nodes before one-branch nodes.
    This is the pointerless layout known as a wavelet matrix.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        self._leaf_start = np.full(alphabet_size, len(symbols))
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for shift, level in self._levels:
            positions = _map_to_next_level(
                level, positions, symbols & (1 << shift) != 0
            )
        return np.maximum(positions - self._leaf_start[symbols], 0)

    def get_with_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for shift, level in self._levels:
            bits = level.get(positions)
            symbols[bits] |= 1 << shift
            positions = _map_to_next_level(level, positions, bits)
        return symbols, positions - self._leaf_start[symbols]


def _map_to_next_level(
    level: RankBitVector, positions: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    ranks = level.rank(positions)
    return np.where(bits, level.zeros + ranks, positions - ranks)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique ``END`` sentinel.

    Uses prefix doubling. Suffixes are first sorted by as many symbols as fit in a machine word.
    Each later round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= symbols[offset:]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        starts = suffix_array[tied[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffix_array
