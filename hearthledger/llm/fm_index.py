"""An FM-index over a sequence of word IDs (Ferragina and Manzini, 2000).

All methods are vectorized and take arrays of queries.
"""

import numpy as np

from hearthledger.llm.arrays import singleton_mask, run_start_mask, lengths_to_offsets


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        blocks = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[blocks] + np.bitwise_count(self._words[blocks] & low_mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        ones = self.ones_before(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree stored level by level, as a wavelet matrix.

    Levels go from the least to the most significant bit, so the leaves are the sorted symbols. A
    traversal therefore ends at the number of smaller symbols plus the rank among equal ones.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols that occur before each position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols >> level & 1)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions


class FMIndex:
    """Phrase search over a sequence of positive symbols, without storing the original sequence."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search the phrases `symbols[end - length : end]`; 0 is an unknown symbol.

        Returns each phrase's first matching suffix array row and its number of matches.
        """
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1] = self._size
        active = np.arange(len(ends))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step) & (bounds[0, active] < bounds[1, active])
            ]
            targets = symbols[ends[active] - 1 - step]
            bounds[:, active] = self._preceding.sorted_rank(
                targets, bounds[:, active]
            ) * (targets > 0)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            samples = self._samples[self._sampled.ones_before(rows[is_sampled])]
            positions[pending[is_sampled]] = samples + steps
            rows = self._preceding.own_sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `text` must end with a unique 0 sentinel."""
    size = len(text)
    bit_width = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for step in range(prefix_length):
        keys <<= bit_width
        keys[: size - step] |= text[step:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = keys.argsort()
        suffixes[tied] = reordered = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        ranks[reordered] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~singleton_mask(is_run_start)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
