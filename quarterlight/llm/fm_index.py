"""An FM-index over integer symbols, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the level-wise layout
of the wavelet tree Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from quarterlight.llm.arrays import flag_run_starts, lengths_to_offsets, find_runs

SAMPLE_INTERVAL = 8


class BitVector:
    """A packed bit vector that stores the number of set bits before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool)))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit. Each level stably partitions by its bit, zeros first."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_one = (symbols >> bit & 1).astype(bool)
            self.levels.append(BitVector(is_one))
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self.levels):
            is_one = level[positions]
            symbols += is_one * (1 << bit)
            positions = _next_level_positions(level, positions, is_one)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in enumerate(self.levels):
            positions = _next_level_positions(level, positions, symbols >> bit & 1)
        return positions


class FMIndex:
    """An FM-index of a text with symbols in ``[1, alphabet_size)``. A *row* is an index into its suffix array."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        text = np.append(text, 0).astype(np.int32)
        suffixes = _build_suffix_array(text, alphabet_size)
        self.size = len(text)
        self._first_row = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))
        self._preceding = WaveletTree(text[suffixes - 1], alphabet_size)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for each phrase in a matrix. Shorter phrases must be left-padded with zeros.

        Return the indices of the matched phrases and, for each, the first matching row and the number of matches.
        """
        active = np.arange(len(phrases))
        bounds = np.tile([[0], [self.size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[active, column]
            new_bounds = self._first_row[symbols] + self._preceding.rank(
                symbols, bounds
            )
            bounds = np.where(symbols > 0, new_bounds, bounds)
            has_match = bounds[0] < bounds[1]
            active = active[has_match]
            bounds = bounds.compress(has_match, axis=1)
        return active, bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions


def _next_level_positions(
    level: BitVector, positions: np.ndarray, is_one: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(is_one, level.zeros + ones, positions - ones)


def _build_suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, starting from as many symbols as fit into one integer.

    Each round re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = alphabet_size.bit_length()
    index_bits = len(text).bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.append(text, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]
    packed = np.sort(keys << index_bits | np.arange(size))
    suffixes = packed & (1 << index_bits) - 1
    keys = packed >> index_bits

    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        starts, counts = find_runs(flag_run_starts(keys))
        ranks[suffixes[tied]] = tied[starts].repeat(counts)
        tied = tied[(counts > 1).repeat(counts)]
        keys = (
            ranks[suffixes[tied]] << index_bits | ranks[suffixes[tied] + prefix_length]
        )
        order = keys.argsort(kind="stable")
        suffixes[tied], keys, prefix_length = (
            suffixes[tied[order]],
            keys[order],
            2 * prefix_length,
        )
    return suffixes
