"""Array idioms for work inside a task: ragged ranges, runs of equal values, and 64-bit hashes."""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, one after the other."""
    ends = lengths.cumsum()
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def flag_run_starts(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a row differs from the one before in any of the columns."""
    changed = np.ones(len(first), bool)
    changed[1:] = first[1:] != first[:-1]
    for column in others:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run, given a flag on the first row of each."""
    bounds = np.concatenate((is_head, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items whose sizes sum to at most ``limit``; a larger item is a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, after which every bit depends on all bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def hash_columns(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One hash for each row of several integer columns; their order matters."""
    hashes = first.astype(np.uint64)
    for column in others:
        hashes *= GOLDEN_GAMMA
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Well-mixed hashes in rising order, and where each came from; equal ones keep their order.

    Sorting values is several times faster than sorting indices, so the index rides in the low bits. Should any hashes
    differ only there, they are put right by a second sort, which has almost nothing left to do.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~index_mask
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= index_mask
    order = tagged.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] >= ordered[:-1]).all():
        return ordered, order
    mended = ordered.argsort(kind="stable")
    return ordered[mended], order[mended]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of well-mixed hashes."""
    return sort_hashes(hashes)[1]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in rising order, and each hash's index among them."""
    ordered, order = sort_hashes(hashes)
    is_new = flag_run_starts(ordered)
    indices = np.empty(len(hashes), np.int64)
    indices[order] = is_new.cumsum() - 1
    return ordered[is_new], indices
