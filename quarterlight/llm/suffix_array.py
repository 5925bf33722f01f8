"""Suffix array construction with GSACA; see Baier, "Linear-time Suffix Sorting: A New Approach" (2016).

A group contains the suffixes known to start with the same Lyndon word, their *context*, and maps to a range of
the suffix array. Each context is initially one byte.

1. Process groups in descending order. The context of the highest open group is final: it is the longest Lyndon
   prefix of its members. Each member's context is appended to that of its previous smaller suffix. The extended
   suffixes then move to new groups at the top of their former groups' ranges.
2. Rank groups in ascending order. Members share their Lyndon prefix, so they sort by the suffixes that follow it,
   which are in lower groups and are already ranked. No lexicographic renaming or recursion is needed.

The groups of a single text must be processed sequentially, so the algorithm is vectorized across many short
texts instead: each step processes one group from every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quarterlight.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    ranges,
    find_runs,
)


class _ClosedGroups(NamedTuple):
    """One finalized group per text. A member is its Lyndon prefix ``repeats`` times, then the suffix at ``tails``."""

    slots: np.ndarray
    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    tails: np.ndarray


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of consecutive texts of the given lengths, as positions in ``data``."""
    # Insert a sentinel that sorts below every byte before each text and after the last one.
    sentinels = lengths_to_offsets(lengths + 1)
    is_byte = np.ones(sentinels[-1] + 1, bool)
    is_byte[sentinels] = False
    symbols = (np.arange(len(sentinels)) * 257).repeat(np.append(lengths, 0) + 1)
    symbols[is_byte] += data.astype(np.int64) + 1

    steps = list(_OpenGroups(symbols).close_all(sentinels))
    ranks = np.zeros(len(symbols), np.int64)
    for step in reversed(steps):
        order = np.lexsort((step.repeats << 32 | ranks[step.tails], step.groups))
        ranks[step.members[order]] = step.slots

    positions = np.empty(len(symbols), np.int64)
    positions[ranks[is_byte]] = np.arange(len(data))
    return positions[is_byte]


class _OpenGroups:
    """The groups whose contexts may still be extended. A group's ID is the first index of its range."""

    def __init__(self, symbols: np.ndarray):
        num_symbols = len(symbols)
        index_bits = num_symbols.bit_length()
        packed = np.sort(symbols << index_bits | np.arange(num_symbols))
        order = packed & (1 << index_bits) - 1
        starts, sizes = find_runs(flag_run_starts(packed >> index_bits))

        self.group_of, self.size, self.ending_at, self.list_start, self.list_length = (
            np.zeros((5, num_symbols), np.int32)
        )
        # A suffix is appended again each time it changes group; there are fewer than ``num_symbols`` moves in total.
        self.lists = np.empty(2 * num_symbols, np.int32)
        self.listed = 0
        self._open(starts, sizes, starts, order)

        # The contexts of the open suffixes partition the text; these two arrays form a doubly linked list of them.
        self.context_end = np.arange(1, num_symbols + 1, dtype=np.int32)
        self.previous = np.arange(-1, num_symbols, dtype=np.int32)

    def close_all(self, sentinels: np.ndarray) -> Iterator[_ClosedGroups]:
        """Repeatedly close the highest open group of every text until only the sentinels remain."""
        lower_bounds = sentinels[:-1]
        upper_bounds = sentinels[1:] - 1
        while (is_open := upper_bounds > lower_bounds).any():
            lower_bounds = lower_bounds[is_open]
            groups = self.ending_at[upper_bounds[is_open]].astype(np.int64)
            yield self._close(groups)
            upper_bounds = groups - 1

    def _close(self, groups: np.ndarray) -> _ClosedGroups:
        list_lengths = self.list_length[groups]
        candidates = self.lists[ranges(self.list_start[groups], list_lengths)].astype(
            np.int64
        )
        candidate_groups = groups.repeat(list_lengths)
        member_indices = (self.group_of[candidates] == candidate_groups).nonzero()[0]
        members = candidates[member_indices]

        # Adjacent members share the same previous smaller suffix.
        ends = self.context_end[members]
        run_starts, repeats = find_runs(
            np.concatenate(([True], members[1:] != ends[:-1]))
        )
        run_ends = run_starts + repeats
        prev_smaller = self.previous[members[run_starts]].astype(np.int64)
        tails = ends[run_ends - 1]
        self.context_end[prev_smaller] = tails
        self.previous[tails] = prev_smaller
        self._promote(prev_smaller, repeats)

        remaining_repeats = run_ends.repeat(repeats) - np.arange(len(members))
        slots = ranges(groups, self.size[groups])
        return _ClosedGroups(
            slots,
            members,
            candidate_groups[member_indices],
            remaining_repeats,
            tails.repeat(repeats),
        )

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes whose context was just extended into new groups; those with more repeats rank higher."""
        keys = self.group_of[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, sizes = find_runs(flag_run_starts(keys))
        sources = keys[run_starts] >> 32

        source_starts, split_counts = find_runs(flag_run_starts(sources))
        old_groups = sources[source_starts]
        remaining = self.size[old_groups] - np.add.reduceat(sizes, source_starts)
        self.size[old_groups] = remaining
        self.ending_at[old_groups + np.maximum(remaining - 1, 0)] = old_groups
        self._open(
            (old_groups + remaining - run_starts[source_starts]).repeat(split_counts)
            + run_starts,
            sizes,
            run_starts,
            suffixes[order],
        )

    def _open(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        member_offsets: np.ndarray,
        members: np.ndarray,
    ) -> None:
        self.group_of[members] = groups.repeat(sizes)
        self.size[groups] = self.list_length[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self.list_start[groups] = self.listed + member_offsets
        self.lists[self.listed : self.listed + len(members)] = members
        self.listed += len(members)
