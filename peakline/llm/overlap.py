"""Search for sets that share at least so many members with a query (T-occurrence search).

An inverted list holds, for one member, the sets it is in. A set that shares T members with the
query is in T of the query's lists. DivideSkip keeps the L longest lists aside: merging the short
ones finds every set that is in T - L of them, and only for those the long lists are probed by
binary search. Where most sets are found, as among near copies, the long lists are merged too,
because that takes fewer steps. A merge counts how often each set occurs in the lists.
"""

from __future__ import annotations

from math import log2

import numpy as np

#: Weight of a probe against a merge step; it sets how many lists are probed, not what is found.
PROBE_COST = 0.02
#: Entries of lists that are merged at once.
MERGED_AT_ONCE = 1 << 22


class InvertedLists:
    """Inverted lists over sets given as arrays of distinct numbers."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        members = np.concatenate(sets)
        order = np.argsort(members, kind="stable")
        members = members[order]
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.members, self.begin, length = np.unique(members, return_index=True, return_counts=True)
        self.end = self.begin + length
        # Ascending over all lists, so that one binary search probes many lists.
        self.entries = np.repeat(np.arange(len(self.members)) * len(sets), length) + self.holders

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose Jaccard similarity with the query is at least ``percent`` / 100."""
        least = -(-percent * len(query) // 100)  # shared members that any such set has
        at = np.minimum(np.searchsorted(self.members, query), len(self.members) - 1)
        at = at[self.members[at] == query]
        if len(at) < max(least, 1):
            return np.zeros(0, np.int64)
        length = self.end[at] - self.begin[at]
        order = np.argsort(length)
        at, length = at[order], length[order]
        n_long = int(least / (PROBE_COST * log2(length[-1] + 1) + 1)) if length[-1] > 1 else 0
        n_long = min(n_long, least - 1)
        short, long = at[: len(at) - n_long], at[len(at) - n_long :]
        counts = self._merge(short)
        found = np.flatnonzero(counts >= least - n_long)
        if len(found) * n_long * log2(len(self.entries) + 1) < length[len(short) :].sum():
            probes = (long[:, None] * len(self.sets) + found).ravel()
            place = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            counts = counts[found] + (self.entries[place] == probes).reshape(n_long, len(found)).sum(axis=0)
        else:
            counts = (counts + self._merge(long))[found]
        return found[100 * counts >= percent * (len(query) + self.sizes[found] - counts)]

    def _merge(self, lists: np.ndarray) -> np.ndarray:
        """In how many of the lists each set is."""
        counts = np.zeros(len(self.sets), np.int64)
        held, size = [], 0
        for begin, end in zip(self.begin[lists].tolist(), self.end[lists].tolist(), strict=True):
            held.append(self.holders[begin:end])
            size += end - begin
            if size >= MERGED_AT_ONCE:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
                held, size = [], 0
        return counts + np.bincount(np.concatenate(held), minlength=len(counts)) if held else counts


def linked_groups(sets: list[np.ndarray], percent: int, queries: list[int] | None = None) -> np.ndarray:
    """For each set the first one that links lead to.

    With ``queries``, only those are searched for. Else searches go on until every link is either
    found or between sets that are connected anyway: after the first search, only sets outside
    the first set's group are searched for.
    """
    lists = InvertedLists(sets)
    group = np.arange(len(sets))
    for i in range(len(sets)) if queries is None else queries:
        if queries is None and i and group[i] == 0:
            continue
        joined = np.unique(group[np.append(lists.search(sets[i], percent), i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group
