"""Suffix arrays by prefix doubling, and the longest repeats they show."""

from __future__ import annotations

import numpy as np


def dense_symbols(values: np.ndarray, n_ends: int) -> np.ndarray:
    """Numbers for hashed symbols from n_ends on; smaller numbers are left for end marks."""
    return np.unique(values, return_inverse=True)[1].astype(np.int64) + n_ends


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array, and for each k the ranks of all suffixes by their first 2**k symbols.

    Every text must end in a symbol that occurs only once, so that no comparison runs past it.
    Each round sorts only suffixes that are not yet told apart.
    """
    order = np.argsort(symbols, kind="stable")
    sorted_ = symbols[order]
    fresh = np.r_[True, sorted_[1:] != sorted_[:-1]]
    rank = np.empty(len(symbols), np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    todo = order[~(fresh & np.r_[fresh[1:], True])]
    ranks, step = [rank], 1
    while len(todo):
        key = rank[todo].astype(np.int64) << 32 | rank[todo + step]
        order = np.argsort(key)
        todo, key = todo[order], key[order]
        old, place = key >> 32, np.arange(len(key))
        fresh = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(fresh, place, 0))
        before = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
        rank = rank.copy()
        rank[todo] = old + group - before
        ranks.append(rank)
        todo = todo[~(fresh & np.r_[fresh[1:], True])]
        step *= 2
    out = np.empty(len(symbols), np.int32)
    out[rank] = np.arange(len(symbols))
    return out, ranks


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string from there that also starts elsewhere.

    That is the larger of the suffix's common prefixes with its two neighbours in the suffix
    array; the prefixes are measured by the stored ranks, longest power of two first.
    """
    array, ranks = suffix_array(symbols)
    out = np.zeros(len(symbols) + 1, np.int64)
    near = np.flatnonzero(ranks[0][array[1:]] == ranks[0][array[:-1]])
    left, right = array[near].astype(np.int64), array[near + 1].astype(np.int64)
    common = np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        same = ranks[k][left + common] == ranks[k][right + common]
        common += same.astype(np.int64) << k
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out[:-1]


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Positions within a repeat of at least ``least`` symbols."""
    start = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + lengths[start], -1)
    return np.cumsum(change[:-1]) > 0
