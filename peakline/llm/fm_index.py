"""An FM-index over integer symbols, searched for many patterns at once.

The Burrows-Wheeler transform of the text lies in a wavelet matrix of packed bits: one bit per
symbol and level, plus a count for every 64 bits. Backward search takes one step for all patterns
together, so numpy does the work.
"""

from __future__ import annotations

import numpy as np

from peakline.llm.suffixes import suffix_array


class BitVector:
    """Packed bits with constant-time rank."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.r_[0, ones[:-1]].astype(np.int32)
        self.zeros = int(len(bits) - ones[-1])

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        at = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & below)


class FMIndex:
    """Index of texts, each closed by an end mark of its own; symbols below n_ends are such marks.

    weight: how often the text at each position counts.
    """

    def __init__(self, symbols: np.ndarray, n_ends: int, weight: np.ndarray) -> None:
        array, _ = suffix_array(symbols)
        self.weight = np.r_[0, np.cumsum(weight[array])]
        self.size = len(symbols)
        # End marks are never searched for, so one symbol stands for all of them.
        letters = np.maximum(symbols - n_ends + 1, 0)
        row = letters[array - 1]
        self.smaller = np.searchsorted(letters[array], np.arange(int(letters.max()) + 2))
        self.levels: list[tuple[int, BitVector]] = []
        for shift in range(int(letters.max()).bit_length() - 1, -1, -1):
            bit = (row >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bit)))
            row = np.concatenate([row[~bit], row[bit]])
        every = np.arange(len(self.smaller))
        self.origin = self._descend(np.zeros(len(every), np.int64), every)

    def _descend(self, i: np.ndarray, letter: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.rank(i)
            i = np.where(letter >> shift & 1, bits.zeros + ones, i - ones)
        return i

    def extend(
        self, low: np.ndarray, high: np.ndarray, letter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns, each with one letter put before it."""
        at = self._descend(np.concatenate([low, high]), np.concatenate([letter, letter]))
        shift = self.smaller[letter] - self.origin[letter]
        return at[: len(low)] + shift, at[len(low) :] + shift

    def occurrences(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Weighted number of places of each pattern."""
        return self.weight[high] - self.weight[low]


def match_backward(
    index: FMIndex, letters: np.ndarray, start: np.ndarray, end: np.ndarray, least: int = 2
) -> np.ndarray:
    """For each pattern letters[start:end], where its longest suffix begins that occurs often enough."""
    low, high = np.zeros(len(start), np.int64), np.full(len(start), index.size, np.int64)
    at, live = end.copy(), np.flatnonzero(end > start)
    while len(live):
        low[live], high[live] = index.extend(low[live], high[live], letters[at[live] - 1])
        live = live[index.occurrences(low[live], high[live]) >= least]
        at[live] -= 1
        live = live[at[live] > start[live]]
    return at


def repeated_spans(
    texts: list[np.ndarray], weights: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end) of spans whose every ``window`` symbols occur twice or more in all.

    A text of weight n counts n times. First each whole text is matched from its end. Where that
    fails, its windows are tried from the left; a window that fails at some symbol rules out all
    windows that hold the rest from that symbol on, so the search goes on behind it.
    """
    size = np.array([len(t) for t in texts])
    end = np.cumsum(size + 1) - 1
    start = end - size
    n = len(texts)
    values = np.concatenate([np.r_[t, np.uint64(0)] for t in texts])
    symbols = np.unique(values, return_inverse=True)[1] + n
    symbols[end] = np.arange(n)
    letters = np.maximum(symbols - n + 1, 0)
    index = FMIndex(symbols, n, np.repeat(weights, size + 1))
    first = match_backward(index, letters, start, end)
    whole = np.flatnonzero(end - first >= window)
    found = [(whole, first[whole], end[whole])]
    live, at = np.flatnonzero(first > start), start.copy()
    live = live[size[live] >= window]
    while len(live):
        reached = match_backward(index, letters, at[live], at[live] + window)
        hit = reached == at[live]
        found.append((live[hit], at[live[hit]], at[live[hit]] + window))
        at[live] = np.where(hit, at[live] + 1, reached)
        live = live[(at[live] + window <= end[live]) & (at[live] < first[live])]
    text, begin, stop = (np.concatenate(x) for x in zip(*found, strict=True))
    return text, begin - start[text], stop - start[text]
