"""Words of whole texts, found and hashed for a batch of rows at once.

Spark hands tasks Arrow batches, in which the texts of a string column lie one after another in
a single UTF-8 buffer. The functions here work on that buffer with numpy, so no Python loop runs
over words. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text is handled alone.
CHUNK_BYTES = 4 << 20

_LONG_WORD = 512
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _byte_table(inside: bool, listed: bytes) -> np.ndarray:
    table = np.full(256, not inside)
    table[np.frombuffer(listed, np.uint8)] = inside
    return table


#: Word characters: everything but ASCII white space.
NOT_SPACE = _byte_table(False, b" \t\n\v\f\r")
#: Word characters: ASCII digits and lower-case letters, and everything beyond ASCII.
ALPHANUMERIC = _byte_table(True, b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Texts:
    """Texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of row i."""

    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


@dataclass
class Words:
    """Words of a batch in text order; row i has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Bytes and offsets of a string column; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(
    batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches whose texts hold about ``size`` bytes, each with its texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            piece = batch.slice(begin, end - begin)
            yield piece, texts_of(piece.column(column))


def split_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of word bytes within each text."""
    inside = word_bytes[texts.data]
    bounds = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] = inside[bounds]
    ends[:-1] &= ~inside[1:]
    ends[bounds - 1] = inside[bounds - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * _B
    x ^= x >> np.uint64(29)
    x *= _A
    return x ^ (x >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, the same in every process."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = end - start
    out = mix((eight[start] & _KEEP[np.minimum(left, 8)]) + left.astype(np.uint64) * _A)
    for i in np.flatnonzero(left > _LONG_WORD):
        digest = blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    rest = np.flatnonzero((left > 8) & (left <= _LONG_WORD))
    done = 8
    while len(rest):
        more = eight[start[rest] + done] & _KEEP[np.minimum(left[rest] - done, 8)]
        out[rest] = mix(out[rest] * _A + more)
        done += 8
        rest = rest[left[rest] > done]
    return out


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; one for each position with n values left."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * _A + hashes[k : k + count])
    return out


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions from which n words of the same row follow, given the rows' word offsets."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)
