"""Stupid-backoff scores of documents under the language model of the corpus itself.

The score of a word after the words before it is its relative frequency there. If that n-gram is not
seen, it is the score after one word less, times a factor, down to the word's own relative frequency.
Counts leave out the scored document, so its own rare phrases do not vouch for it.

The count tables are partitioned by n-gram hash. Documents are gathered in blocks. A block asks for
each of its distinct n-grams once and says how often it has it; the tables add up what all blocks
have and answer each of them. So even the most frequent n-gram is one number per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.llm.rows import id_type, keyed_texts
from peakline.llm.words import hash_runs, hash_spans, run_starts, split_words, texts_of

#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20
#: Factor for each word of context given up because the longer n-gram is not seen anywhere else.
BACKOFF = 0.4


def _grams(table: pa.Table, order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For n-grams from single words up, their hashes and the places of their last words; and word offsets."""
    texts = texts_of(table.column("text")).lowered()
    words = split_words(texts)
    single = hash_spans(texts.data, words.start, words.end)
    hashes, ends = [single], [np.arange(len(single))]
    for n in range(2, order + 1):
        starts = run_starts(words.first, n)
        hashes.append(hash_runs(single, n)[starts])
        ends.append(starts + n - 1)
    return hashes, ends, words.first


def _ordered(table: pa.Table) -> pa.Table:
    """Rows in an order that does not depend on how they came."""
    return table.sort_by([("version", "ascending"), ("doc_id", "ascending")])


def _distinct(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block in the order of their hashes, and their counts."""
    every = np.concatenate(hashes)
    every.sort()
    fresh = np.flatnonzero(np.r_[np.ones(len(every[:1]), bool), every[1:] != every[:-1]])
    return every[fresh], np.diff(fresh, append=len(every)).astype(np.uint32)


def _numbers(grams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the distinct ones; sorted first, as that is faster to look up."""
    order = np.argsort(hashes)
    out = np.empty(len(hashes), np.int64)
    out[order] = np.searchsorted(grams, hashes[order])
    return out


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Ranges of hashes, so that sorted hashes of a bucket lie close together."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers with all their lowest bytes first, then all their second bytes and so on, compressed."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _ask(buckets: int, order: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        grams, counts = _distinct(_grams(rows, order)[0])
        # Only buckets with n-grams of this block get a row, so rows never outgrow the n-grams.
        asked, begin = np.unique(_bucket(grams, buckets), return_index=True)
        parts = [slice(a, b) for a, b in zip(begin, [*begin[1:], len(grams)], strict=True)]
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(asked), pa.int64()),
                "bucket": pa.array(asked, pa.int64()),
                "n": pa.array([p.stop - p.start for p in parts], pa.int64()),
                "grams": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                "counts": pa.array([_packed(counts[p]) for p in parts], pa.binary()),
            }
        )

    return run


def _answer(rows: pa.Table) -> pa.Table:
    sizes = rows.column("n").to_pylist()
    unpacked = lambda name: [_unpacked(x, n) for x, n in zip(rows.column(name).to_pylist(), sizes, strict=True)]
    grams = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in unpacked("grams")])
    _, which = np.unique(grams, return_inverse=True)
    total = np.bincount(which, np.concatenate(unpacked("counts")))[which]
    ends = np.cumsum([0, *sizes])
    packed = [_packed(total[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
    return pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "totals": pa.array(packed, pa.binary())})


def _own_counts(which: np.ndarray, counts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How often each row has each of its n-grams, given by number; ``counts`` are those of the block."""
    own = np.ones(len(which), np.int64)
    often = np.flatnonzero(counts[which] > 1)
    _, same, n = np.unique(which[often] * (row.max(initial=0) + 1) + row[often], return_inverse=True, return_counts=True)
    own[often] = n[same]
    return own


def _score(buckets: int, order: int, n_words: int):
    def run(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        hashes, ends, first = _grams(rows, order)
        grams, counts = _distinct(hashes)
        bucket = _bucket(grams, buckets)
        numbers = answers.column("bucket").to_numpy()
        begin, end = (np.searchsorted(bucket, numbers, side) for side in ("left", "right"))
        totals = np.zeros(len(grams), np.int64)
        for a, b, packed in zip(begin, end, answers.column("totals").to_pylist(), strict=True):
            totals[a:b] = _unpacked(packed, b - a)
        size = np.diff(first)
        row = np.repeat(np.arange(len(size)), size)
        rest = np.maximum(n_words - size, 1)[row]
        seen_pairs = np.zeros(len(row), bool)
        for n, at in enumerate(ends, 1):
            own = _numbers(grams, hashes[n - 1])
            others = np.zeros(len(row), np.int64)
            others[at] = totals[own] - _own_counts(own, counts, row[at])
            if n == 1:
                # A word that no other document has counts as half a word.
                logs = np.log(np.maximum(others, 0.5) / rest)
            else:
                seen = others[at] > 0
                found = np.log(np.maximum(others[at], 1) / np.maximum(before[at - 1], 1))
                logs[at] = np.where(seen, found, logs[at] + np.log(BACKOFF))
            if n == 2:
                seen_pairs = others > 0
            before = others
        total = np.r_[0.0, np.cumsum(logs)]
        hits = np.r_[0, np.cumsum(seen_pairs)]
        return pa.table(
            {
                "doc_id": rows.column("doc_id"),
                "n_words": pa.array(size.astype(np.int64)),
                "n_seen_pairs": pa.array((hits[first[1:]] - hits[first[:-1]]).astype(np.int64)),
                "log_score": pa.array(total[first[1:]] - total[first[:-1]]),
            }
        )

    return run


def language_model_scores(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3
) -> DataFrame:
    """(doc_id, n_words, n_seen_pairs, log_score, mean_log_score) for each document.

    Words are runs of anything but ASCII white space, with A-Z in lower case. ``order`` is the number
    of words in the longest n-grams counted, so a word is judged after up to ``order - 1`` others.
    ``n_seen_pairs`` counts words that follow the one before them in another document too. A null or blank text
    has no words, a score of 0 and a null mean. Repeated rows are documents of their own; an
    empty table gives no rows.
    """
    texts = keyed_texts(documents, id_col, text_col)
    size = texts.agg(
        F.sum(F.octet_length("text")),
        F.sum(F.size(F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != ""))),
    ).first()
    blocks = max(1, -(-(size[0] or 0) // BLOCK_BYTES))
    # Even rows with equal ids and texts spread over the blocks.
    spread = F.pmod(F.xxhash64("doc_id", "version"), F.lit(blocks))
    texts = texts.withColumn("block", spread)
    asked = texts.groupBy("block").applyInArrow(
        _ask(blocks, order), "block long, bucket long, n long, grams binary, counts binary"
    )
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block long, bucket long, totals binary")
    scored = (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(blocks, order, size[1] or 0), f"doc_id {id_type(texts)}, n_words long, n_seen_pairs long, log_score double"
        )
    )
    return scored.withColumn("mean_log_score", F.expr("try_divide(log_score, n_words)"))
