"""Quality rules for documents, led by how much of a text repeats itself.

Repeats are read off a suffix array of the words: the longest common prefixes of neighbouring
suffixes give every maximal repeated string, and the union of those strings' places is the
repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.llm.rows import id_type, keyed_texts
from peakline.llm.suffixes import covered, dense_symbols, longest_repeats
from peakline.llm.words import Texts, Words, chunks, hash_spans, mix, split_words

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """What a document may have and still be kept.

    Word repeats count from ``repeat_words`` words on, long ones from ``long_repeat_words``. ``symbol_percent`` is
    the most symbols for a hundred words: a text with more is decorated word by word, or a list of links.
    """

    least_words: int = 10
    repeat_words: int = 5
    repeat_percent: int = 20
    long_repeat_words: int = 25
    long_repeat_percent: int = 15
    longest_repeat: int = 400
    symbol_percent: int = 10


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values in each slice offsets[i]:offsets[i + 1]."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(texts: Texts, words: Words) -> np.ndarray:
    """Longest repeat within the same text from each word on."""
    n = len(words.first) - 1
    if not len(words.start):
        return np.zeros(0, np.int64)
    hashes = hash_spans(texts.data, words.start, words.end)
    own = mix(hashes + mix(words.rows.astype(np.uint64) + np.uint64(1)))
    # An end mark follows each text's last word.
    ends = words.first[1:] + np.arange(n)
    symbols = np.empty(len(own) + n, np.int64)
    symbols[ends] = np.arange(n)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = dense_symbols(own, n)
    return longest_repeats(symbols)[inside]


def _measure(limits: Limits):
    symbol = np.zeros(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text"):
            words = split_words(texts)
            repeats = _repeats(texts, words)
            heads = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]
            duplicates = []
            for i in range(rows.num_rows):
                lines = [x for x in texts.text(i).split(b"\n") if x.strip()]
                duplicates.append(len(lines) - len(set(lines)))
            longest = np.zeros(rows.num_rows, np.int64)
            np.maximum.at(longest, words.rows, repeats)
            columns = [
                np.diff(words.first),
                _sums(heads[words.end] - heads[words.start], words.first),
                _sums(symbol[texts.data], texts.offsets),
                np.array(duplicates, np.int64),
                _sums(covered(repeats, limits.repeat_words), words.first),
                _sums(covered(repeats, limits.long_repeat_words), words.first),
                longest,
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("version"), *(pa.array(x.astype(np.int64)) for x in columns)],
                names=["doc_id", "version", *MEASURES],
            )

    return run


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def quality_report(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits()
) -> DataFrame:
    """Measures and verdict for each document.

    ``base_failed``: too few words, or too many of them in strings of ``repeat_words`` words that
    occur twice or more in the text. ``kept`` also asks that long repeats cover little of the
    text, that none is longer than ``longest_repeat`` words, and that symbols are few. A null or empty text has no words and fails;
    repeated rows each get a row; an empty table gives no rows.
    """
    texts = keyed_texts(documents, id_col, text_col)
    measured = texts.mapInArrow(
        _measure(limits), f"doc_id {id_type(texts)}, version long, " + ", ".join(f"{x} long" for x in MEASURES)
    )
    failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * F.col("n_words")
    )
    repetitive = (F.col("longest_repeat") > limits.longest_repeat) | (
        100 * F.col("n_long_repeat_words") > limits.long_repeat_percent * F.col("n_words")
    )
    decorated = 100 * F.col("n_symbols") > limits.symbol_percent * F.col("n_words")
    return measured.select(
        "doc_id",
        *MEASURES[:5],
        failed.alias("base_failed"),
        (~failed & ~repetitive & ~decorated).alias("kept"),
        *MEASURES[5:],
        "version",
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """``quality_report`` with the default limits."""
    return quality_report(documents).drop("version")
