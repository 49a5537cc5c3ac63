"""Spelling variants: words that are one typing error apart from a much more frequent one.

Words one error apart are found without comparing all pairs. The shorter word gives two chunks, its
halves, and an error spoils only one of them. The longer word gives the positional grams that can be
such a half, at the same place or one further. Words that meet in a chunk are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.llm.rows import checkpointed
from peakline.llm.words import Texts, Words, chunks, hash_spans, split_words

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_ONE = np.arange(256) == 1


def letter_runs(texts: Texts) -> Words:
    """Maximal runs of a-z, A-Z and the characters from U+00C0 to U+00FF, whose two bytes begin with C3."""
    lead = texts.data == 0xC3
    inside = _LETTER[texts.data] | lead
    inside[1:] |= lead[:-1]
    return split_words(Texts(inside.view(np.uint8), texts.offsets), _IS_ONE)


def code_points(texts: Texts) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)]


def _count(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, "text"):
            texts = texts.lowered()
            runs, before = letter_runs(texts), code_points(texts)
            long_ = before[runs.end] - before[runs.start] >= min_length
            start, end = runs.start[long_], runs.end[long_]
            _, at, n = np.unique(hash_spans(texts.data, start, end), return_index=True, return_counts=True)
            data = texts.data.tobytes()
            words = [data[a:b] for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))], names=["word", "n"]
            )

    return run


def word_counts(documents: DataFrame, min_length: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` characters stands in the texts.

    Words are runs of Latin letters, with A-Z in lower case. A null text has none.
    """
    texts = documents.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(_count(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunk(length: Column, second: int, place: Column, word: str = "word") -> Column:
    """What a word holds where a word of ``length`` characters has its first or second half."""
    half = F.ceil(length / 2).cast("int")
    size = length - half if second else half
    start = place + (half if second else 0)
    return F.struct(length.alias("length"), F.lit(second).alias("second"), F.col(word).substr(start + 1, size).alias("gram"))


def _letters() -> Column:
    """The set of a word's characters as bits; one error adds one bit and takes one away at most."""
    one = F.lit(1).cast("long")
    return F.aggregate(
        F.split("word", ""),
        F.lit(0).cast("long"),
        lambda bits, c: bits.bitwiseOR(F.call_function("shiftleft", one, F.ascii(c) % 64)),
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of different words one inserted, deleted or replaced character apart.

    words: (word, n), each word once and at least two characters long. Every pair comes in both directions.
    """
    length = F.char_length("word")
    same, next_ = F.lit(0), F.lit(1)
    words = words.withColumn("letters", _letters())
    halves = words.select(
        "word", "n", "letters", F.explode(F.array(*(_chunk(length, k, same) for k in (0, 1)))).alias("chunk")
    )
    grams = F.array(
        *(_chunk(length, k, same) for k in (0, 1)),
        *(_chunk(length - 1, k, shift) for k in (0, 1) for shift in (same, next_)),
    )
    others = words.select(
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.col("letters").alias("other_letters"),
        F.explode(grams).alias("chunk"),
    )
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2
    once = (F.char_length("word") < F.char_length("other")) | (F.col("word") < F.col("other"))
    one_error = F.levenshtein("word", "other", 1) == 1
    pairs = halves.join(others, "chunk").filter(alike & once & one_error).select("word", "n", "other", "other_n").distinct()
    both = F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of (word, n).

    ``form`` is the most frequent of the words one error apart, the first in code-point order among equals,
    if it is at least ``ratio`` (2 or more) times as frequent; else null. ``root`` is the last form reached from
    the word. As counts grow from form to form, there are few steps; each round doubles how far a word looks.
    """
    words = checkpointed(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    forms = checkpointed(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        looked = checkpointed(roots.join(further, "root", "left"))
        roots = looked.select("word", F.coalesce("next", "root").alias("root"))
        if looked.filter("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(documents: DataFrame, min_count: int = 3) -> DataFrame:
    """``spelling_variants`` of the words of five characters or more that the texts hold ``min_count`` times.

    Repeated rows count each; texts without such words and empty tables give no rows.
    """
    return spelling_variants(word_counts(documents).filter(F.col("n") >= min_count))
