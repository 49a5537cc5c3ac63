"""Quality measures against plain counting over small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from peakline.llm.quality import document_quality
from peakline.llm.suffixes import longest_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_counting(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {
        k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)
    }
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_measures_equal_counting(spark):
    # Invented texts: odd white space, symbols, lines said again, one text twice.
    rng = random.Random(2)
    texts = [None, "", " \n ", "é" * 9, "a b " * 300, "x\n\nx\n x\nx", "  　 ü#"]
    for _ in range(80):
        words = [rng.choice("abcdefgh") + rng.choice(["", "é", "#", "|x"]) for _ in range(rng.randint(1, 90))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t", "\v"]) for w in words))
    texts += texts[-2:]
    table = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string"
    )
    got = {r.doc_id: r for r in document_quality(table).collect()}
    assert [tuple(got[i])[1:7] for i in range(len(texts))] == [by_counting(t) for t in texts]
    assert not any(r.kept and r.base_failed for r in got.values())


def test_one_long_repeat_rejects_a_long_text(spark):
    part = [f"p{i}" for i in range(450)]
    rest = [f"r{i}" for i in range(6000)]
    texts = [" ".join(part + rest + part), " ".join(part[:300] + rest + part[:300])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.longest_repeat, r.base_failed, r.kept) for r in document_quality(table).collect()}
    assert got == {0: (450, False, False), 1: (300, False, True)}


def test_many_symbols_reject_a_text(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" | ".join(words), "### ".join(words), " ".join(words) + " #" * 10, " ".join(words) + " 5% < 10% & more $"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in document_quality(table).collect()}
    assert got == {0: (False, False), 1: (False, False), 2: (False, True), 3: (False, True)}


def test_empty_table_and_null_ids(spark):
    assert document_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    table = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.n_words) for r in document_quality(table).collect()] == [(None, 2)] * 2


def test_longest_repeats_by_comparing_all_pairs():
    rng = np.random.default_rng(4)
    for size in (1, 2, 9, 40):
        text = np.r_[rng.integers(1, 3, size), 0]
        want = [
            max(
                (next(k for k in range(size + 1) if text[i + k] != text[j + k]) for j in range(size) if j != i),
                default=0,
            )
            for i in range(size)
        ]
        assert longest_repeats(text)[:-1].tolist() == want
