"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from peakline.llm import passages
from peakline.llm.fm_index import repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_counting(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {
            k
            for i in range(len(w) - window + 1)
            if seen[tuple(w[i : i + window])] > 1
            for k in range(i, i + window)
        }
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up_texts(seed: int, count: int) -> list[str | None]:
    """Invented texts with shared passages, copies, periods and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "c d", "longer-than-eight", "e", "f", " ", "g."])
    shared = [[word() for _ in range(rng.choice([34, 35, 36, 60, 90]))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "x y " * 60]
    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 50))]
            if rng.random() < 0.5:
                passage = rng.choice(shared)
                parts += passage[rng.randint(0, 5) :]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return texts + texts[-3:]


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_equals_counting_all_windows(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = made_up_texts(5, 60)
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, version string, spans int")
    got = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passage_report(table).collect()}
    assert [got[i] for i in range(len(texts))] == by_counting(texts, 35)


def test_repeated_rows_and_null_ids_are_rows_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, text), (1, None), (1, "short text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = passages.remove_repeated_passages(table).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == [
        ("1", 0, 0, ""), ("1", 2, 0, "short text"), ("None", 40, 40, ""), ("None", 40, 40, ""),
    ]


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert passages.repeated_passage_report(table).collect() == []


def test_index_finds_repeats_within_and_across_texts():
    rng = np.random.default_rng(3)
    for window in (3, 5):
        texts = [rng.integers(1, 4, rng.integers(1, 30)).astype(np.uint64) for _ in range(12)]
        weights = rng.integers(1, 3, len(texts))
        seen = Counter()
        for t, n in zip(texts, weights, strict=True):
            for i in range(len(t) - window + 1):
                seen[t[i : i + window].tobytes()] += n
        want = {
            (k, p)
            for k, t in enumerate(texts)
            for i in range(len(t) - window + 1)
            if seen[t[i : i + window].tobytes()] > 1
            for p in range(i, i + window)
        }
        row, begin, end = repeated_spans(texts, weights, window)
        got = {(k, p) for k, b, e in zip(row, begin, end, strict=True) for p in range(b, e)}
        assert got == want
