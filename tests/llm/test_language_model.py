"""Backoff scores against the formula over plain counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from peakline.llm import language_model


def by_formula(texts: list[str | None], order: int) -> list[float]:
    docs = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    grams = lambda d: Counter(tuple(d[i : i + n]) for n in range(1, order + 1) for i in range(len(d) - n + 1))
    every, total, out = sum(map(grams, docs), Counter()), sum(map(len, docs)), []
    for d in docs:
        others, score = every - grams(d), 0.0
        for i in range(len(d)):
            factor = 1.0
            for start in range(max(0, i - order + 1), i):
                if both := others[tuple(d[start : i + 1])]:
                    score += math.log(factor * both / others[tuple(d[start:i])])
                    break
                factor *= 0.4
            else:
                score += math.log(factor * max(others[d[i],], 0.5) / max(total - len(d), 1))
        out.append(score)
    return out


@pytest.mark.parametrize(("size", "order"), [(12 << 20, 2), (300, 2), (12 << 20, 3), (300, 3), (300, 5), (300, 1)])
def test_equals_the_formula(spark, monkeypatch, size, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "solo", " \n"]
    texts += [" ".join(rng.choice("aAbcdé") * rng.randint(1, 3) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += texts[-2:]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    got = {r.doc_id: r.log_score for r in language_model.language_model_scores(table, order=order).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(by_formula(texts, order))


def test_garbled_text_of_common_pairs_scores_lower(spark):
    # Invented sentences; the last two texts are made of pairs that occur, but only the first of them of runs that do.
    texts = ["a b c d"] * 5 + ["x b y d"] * 5 + ["a b c d", "a b y d"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.language_model_scores(table).collect()}
    assert got[10].n_seen_pairs == got[11].n_seen_pairs == 3
    assert got[10].log_score > got[11].log_score + 1


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = language_model.language_model_scores(table).collect()
    assert sorted(r.n_words for r in rows) == [0, 2, 2]
    assert language_model.language_model_scores(table.limit(0)).count() == 0
