"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from peakline.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_error(w, v)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, form, root, counts[w], len(near[w]), counts.get(form)))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    # Made-up words of few letters, so that many are alike and counts tie.
    rng = random.Random(3)
    counts = {"".join(rng.choices("abéÿ", k=rng.randint(5, 7))): rng.choice((1, 2, 3, 4, 8, 9, 40)) for _ in range(900)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == brute_force(counts)


def test_a_chain_of_variants_ends_at_its_last_word(spark):
    chain = ["aaaaaaa"[:i] + "bbbbbbb"[i:] for i in range(8)]
    words = spark.createDataFrame([(w, 3**i) for i, w in enumerate(chain)], "word string, n long")
    rows = {r.word: r for r in spelling.spelling_variants(words).collect()}
    assert {r.root for r in rows.values()} == {chain[-1]}
    assert rows[chain[2]].form == chain[3] and rows[chain[-1]].form is None


def test_words_are_counted_in_whole_texts(spark):
    # Odd texts, made up for the test.
    texts = [None, "", "Straße STRASSE straße×÷ É", "naïve-Naïveānaïve x1hello2hello", "日本hello語 " + "HelLo " * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    expected: Counter = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            expected[word] += len(word) >= 5
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in expected.items() if n}
    variants = spelling.document_spelling_variants(docs.union(docs))
    assert {r.word for r in variants.collect()} == {w for w, n in got.items() if 2 * n >= 3}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.document_spelling_variants(empty).count() == 0
