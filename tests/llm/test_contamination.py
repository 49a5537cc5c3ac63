"""Benchmark items in documents against a comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from peakline.llm import contamination


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def by_all_windows(texts: list[str | None], items: dict[int, str | None]) -> dict[tuple[int, int], float]:
    split = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    best: dict[tuple[int, int], float] = {}
    for i, text in enumerate(texts):
        words = split(text)
        for item_id, item in items.items():
            own = split(item)
            want = shingles(own)
            for start in range(max(1, len(words) - 4)):
                have = shingles(words[start : start + len(own)])
                either = sum((want | have).values())
                if either and want and (s := sum((want & have).values()) / either) >= 0.8:
                    best[i, item_id] = max(s, best.get((i, item_id), 0))
    return best


@pytest.mark.parametrize("limit", [500_000, 0])
def test_equals_comparing_all_windows(spark, monkeypatch, limit):
    monkeypatch.setattr(contamination, "BROADCAST_SHINGLES", limit)
    # Invented items, put into invented texts whole, edited, cut short, or said twice.
    rng = random.Random(6)
    word = lambda: f"w{rng.randint(0, 3000)}"
    items: dict[int, str | None] = {i: " ".join(word() for _ in range(rng.randint(15, 59))) for i in range(25)}
    items |= {90: None, 91: "", 92: "too few words", 93: "one two three four five", 94: "a b " * 12}
    texts: list[str | None] = [None, "", "one, two. Three four FIVE", "a b " * 40]
    for i in range(60):
        part = items[i % 25].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            rng.choice([lambda: part.pop(0), lambda: part.pop(), lambda: part.__setitem__(rng.randrange(len(part)), word())])()
        before, after = ([word() for _ in range(rng.randint(0, 60))] for _ in range(2))
        texts.append(" ".join(before + part + after).title())
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = contamination.contaminated_documents(docs, bench).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in found}
    assert len(got) == len(found)
    assert got == pytest.approx(by_all_windows(texts, items))


def test_items_whose_words_have_unlike_fingerprints_are_found(spark):
    # Invented items whose SimHashes differ in more than 15 bits once the last of their 15 words is changed.
    items = {i: [f"w{15 * i + k}" for k in range(15)] for i in (4338, 5165, 5228)}
    docs = spark.createDataFrame([(i, " ".join([*w[:-1], "changed"])) for i, w in items.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in contamination.contaminated_documents(docs, bench).collect()}
    assert got == pytest.approx({(i, i): 10 / 12 for i in items})


def test_null_ids_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(None, text), (7, text)], "item_id long, text string")
    got = contamination.contaminated_documents(docs, bench).collect()
    assert sorted(str(r.item_id) for r in got) == ["7", "None"]
    assert contamination.contaminated_documents(docs, bench.limit(0)).count() == 0
    assert contamination.contaminated_documents(docs.limit(0), bench).count() == 0
