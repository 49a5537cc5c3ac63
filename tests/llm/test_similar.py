"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from peakline.llm import similar
from peakline.llm.overlap import InvertedLists, linked_groups
from peakline.operators import components
from peakline.operators.components import connected_components

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def by_all_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def made_up_texts() -> list[str | None]:
    """Invented texts in families of light edits, which also drift from copy to copy."""
    rng = random.Random(9)
    texts: list[str | None] = [None, "", " \t", "a", "A", "b a", "a b c", "a b c d", "x " * 50]
    for _ in range(12):
        text = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([7, 12, 60, 150, 150]))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text).upper() if rng.random() < 0.2 else " ".join(text))
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = f"n{rng.randint(0, 10**6)}"
    return texts


@pytest.mark.parametrize("part", [2_000, 2])
def test_equals_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(similar, "PART_SETS", part)
    texts = made_up_texts()
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, set string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(table).collect()}
    assert [got[i] for i in range(len(texts))] == by_all_pairs(texts)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (3, None), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r)[1:] for r in similar.similar_documents(table).collect())
    assert got == [(0, 3), (0, 3), (1, 3), (1, 3), (1, 3)]
    assert similar.similar_documents(table.limit(0)).count() == 0


def test_search_finds_all_sets_above_the_threshold():
    rng = np.random.default_rng(8)
    base = rng.permutation(300)[:60]
    sets = [np.unique(np.r_[rng.permutation(base)[: rng.integers(40, 61)], rng.integers(0, 300, rng.integers(0, 12))]) for _ in range(80)]
    lists = InvertedLists(sets)
    for percent in (60, 85):
        for query in sets[:30]:
            want = [
                i for i, s in enumerate(sets)
                if 100 * len(np.intersect1d(s, query)) >= percent * len(np.union1d(s, query))
            ]
            assert lists.search(query, percent).tolist() == want


def test_a_large_group_of_loosely_similar_sets_takes_seconds():
    """Made-up sets that share half of their members, so that each is searched for and none is linked."""
    rng = np.random.default_rng(5)
    base = rng.permutation(10**6)[:400]
    sets = [np.r_[rng.permutation(base)[:200], 10**7 + 40 * i + np.arange(40)] for i in range(1_500)]
    began = time.process_time()
    assert linked_groups(sets, 85).tolist() == list(range(len(sets)))
    assert time.process_time() - began < 15


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "checkpointed", lambda df: written.append(df) or df.localCheckpoint())
    edges = spark.createDataFrame([(1, 2), (1, 3), (5, 4), (3, 1)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert len(written) == 1


def test_components_of_paths_stars_and_pairs(spark):
    rng = random.Random(1)
    path = list(range(100, 140))
    rng.shuffle(path)
    edges = [*zip(path, path[1:], strict=False), *((7, i) for i in range(8, 30)), (3, 2), (5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    want = {i: 100 for i in path} | {i: 7 for i in range(7, 30)} | {2: 2, 3: 2}
    assert got == want


def test_keys_grow_as_the_threshold_falls():
    assert [similar.key_count(p) for p in (85, 80)] == [40, 62]
    for percent in (60, 80, 85, 95):
        assert (1 - (percent / 100) ** similar.VALUES_PER_KEY) ** similar.key_count(percent) <= similar.MISSED
    assert similar.key_count(100) > 0
