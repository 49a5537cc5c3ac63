"""Protein groups against a choice of one group after another, on made-up accessions."""

from __future__ import annotations

import random

from peakline.plans import proteins


def one_after_another(holds: dict[str, set[str]]) -> set[tuple]:
    groups: dict[frozenset, list[str]] = {}
    for accession, peptides in holds.items():
        groups.setdefault(frozenset(peptides), []).append(accession)
    named = {min(names): (sorted(names), peptides) for peptides, names in groups.items()}
    explained, left = dict.fromkeys(named, 0), set().union(*holds.values())
    while left:
        best = min(named, key=lambda g: (-len(named[g][1] & left), g))
        explained[best] = len(named[best][1] & left)
        left -= named[best][1]
    cluster = {g: g for g in named}
    for _ in named:
        cluster = {g: min(cluster[h] for h in named if named[g][1] & named[h][1]) for g in named}
    return {(g, tuple(names), cluster[g], len(peptides), explained[g] > 0, explained[g])
            for g, (names, peptides) in named.items()}


def test_groups_equal_a_plain_choice(spark):
    rng = random.Random(7)
    rows, holds = [], {}
    for i in range(160):
        base = 5 * (i // 8)
        peptides = {f"pep{base + rng.randint(0, 11)}" for _ in range(rng.randint(1, 6))}
        for peptide in peptides:
            other = f"acc{rng.randint(0, 159)}"
            rows.append((peptide, rng.choice((f"acc{i}", f" acc{i};{other} ", f";acc{i}; ;"))))
            for name in rows[-1][1].split(";"):
                if name.strip():
                    holds.setdefault(name.strip(), set()).add(peptide)
    rows += [(None, "acc1"), ("pep1", None), ("pep1", " ; ")]
    table = spark.createDataFrame(rows + rows[:20], "peptide string, protein string")
    found = {(r.protein_group, tuple(r.accessions), *tuple(r)[2:]) for r in proteins.protein_groups(table).collect()}
    assert found == one_after_another(holds)


def test_empty_table(spark):
    assert proteins.protein_groups(spark.createDataFrame([], "peptide string, protein string")).count() == 0
