"""Removal of repeated runs of lines."""

from __future__ import annotations

import random

from peakline.llm.line_chunks import deduplicated_lines


def test_later_copies_go_and_the_first_stays(spark):
    rng = random.Random(3)
    line = lambda: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(6))
    block = [line() for _ in range(40)]
    texts = ["\n".join([line(), line(), *block, line()]), "\n".join([line(), *block, line(), line()])]
    texts += ["\n".join(block), None, "", "one line", "one line", "\n\n\n", "a\n\nb\n"]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in deduplicated_lines(table).collect()}
    assert got[0].text == texts[0] and got[0].n_removed == 0
    for i in (1, 2):
        left = got[i].text.split("\n")
        assert not set(left) & set(block)
        assert set(texts[i].split("\n")) - set(block) <= set(left)
    assert [got[i].text for i in range(3, len(texts))] == [t or "" for t in texts[3:]]


def by_hand(texts: list[str]) -> list[str]:
    """Every line goes that is in a pair of neighbours which stands earlier too, apart from itself."""
    first: dict[tuple[str, str], tuple[int, int]] = {}
    out = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:], strict=False)):
            doc, at = first.setdefault(pair, (i, k))
            if doc < i or at + 1 < k:
                gone |= {k, k + 1}
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_runs_of_any_length_go_as_a_whole(spark):
    # Invented lines, few enough that runs of two and more occur again among others, and within a text.
    rng = random.Random(5)
    texts = ["\n".join(f"line {rng.randint(0, 25)}" for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += ["p\nq", "r\np\nq\ns", "t\nt\nt", "u\nu\nu\nu\nv"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.rstrip("\n") for r in deduplicated_lines(table).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)
    assert [got[i] for i in range(60, 64)] == ["p\nq", "r\ns", "t\nt\nt", "u\nu\nv"]


def test_rows_with_equal_id_and_text_keep_the_same_text(spark):
    rows = [(None, "a\nb"), (None, "a\nb"), (1, "a\nb"), (1, "a\nb")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.text) for r in deduplicated_lines(table).collect())
    assert got == [("1", ""), ("1", ""), ("None", "a\nb"), ("None", "a\nb")]
    assert deduplicated_lines(table.limit(0)).count() == 0
