"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Invented documents: clean ones, junk, copies, near copies, shared lines and a leaked item.
    rng = random.Random(11)
    line = lambda n=12: " ".join(f"w{rng.randint(0, 10**5)}" for _ in range(n))
    clean = ["\n".join(line() for _ in range(12)) for _ in range(20)]
    item = line(40)
    near = clean[1].replace("\n", " ", 3) + " tail"
    texts = {i: t for i, t in enumerate(clean)}
    texts |= {50: clean[0], 51: near, 52: "spam spam " * 60, 53: None, 54: clean[3].split("\n")[0] + " " + item + " " + line(60)}
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert {52, 53} & left[0] == set() and {50, 51, 54} <= left[0]
    assert 50 not in left[1] and 51 not in left[2]
    assert left[3] == left[2] - {54}
    assert set(range(20)) <= left[3]
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == left[3] and len(packed) == len(left[3])


def test_copies_with_a_few_changed_words_are_one_group(spark, tmp_path):
    # An invented text and its copy with two words changed: 0.81 alike in runs of five words.
    words = [f"w{i}" for i in range(100)]
    edited = ["x" if i in (30, 60) else w for i, w in enumerate(words)]
    rows = [(i, " ".join(t), "en", "src", 0) for i, t in enumerate([words, edited, words[::-1]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_columns_with_any_name_stay_as_they_are(spark, tmp_path):
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    text = lambda n: "\n".join(" ".join(f"w{n}x{i}y{k}" for k in range(9)) for i in range(4))
    names = ("version", "copy", "_id", "row", "carried", "kept", "a.b", "component")
    rows = [(i, text(i % 3), *(f"{name} {i}" for name in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(tuple(r) for r in docs.collect()) == rows[:3]


def test_near_copies_lose_the_same_lines(spark, tmp_path):
    # Invented texts: 1 and 2 are near copies, and both hold two lines of 0.
    line = lambda n: " ".join(f"w{n}x{k}" for k in range(20))
    near = [line(n) for n in range(10, 20)]
    edited = [f"{x} tail" if n in (3, 7) else x for n, x in enumerate(near)]
    shared = [line(0), line(1)]
    texts = ["\n".join(x) for x in ([line(5), *shared, line(6)], near[:5] + shared + near[5:], edited[:5] + shared + edited[5:])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    cut = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert cut == {0: texts[0], 1: "\n".join(near), 2: "\n".join(edited)}
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1}


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
