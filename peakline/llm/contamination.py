"""Benchmark items found in documents, by comparing them with item-sized windows.

1. Windows as long as an item are laid where a document shares a shingle with it; a window
   without a shared shingle cannot be similar.
2. A window that reaches the similarity lacks only a few of an item's shingles. So it has one of any
   few more, and a join on (length, shingle) with that many of each item finds every such pair.
3. The weighted Jaccard similarity of the shingles, each as often as it occurs, decides.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.llm.rows import checkpointed, join_rows, keyed_texts

WIDTH = 5
#: Item shingles up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_SHINGLES = 500_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """Hashes of all runs of WIDTH words; none for fewer words."""
    return F.expr(
        f"if(size({words}) < {WIDTH}, array(), transform(sequence(1, size({words}) - {WIDTH - 1}),"
        f" i -> xxhash64(slice({words}, i, {WIDTH}))))"
    ).cast("array<bigint>")


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists of shingles."""
    count = "size(filter({0}, x -> x = s))"
    shared = F.expr(
        f"aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + least({count.format(a)}, {count.format(b)}))"
    )
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated_documents(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """(doc_id, version, item_id, start, similarity): each item that a document holds, at its best place.

    ``start`` counts words from 0. Words are compared in lower case and without punctuation.
    Items and documents of fewer than five words, null texts among them, match nothing; equal rows
    give equal matches once. A document shorter than an item is compared as a whole.
    """
    items = (
        items.select(F.col(f"`{item_id_col}`").alias("item_id"), _words(F.col(f"`{item_text_col}`")).alias("own"))
        .withColumn("item_shingles", _shingles("own"))
        .filter(F.size("item_shingles") > 0)
        .distinct()
    )
    items = checkpointed(
        items.select("item_id", "item_shingles", F.size("own").alias("length"))
    )
    marks = items.select("length", F.posexplode("item_shingles").alias("place", "shingle")).distinct()
    if marks.count() <= BROADCAST_SHINGLES:
        marks = F.broadcast(marks)
    texts = keyed_texts(documents, id_col, text_col)
    placed = texts.withColumn("own", _words(F.col("text"))).select(
        "doc_id", "version", F.posexplode(_shingles("own")).alias("at", "shingle")
    )
    windows = (
        placed.join(marks, "shingle")
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("length", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"))).alias("windows"))
    )
    windows = (
        join_rows(texts, windows)
        .select("doc_id", "version", _words(F.col("text")).alias("own"), "windows")
        .select("doc_id", "version", _shingles("own").alias("shingles"), F.explode("windows").alias("w"))
        .select(
            "doc_id", "version", "w.length", "w.start",
            F.expr(f"slice(shingles, w.start + 1, w.length - {WIDTH - 1})").alias("shingles"),
        )
    )
    # A window that lacks all of these shingles lacks too many to be similar.
    needed = F.size("item_shingles") - F.floor(F.size("item_shingles") * similarity) + 1
    some = F.slice(F.array_sort(F.array_distinct("item_shingles")), F.lit(1), needed.cast("int"))
    near = (
        windows.withColumn("shingle", F.explode(F.array_distinct("shingles")))
        .join(items.withColumn("shingle", F.explode(some)), ["length", "shingle"])
        .withColumn("similarity", _similarity("shingles", "item_shingles"))
        .filter(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return near.groupBy("doc_id", "version", "item_id").agg(best).select(
        "doc_id", "version", "item_id", (-F.col("best.before")).alias("start"), "best.similarity"
    )

