"""Groups of near-duplicate documents: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold, and a
group is what links connect. Equal sets are one node, however many copies there are.

1. Each set gets keys of six MinHash values, as many as it takes for sets at the threshold to share
   none of them with a chance of under 7 in a billion: 40 keys at 0.85, 62 at 0.8. Sets that share a
   key, directly or through others, form a *block*; blocks are cheap to find, as only numbers are
   shuffled.
2. Within a block, inverted lists give the exact links (``overlap``).
3. A block too large for one task is dealt out in parts, each with the block's *hub*, a set of
   its most shared key. What links to the hub is connected across parts. Only the sets that do
   not are searched for in the other parts, some at a time, so that no task holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.operators.components import connected_components
from peakline.llm.overlap import linked_groups
from peakline.llm.rows import checkpointed, id_type, join_rows, keyed_texts, sorted_groups
from peakline.llm.words import Texts, chunks, hash_runs, hash_spans, mix, run_starts, split_words

VALUES_PER_KEY = 6
#: Highest chance that two sets at the threshold share no key.
MISSED = 7e-9
#: Sets of a block that one task searches at once.
PART_SETS = 2_000


def _shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text after text, and the offsets of each text's own.

    A text with fewer words than a shingle has one shingle, made of all its words.
    """
    texts = texts.lowered()
    words = split_words(texts)
    hashes = hash_spans(texts.data, words.start, words.end)
    starts = run_starts(words.first, width)
    row = np.searchsorted(words.first, starts, "right") - 1
    shingles = hash_runs(hashes, width)[starts]
    count = np.diff(words.first)
    for n in range(1, width):
        few = np.flatnonzero(count == n)
        if len(few):
            row = np.concatenate([row, few])
            own = hash_runs(hashes, n)[words.first[few]]
            shingles = np.concatenate([shingles, mix(own + np.uint64(n))])
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.searchsorted(row[fresh], np.arange(len(count) + 1))


def key_count(percent: int) -> int:
    """Keys a set needs so that links at the threshold are missed with a chance of MISSED at most."""
    same = min(percent / 100, 0.99) ** VALUES_PER_KEY
    return math.ceil(math.log(MISSED) / math.log1p(-same))


def _signatures(width: int, n_keys: int):
    random = np.random.default_rng(85)
    factors = random.integers(0, 1 << 31, n_keys * VALUES_PER_KEY).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, n_keys * VALUES_PER_KEY).astype(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text", 1 << 20):
            shingles, offsets = _shingles(texts, width)
            full = np.flatnonzero(np.diff(offsets))
            at = offsets[full]
            keys = np.zeros((len(full), n_keys), np.uint64)
            names = np.zeros(rows.num_rows, np.int64)
            if len(full):
                names[full] = np.add.reduceat(mix(shingles + np.uint64(7)), at).view(np.int64)
                small = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
                for i in range(n_keys * VALUES_PER_KEY):
                    value = small * factors[i] + shifts[i]
                    value ^= value >> np.uint32(15)
                    value *= np.uint32(0x2C1B3C6D)
                    key = keys[:, i // VALUES_PER_KEY]
                    keys[:, i // VALUES_PER_KEY] = mix(key + np.minimum.reduceat(value, at) + np.uint64(i))
            lists = pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(np.diff(offsets) > 0)].astype(np.int32) * n_keys, pa.array(keys.ravel().view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("version"),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array(names, mask=np.diff(offsets) == 0),
                    lists,
                ],
                names=["doc_id", "version", "n_shingles", "set", "keys"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text"):
            shingles, offsets = _shingles(texts, width)
            own = [shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
            kept = rows.select(["block", "parts", "set"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(own, pa.binary())], names=["block", "parts", "set", "shingles"]
            )

    return run


def _link(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_groups(batches, "place"):
            names = rows.column("set").to_numpy()
            # The hub, which names the block, comes first.
            order = np.argsort(names != rows.column("block").to_numpy(), kind="stable")
            raw = rows.column("shingles").to_pylist()
            sets = [np.frombuffer(raw[i], np.uint64) for i in order]
            asks = rows.column("asks").to_numpy()[order]
            queries = np.flatnonzero(asks).tolist() if asks.any() else None
            group = linked_groups(sets, percent, queries)
            names = names[order]
            yield pa.RecordBatch.from_arrays(
                [rows.column(c).combine_chunks().take(pa.array(order)) for c in ("block", "parts")]
                + [pa.array(names), pa.array(names[group])],
                names=["block", "parts", "set", "linked"],
            )

    return run


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among sets with the same block and part."""
    return (
        sets.withColumn("place", F.xxhash64("block", "part"))
        .repartition("place")
        .sortWithinPartitions("place")
        .select("place", "block", "parts", "set", "shingles", "asks")
        .mapInArrow(_link(percent), "block long, parts long, set long, linked long")
    )


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 4,
    percent: int = 85,
) -> DataFrame:
    """(doc_id, version, n_shingles, component, component_id) for every row.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a shingle is
    ``width`` words. ``component_id`` is the smallest doc_id in the row's group and ``component``
    a number that only this group has. A null or blank text has no shingles, is alone, and has a
    null component. Sets are known by a 64-bit hash. An empty table gives no rows.
    """
    texts = keyed_texts(documents, id_col, text_col)
    signed = checkpointed(
        texts.mapInArrow(
            _signatures(width, key_count(percent)),
            f"doc_id {id_type(texts)}, version long, n_shingles long, set long, keys array<long>",
        )
    )
    keys = signed.select("set", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last"), F.count("*").alias("n"))
    shared = checkpointed(shared.filter("first < last"))
    near = keys.join(shared, "key").select("set", "first").filter("set > first")
    components = connected_components(near).toDF("set", "component")
    weights = shared.groupBy(F.col("first").alias("set")).agg(F.max("n").alias("n"))
    blocks = components.join(weights, "set", "left").groupBy("component").agg(
        F.max_by("set", F.coalesce("n", F.lit(0))).alias("block"),
        F.ceil(F.count("*") / PART_SETS).alias("parts"),
    )
    lenders = (
        signed.groupBy("set")
        .agg(F.min(F.struct("doc_id", "version")).alias("row"))
        .join(components.join(blocks, "component"), "set")
        .select("row.doc_id", "row.version", "set", "block", "parts")
    )
    sets = join_rows(texts, lenders).mapInArrow(_sets(width), "block long, parts long, set long, shingles binary")
    own_part = F.pmod(F.xxhash64("set"), F.col("parts"))
    every_part = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    dealt = sets.withColumn("part", F.explode(F.when(F.col("set") == F.col("block"), every_part).otherwise(F.array(own_part))))
    links = checkpointed(_links(dealt.withColumn("asks", F.lit(False)), percent))
    apart = links.filter("parts > 1 and linked != block").select("block", "set").distinct()
    edges = links.select("set", "linked")
    if not apart.isEmpty():
        # A block may have any number of them, so they ask in turns: each turn's sets meet each part.
        turns = checkpointed(apart.groupBy("block").agg(F.ceil(F.count("*") / PART_SETS).alias("turns")))
        asking = apart.select("set", F.lit(True).alias("asks"))
        own_turn = F.pmod(F.xxhash64("set", F.lit(1)), F.col("turns"))
        asked = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("turns") - 1),
            lambda turn: F.struct((turn * F.col("parts") + own_part).alias("part"), F.lit(False).alias("asks")),
        )
        asks = F.transform(
            every_part, lambda part: F.struct((own_turn * F.col("parts") + part).alias("part"), F.lit(True).alias("asks"))
        )
        met = sets.join(turns, "block").join(asking, "set", "left").select(
            "block", "parts", "set", "shingles", F.inline(F.when(F.col("asks"), F.concat(asked, asks)).otherwise(asked))
        )
        edges = edges.union(_links(met, percent).select("set", "linked"))
    groups = connected_components(edges).toDF("set", "component")
    placed = signed.join(groups, "set", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component", "set").alias("component")
    )
    # Written first, so that Spark can split the join at a very large group.
    least = checkpointed(
        placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    )
    return placed.join(least, "component", "left").select(
        "doc_id", "version", "n_shingles", "component", F.coalesce("least", "doc_id").alias("component_id")
    )


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per document its number of shingles and the smallest doc_id in its group."""
    return near_duplicate_groups(documents).select("doc_id", "n_shingles", "component_id")
