"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; every other one stays whole. Packing works in rounds.
In each round every task best-fits its items, longest first, into bins. Nearly full bins are done.
The others go on as single items to the next round, in fewer and larger groups, so the leftovers
of distant tasks meet. The rounds end when one group is left, or when a round merges next to nothing.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.rows import checkpointed, id_type, keyed_texts
from peakline.llm.tokens import PieceEncoder
from peakline.llm.words import chunks

#: Items that one task packs at once.
GROUP_ITEMS = 200_000
#: How many groups of a round meet in one group of the next.
MERGE = 8
#: A bin with at most this share of free space is done.
NEARLY_FULL = 0.002

_encoders: dict[str, PieceEncoder] = {}


def _token_pieces(tokenizer_path: str, end_id: int, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = PieceEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        for rows, texts in chunks(batches, "text"):
            ids, offsets = encoder.encode(texts)
            row, start, size, crc, lists = [], [], [], [], []
            for i in range(rows.num_rows):
                own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), length):
                    piece = own[at : at + length]
                    row.append(i)
                    start.append(at)
                    size.append(len(piece))
                    crc.append(zlib.crc32(piece.tobytes()))
                    lists.append(piece)
            own = rows.select(["doc_id", "version"]).take(pa.array(row, pa.int64()))
            columns = [pa.array(x, pa.int64()) for x in (start, size, crc)]
            names = ["doc_id", "version", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(lists, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([*own.columns, *columns], names=names)

    return run


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    length: int = 4096,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, version, start, length, ids_crc32[, ids]): token ids of each document, cut into pieces.

    ``end_id`` closes every document, so a null or empty text is one piece of one id.
    """
    texts = keyed_texts(documents, id_col, text_col)
    return texts.mapInArrow(
        _token_pieces(tokenizer_path, end_id, length, with_ids),
        f"doc_id {id_type(texts)}, version long, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids,
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(sizes), np.int64)
    spaces: list[int] = []  # free spaces that some bin has, ascending
    by_space: dict[int, list[int]] = {}
    count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect.bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            own = by_space[space].pop()
            if not by_space[space]:
                spaces.pop(at)
        else:
            space, own = capacity, count
            count += 1
        bins[i] = own
        if left := space - size:
            if not by_space.setdefault(left, []):
                bisect.insort(spaces, left)
            by_space[left].append(own)
    return bins


def _pack_group(capacity: int):
    def run(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
        bins = best_fit(items["size"].to_numpy(), capacity)
        # A bin is named for its first item.
        name = items["item"].groupby(bins).transform("first")
        filled = items["size"].groupby(bins).transform("sum")
        return pd.DataFrame({"item": items["item"], "bin": name, "filled": filled})

    return run


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """(item, bin): bins for items given as (item long, size long), sizes at most ``capacity``.

    Items are told apart by number. The number of rounds grows with the logarithm of the input.
    """
    count = items.count()
    groups = max(1, -(-count // GROUP_ITEMS))
    current, parents = items, []
    while True:
        packed = checkpointed(
            current.withColumn("_group", F.pmod(F.xxhash64("item"), F.lit(groups)))
            .groupBy("_group")
            .applyInPandas(_pack_group(capacity), "item long, bin long, filled long")
        )
        parents.append(packed)
        under = packed.filter((F.col("filled") < capacity * (1 - NEARLY_FULL)) & (F.col("item") == F.col("bin")))
        left = under.count() if groups > 1 else 0
        if groups == 1 or left > 0.98 * count:
            break
        count, groups = left, max(min(groups - 1, groups // MERGE), -(-left // GROUP_ITEMS), 1)
        current = under.select("item", F.col("filled").alias("size"))
    done = parents[0].select("item", "bin")
    for later in parents[1:]:
        later = later.select(F.col("item").alias("_from"), F.col("bin").alias("_to"))
        done = done.join(later, done["bin"] == later["_from"], "left").select(
            "item", F.coalesce("_to", "bin").alias("bin")
        )
    return done


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    length: int = 4096,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token pieces of all documents with their place in a sequence.

    Columns: doc_id, piece (number within the document), start (ids before it), length,
    ids_crc32, sequence_id, offset (place in the sequence, without gaps), and the ids if asked
    for. Repeated rows are packed each; an empty table gives no rows.
    """
    pieces = token_pieces(documents, tokenizer_path, end_id, length, with_ids, id_col, text_col)
    pieces = checkpointed(pieces.withColumn("item", F.monotonically_increasing_id()))
    short = pieces.filter(F.col("length") < length).select("item", F.col("length").alias("size"))
    bins = pack(short, length)
    placed = pieces.join(bins, "item", "left").withColumn("sequence_id", F.coalesce("bin", "item"))
    before = (
        F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    return placed.select(
        "doc_id",
        F.floor(F.col("start") / length).cast(T.IntegerType()).alias("piece"),
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        F.coalesce(before, F.lit(0)).alias("offset"),
        *["ids"] * with_ids,
    )


def packed_sequences(documents: DataFrame) -> DataFrame:
    """``pack_documents`` with the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
