"""Token sequences without padding: all documents in one row of tokens, cut at fixed places.

1. Every task tokenizes its documents and counts the tokens before each of them. Ids are written once.
2. The totals of the tasks, one row each, are summed up in order. That gives every document its
   place in the whole corpus, from which follows where the sequence boundaries cut it.

A document that a boundary cuts gives a piece to both sequences. The last tokens, too few for a full
sequence, are cut into sequences whose lengths are powers of two, so that none has to be filled up.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.llm.rows import id_type
from peakline.llm.tokens import ByteLevelEncoder
from peakline.llm.words import chunks
from peakline.session import stage_table

_encoders: dict[str, ByteLevelEncoder] = {}


def _tokenize(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = ByteLevelEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        task, before = TaskContext.get().partitionId(), 0
        for rows, texts in chunks(batches, "text"):
            ids, offsets = encoder.encode(texts)
            # The closing id goes behind each document's own.
            closed = np.insert(ids.astype("<u4"), offsets[1:], end_id).tobytes()
            ends = offsets[1:] + np.arange(1, len(offsets))
            starts = np.r_[0, ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(len(starts), task, np.int64)),
                    pa.array(before + starts),
                    pa.array(ends - starts),
                    pa.array([closed[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ],
                names=["doc_id", "task", "before", "tokens", "ids"],
            )
            before += int(ends[-1])

    return run


def sequence_starts(total: int, length: int) -> list[int]:
    """Where sequences start that are shorter than ``length``, and where the last one ends.

    They hold what is left of ``total`` tokens after the full sequences, one for each power of two in it.
    """
    starts, rest = [total - total % length], total % length
    while rest:
        size = 1 << (rest.bit_length() - 1)
        starts.append(starts[-1] + size)
        rest -= size
    return starts


def _cut(total: int, length: int, with_ids: bool):
    short = sequence_starts(total, length)
    full = short[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            row, values, lists = [], [], []
            places = zip(*(rows.column(c).to_pylist() for c in ("place", "tokens", "ids")), strict=True)
            for i, (place, tokens, ids) in enumerate(places):
                end = place + tokens
                inner = range(place - place % length + length, min(end, full + 1), length)
                bounds = [place, *inner, *(s for s in short[1:] if place < s < end), end]
                for a, b in zip(bounds, bounds[1:], strict=False):
                    if a < full:
                        sequence, offset = divmod(a, length)
                    else:
                        last = max(k for k, s in enumerate(short) if s <= a)
                        sequence, offset = full // length + last, a - short[last]
                    own = ids[4 * (a - place) : 4 * (b - place)]
                    row.append(i)
                    values.append((a - place, b - a, zlib.crc32(own), tokens, sequence, offset))
                    if with_ids:
                        lists.append(np.frombuffer(own, "<u4").astype(np.int32))
            columns = np.array(values, np.int64).reshape(-1, 6).T
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            arrays = [rows.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(c) for c in columns)]
            if with_ids:
                names, arrays = [*names, "ids"], [*arrays, pa.array(lists, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def cut_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    length: int = 1024,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents, and where they stand in sequences of ``length`` tokens.

    Columns: doc_id, start (ids of the document before the piece), length, ids_crc32, doc_tokens (with
    ``end_id``, which closes every document), sequence_id, offset, and the ids if asked for. A null or
    empty text is ``end_id`` alone. Repeated rows count each, ids may be null, other columns of the
    input are left out, and an empty table gives no rows.
    """
    texts = documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    key = f"doc_id {id_type(texts)}"
    tokens = stage_table(
        texts.mapInArrow(_tokenize(tokenizer_path, end_id), f"{key}, task long, before long, tokens long, ids binary"),
        "tokens",
    )
    totals = tokens.groupBy("task").agg(F.sum("tokens").alias("total"))
    total = totals.agg(F.sum("total")).first()[0] or 0
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    # One row a task of the first pass: small enough for every executor.
    placed = tokens.join(F.broadcast(first), "task").select(
        "doc_id", (F.col("first") + F.col("before")).alias("place"), "tokens", "ids"
    )
    return placed.mapInArrow(
        _cut(total, length, with_ids),
        f"{key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids array<int>" * with_ids,
    )


def token_sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): whole sequences from the pieces that ``cut_documents`` gives with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def cut_sequences(documents: DataFrame) -> DataFrame:
    """``cut_documents`` with the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return cut_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
