"""Removal of runs of lines that stand in several documents.

Every two neighbouring lines are compared with all others, wherever they stand. A run of lines
that occurs again is made up of such pairs, so it goes from its first line to its last, however short it
is and whatever stands around it. Pairs are known by the SHA-256 digest of their bytes, for which
no two different texts with the same value are known; so no text has to be shuffled to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.rows import checkpointed, id_type, join_rows, keyed_texts
from peakline.llm.similar import near_duplicate_groups
from peakline.llm.words import Texts, chunks, split_words

_IN_LINE = np.arange(256) != 10


def line_pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of each two neighbouring lines of a text; blank lines between them belong to the pair."""
    lines = split_words(texts, _IN_LINE)
    row = lines.rows
    first = np.flatnonzero(row[1:] == row[:-1])
    return row[first], lines.start[first], lines.end[first + 1]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in chunks(batches, "text"):
        row, start, end = line_pairs(texts)
        data = texts.data.tobytes()
        digests = [sha256(data[a:b]).digest() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        own = rows.select(["doc_id", "version"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*own.columns, pa.array(start - texts.offsets[row]), pa.array(end - start), pa.array(digests, pa.binary())],
            names=["doc_id", "version", "at", "size", "lines"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in chunks(batches, "text"):
        kept, removed = [], []
        for i, spans in enumerate(rows.column("spans").to_pylist()):
            runs: list[list[int]] = []
            for at, end in sorted((s["at"], s["at"] + s["size"]) for s in spans or []):
                if runs and at < runs[-1][1]:
                    runs[-1][1] = end
                else:
                    runs.append([at, end])
            own, parts, done = texts.text(i), [], 0
            for at, end in runs:
                parts.append(own[done:at])
                done = end + (own[end : end + 1] == b"\n")
            kept.append(b"".join([*parts, own[done:]]))
            removed.append(len(runs))
        carried = [c for c in rows.schema.names if c == "carried"]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                rows.column("version"),
                pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
                *(rows.column(c) for c in carried),
            ],
            names=["doc_id", "version", "n_removed", "kept", *carried],
        )


def _between_groups(texts: DataFrame, later: DataFrame) -> DataFrame:
    """Repeated lines without those that near-duplicates share with each other.

    Only documents with repeated lines are compared. One with the same text as an earlier document goes whole.
    """
    lenders = later.select("first.doc_id", "first.version")
    sharing = join_rows(texts.select("doc_id", "version", "text"), later.select("doc_id", "version").union(lenders).distinct(), "left_semi")
    groups = checkpointed(near_duplicate_groups(sharing, width=5, percent=80).select("doc_id", "version", "component").distinct())
    lender = groups.select(*(F.col(c).alias(f"lender_{c}") for c in groups.columns))
    apart = join_rows(later, groups).join(
        lender,
        F.col("first.doc_id").eqNullSafe(F.col("lender_doc_id")) & (F.col("first.version") == F.col("lender_version")),
    ).filter(
        (F.col("component") != F.col("lender_component"))
        | (F.col("doc_id").eqNullSafe(F.col("lender_doc_id")) & (F.col("version") == F.col("lender_version")))
    )
    earliest = checkpointed(groups.groupBy("version").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1"))
    copies = groups.join(earliest, "version").filter("doc_id > least")
    whole = copies.select("doc_id", "version", F.lit(0).alias("at"), F.lit(1 << 40).alias("size"))
    return apart.select("doc_id", "version", "at", "size").union(whole)


def remove_repeated_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: tuple[str, ...] = (),
    spare_near_copies: bool = False,
) -> DataFrame:
    """(doc_id, version, n_removed, kept): texts without runs of two lines or more that stand earlier too.

    Places are ordered by (doc_id, version, place in the text), and of every line that goes, the first
    copy stays. Within a text, a run that overlaps its own first copy is no repeat. Rows equal in id
    and text are one document: each of them keeps the same text. ``n_removed`` counts runs. A null
    text counts as empty and stays empty; an empty table gives no rows. Columns named in
    ``carried`` come along in a struct of that name.

    With ``spare_near_copies`` documents that are nearly the same as a whole (four fifths of their runs of five
    words) keep the lines that only they share: cut apart, they could no longer be told to be alike.
    """
    texts = keyed_texts(documents, id_col, text_col, carried)
    cut = T.StructType([texts.schema["doc_id"]]).add("version", "long").add("n_removed", "long").add("kept", "string")
    if carried:
        cut = cut.add(texts.schema["carried"])
    key = f"doc_id {id_type(texts)}, version long"
    pairs = texts.select("doc_id", "version", "text").mapInArrow(_pairs, f"{key}, at long, size long, lines binary")
    place = F.struct("doc_id", "version", "at")
    first = checkpointed(pairs.groupBy("lines").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    overlaps = (
        F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        & (F.col("version") == F.col("first.version"))
        & (F.col("at") < F.col("first.at") + F.col("size"))
    )
    later = pairs.join(first, "lines").filter((place > F.col("first")) & ~overlaps)
    if spare_near_copies:
        later = _between_groups(texts, checkpointed(later.select("doc_id", "version", "at", "size", "first")))
    spans = later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "size")).alias("spans"))
    return join_rows(texts, spans, "left").mapInArrow(_cut, cut)


def deduplicated_lines(documents: DataFrame) -> DataFrame:
    """Each document's text without repeated runs of lines."""
    return remove_repeated_lines(documents).select("doc_id", "n_removed", F.col("kept").alias("text"))
