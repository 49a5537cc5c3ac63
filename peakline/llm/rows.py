"""Row identity that holds for null ids, repeated ids and repeated rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.session import checkpointed

__all__ = ["checkpointed", "id_type", "join_rows", "keyed_rows", "keyed_texts", "sorted_groups"]


def keyed_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, version, text): a row is known by its id and the hash of its text.

    Rows equal in both are copies of one row; what holds for one holds for each. Other columns
    of the input are left out here, so their names cannot clash; those in ``carried`` come along
    in a struct of that name.
    """
    text = F.col(f"`{text_col}`").cast("string")
    return documents.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        *([F.struct(*(F.col(f"`{c}`") for c in carried)).alias("carried")] if carried else []),
    )


def keyed_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, version, row): the documents with all their columns in ``row``, under the key of ``keyed_texts``."""
    text = F.col(f"`{text_col}`").cast("string")
    return documents.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("version"), F.struct("*").alias("row"))


def join_rows(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (doc_id, version), where a null id equals a null id; the left side's key is kept."""
    right = right.withColumnRenamed("doc_id", "_id").withColumnRenamed("version", "_version")
    same = left["doc_id"].eqNullSafe(right["_id"]) & (left["version"] == right["_version"])
    return left.join(right, same, how).drop("_id", "_version")


def id_type(df: DataFrame) -> str:
    """Type of the id column, for the schema of a function over Arrow batches."""
    return df.schema["doc_id"].dataType.simpleString()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows with the same key, from a partition sorted by it; one is held at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(begin, end - begin))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
