"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the one before it kept. ``run`` writes
every stage's result to the shared checkpoint folder, so that a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakline.llm.contamination import contaminated_documents
from peakline.llm.line_chunks import remove_repeated_lines
from peakline.llm.packing import packed_sequences
from peakline.llm.quality import quality_report
from peakline.llm.rows import join_rows, keyed_rows
from peakline.llm.similar import near_duplicate_groups
from peakline.session import stage_table


def _rows_of(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents with (``left_semi``) or without (``left_anti``) their key among the keys."""
    return join_rows(keyed_rows(docs), keys.select("doc_id", "version"), how).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts go; repeated rows are judged alike."""
    return _rows_of(docs, quality_report(docs).filter("kept"), "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those with nothing left go.

    Earlier means a smaller doc_id. Near-duplicates keep what they share with each other, so that the next
    stage can still find them. Null and blank texts stay as they are.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_lines(docs, carried=others, spare_near_copies=True)
    cut = cut.filter("n_removed = 0 or kept rlike '[^ \\t\\n\\u000B\\f\\r]'")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept")}
    return cut.select(
        *(columns.get(c, F.col(f"carried.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates, which share four fifths of their runs of five words.

    Of repeated rows one stays. Texts without a word have no near-duplicates.
    """
    groups = near_duplicate_groups(docs, width=5, percent=80)
    first = groups.groupBy(F.coalesce("component", F.xxhash64("doc_id", "version")).alias("group")).agg(
        F.min(F.struct("doc_id", "version")).alias("kept")
    )
    kept = join_rows(keyed_rows(docs), first.select("kept.*"), "left_semi")
    same = Window.partitionBy("doc_id", "version").orderBy("version")
    return kept.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark. Null texts and an empty benchmark leave all in place."""
    found = contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _rows_of(docs, found, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in the folder."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
