"""One entry point per corpus job, each over the whole tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakline.llm import (
    centroids,
    contamination,
    cutting,
    hosts,
    language_model,
    licences,
    line_chunks,
    main_text,
    packing,
    passages,
    quality,
    similar,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.language_model_scores(_table(spark, folder, "documents"))


def deduplicated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document has."""
    return line_chunks.deduplicated_lines(_table(spark, folder, "documents"))


def judged_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its url and its host's reputation, learned from labelled documents."""
    pages = _table(spark, folder, "pages")
    return hosts.judge_urls(pages, hosts.labelled_outcomes(pages, _table(spark, folder, "labels")))


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    found = contamination.contaminated_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return found.drop("version")


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page, found by trees that learn from documents shown on pages."""
    return main_text.main_texts(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that stand elsewhere too."""
    return passages.repeated_passage_report(_table(spark, folder, "documents"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return licences.licence_report(_table(spark, folder, "documents"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens, packed from whole documents."""
    return packing.packed_sequences(_table(spark, folder, "documents"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether to keep it."""
    return quality.document_quality(_table(spark, folder, "documents"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their wording."""
    return similar.similar_documents(_table(spark, folder, "documents"))


def cut_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens without padding, cut from all documents in a row."""
    return cutting.cut_sequences(_table(spark, folder, "documents"))


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the embeddings around 40 centroids."""
    return centroids.centroid_clusters(_table(spark, folder, "embeddings"))
