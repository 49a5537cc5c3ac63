"""Declared schemas and readers for the input tables.

``experiments``  one row per registered experiment.
``transitions``  one row per exported peak area, as loaded (repeats included).
``sheet_cells``  one row per cell of each experiment's concentration sheet.
``export_lines`` and ``sheet_lines``  one row per text line of each experiment's CSV files.

Readers always pass the declared schema, so a scan never infers types and a
column of the wrong type fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

EXPERIMENTS_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("title", StringType()),
    StructField("lab", StringType()),
    StructField("submitted_at", TimestampType()),
    StructField("transitions_file", StringType()),
    StructField("sheet_file", StringType()),
    StructField("notes", StringType()),
])

TRANSITIONS_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("row_pos", LongType()),
    StructField("peptide", StringType()),
    StructField("protein", StringType()),
    StructField("replicate", StringType()),
    StructField("precursor_mz", DoubleType()),
    StructField("precursor_charge", IntegerType()),
    StructField("product_mz", DoubleType()),
    StructField("product_charge", IntegerType()),
    StructField("fragment_ion", StringType()),
    StructField("area", DoubleType()),
    StructField("acquired_at", TimestampType()),
    StructField("loaded_at", TimestampType()),
])

SHEET_CELLS_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("sheet_row", IntegerType()),
    StructField("sheet_col", IntegerType()),
    StructField("header", StringType()),
    StructField("value", StringType()),
])

LINES_SCHEMA = StructType([
    StructField("experiment_id", LongType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

SCHEMAS = {
    "experiments": EXPERIMENTS_SCHEMA,
    "transitions": TRANSITIONS_SCHEMA,
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "export_lines": LINES_SCHEMA,
    "sheet_lines": LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables from ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
