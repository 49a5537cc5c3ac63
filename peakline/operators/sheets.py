"""Concentration sheets: from loaded cells to long concentrations, plus audits.

A sheet is stored cell by cell (experiment_id, sheet_row, sheet_col, header,
value). Its peptide column is the lowest column whose trimmed header equals
``peptides`` in any case. Two readings of the other headers exist:

* paired mode takes unit-bearing dilution headers ``D<n> (ng/mL)`` (any case,
  any spacing) and matches their dilution *text* (``D01`` is not ``D1``);
* single mode takes every header containing ``D`` followed by digits
  (case-sensitive) and matches the *number* (``D01`` is day 1).

Sheets are small next to the peak areas; all work here is cell-level joins on
(experiment_id, sheet_row) and grouped aggregates, which Spark may broadcast
when its size checks allow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.functions import columns as C


def collapsed_header(header: str | Column) -> Column:
    """Header with outer white space removed and inner runs collapsed to one space."""
    h = F.regexp_replace(C.col_(header), r"^\s+|\s+$", "")
    return F.regexp_replace(h, r"\s+", " ")


def dilution_digits(header: str | Column) -> Column:
    """Digits of a unit-bearing dilution header, or null when it does not qualify."""
    return C.nullif_empty(F.regexp_extract(collapsed_header(header), C.DILUTION_HEADER_PATTERN, 1))


def day_digits(header: str | Column) -> Column:
    """Digits of the first ``D<digits>`` in the trimmed header (case-sensitive), or null."""
    return C.nullif_empty(F.regexp_extract(F.trim(C.col_(header)), C.DAY_PATTERN, 1))


def is_peptide_header(header: str | Column) -> Column:
    return F.lower(F.trim(C.col_(header))) == F.lit("peptides")


def peptide_columns(sheet_cells: DataFrame) -> DataFrame:
    """(experiment_id, peptide_col): the sheet column holding peptide sequences."""
    return (sheet_cells.where(is_peptide_header("header"))
            .groupBy("experiment_id").agg(F.min("sheet_col").alias("peptide_col")))


def _cells_with_peptides(sheet_cells: DataFrame) -> DataFrame:
    """Non-peptide cells of sheets that have a peptide column, each with the
    peptide text of its sheet row (null when that cell is null)."""
    pcols = peptide_columns(sheet_cells)
    cells = sheet_cells.join(pcols, "experiment_id")
    peptides = (cells.where(F.col("sheet_col") == F.col("peptide_col"))
                .select("experiment_id", "sheet_row", F.col("value").alias("peptides")))
    others = cells.where(F.col("sheet_col") != F.col("peptide_col")).drop("peptide_col")
    return others.join(peptides, ["experiment_id", "sheet_row"], "left")


def unpivot_dilutions(sheet_cells: DataFrame) -> DataFrame:
    """Long heavy-standard concentrations from unit-bearing dilution columns.

    One row per sheet row and qualifying column: peptides (verbatim), dilution
    ``D<digits as written>``, heavy_conc and peptide_dilution_name.
    """
    cells = _cells_with_peptides(sheet_cells)
    digits = dilution_digits("header")
    dil = F.concat(F.lit("D"), digits)
    return (cells.where(digits.isNotNull())
            .select("experiment_id", "sheet_row", "peptides",
                    dil.alias("dilution"),
                    C.parse_concentration("value").alias("heavy_conc"),
                    F.concat(F.col("peptides"), F.lit("_"), dil).alias("peptide_dilution_name")))


def unpivot_timepoints(sheet_cells: DataFrame) -> DataFrame:
    """Long concentrations per peptide and day from every header naming a day number."""
    cells = _cells_with_peptides(sheet_cells)
    digits = day_digits("header")
    return (cells.where(digits.isNotNull())
            .select("experiment_id", "sheet_row", "peptides",
                    F.trim("header").alias("timepoint"),
                    digits.try_cast("int").alias("day"),
                    C.parse_concentration("value").alias("concentration_ng_mL")))


@dataclass(frozen=True)
class SheetIngest:
    """Result of :func:`ingest_concentration_sheets`."""

    long: DataFrame
    errors: DataFrame
    missing_peptide_column: DataFrame


def ingest_concentration_sheets(sheet_cells: DataFrame) -> SheetIngest:
    """Long concentrations of every dilution column under either reading.

    ``long``: one row per sheet row and dilution column, with the paired
    ``dilution`` text (when the header carries the unit) and the single-mode
    ``day`` number. ``errors``: cells of dilution columns holding text that is
    neither a number nor a missing token. ``missing_peptide_column``:
    experiments whose sheet has no peptide column (so they give no rows).
    """
    cells = _cells_with_peptides(sheet_cells)
    pd_digits, day = dilution_digits("header"), day_digits("header")
    dil_cells = cells.where(pd_digits.isNotNull() | day.isNotNull())
    long = dil_cells.select(
        "experiment_id", "sheet_row", "sheet_col", "header", "peptides",
        F.when(pd_digits.isNotNull(), F.concat(F.lit("D"), pd_digits)).alias("dilution"),
        day.try_cast("int").alias("day"),
        C.parse_concentration("value").alias("concentration"),
    )
    errors = (dil_cells.where(~C.is_missing_token("value") & ~C.is_number_text("value"))
              .select("experiment_id", "sheet_row", "sheet_col", "header", "value",
                      F.lit("not a number").alias("error")))
    missing = sheet_cells.select("experiment_id").distinct().join(peptide_columns(sheet_cells), "experiment_id", "left_anti")
    return SheetIngest(long=long, errors=errors, missing_peptide_column=missing)


def sheet_header_audit(sheet_cells: DataFrame) -> DataFrame:
    """Per sheet column: the role its header gets and how many cells fail to parse."""
    pcols = peptide_columns(sheet_cells)
    per_col = sheet_cells.groupBy("experiment_id", "sheet_col").agg(
        F.min_by("header", "sheet_row").alias("header"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum(F.when(C.is_missing_token("value"), 1).otherwise(0)).cast("bigint").alias("missing"),
        F.sum(F.when(~C.is_missing_token("value") & ~C.is_number_text("value"), 1).otherwise(0))
        .cast("bigint").alias("non_numeric"),
    )
    with_pcol = per_col.join(pcols, "experiment_id", "left")
    is_pep = F.coalesce(F.col("sheet_col") == F.col("peptide_col"), F.lit(False))
    role = (F.when(is_pep, F.lit("peptide"))
            .when(dilution_digits("header").isNotNull(), F.lit("dilution"))
            .when(day_digits("header").isNotNull(), F.lit("day"))
            .otherwise(F.lit("ignored")))
    return with_pcol.select("experiment_id", "sheet_col", "header", role.alias("role"),
                            "n_cells", "missing", "non_numeric")


def sheet_peptides(sheet_cells: DataFrame) -> DataFrame:
    """(experiment_id, sheet_row, peptides): the peptide column's cells."""
    pcols = peptide_columns(sheet_cells)
    return (sheet_cells.join(pcols, "experiment_id")
            .where(F.col("sheet_col") == F.col("peptide_col"))
            .select("experiment_id", "sheet_row", F.col("value").alias("peptides")))


def sheet_rows_of(sheet_cells: DataFrame, peptides: DataFrame) -> DataFrame:
    """The cells of the sheet rows that name one of ``peptides`` (experiment_id, peptide).

    Cells under a peptide header stay on all rows, as they tell a sheet's peptide column.
    """
    named = sheet_peptides(sheet_cells).withColumnRenamed("peptides", "peptide")
    rows = (named.join(peptides, ["experiment_id", "peptide"], "left_semi")
            .select("experiment_id", "sheet_row", F.lit(True).alias("_named")).distinct())
    return (sheet_cells.join(rows, ["experiment_id", "sheet_row"], "left")
            .where(F.col("_named").isNotNull() | is_peptide_header("header")).select(*sheet_cells.columns))


def duplicate_sheet_rows(sheet_cells: DataFrame) -> DataFrame:
    """Sheet peptides listed on more than one row, and whether those rows agree.

    ``identical`` is true when every other column holds the same value (null
    equal to null) on all rows of the peptide.
    """
    peps = sheet_peptides(sheet_cells).where(F.col("peptides").isNotNull())
    counts = (peps.groupBy("experiment_id", "peptides")
              .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2))
    dup_rows = peps.join(counts.select("experiment_id", "peptides"), ["experiment_id", "peptides"],
                         "left_semi")
    pcols = peptide_columns(sheet_cells)
    others = (sheet_cells.join(pcols, "experiment_id")
              .where(F.col("sheet_col") != F.col("peptide_col"))
              .select("experiment_id", "sheet_row", "sheet_col", "value"))
    per_col = (dup_rows.join(others, ["experiment_id", "sheet_row"])
               .groupBy("experiment_id", "peptides", "sheet_col")
               .agg((F.count_distinct("value")
                     + F.max(F.col("value").isNull().cast("int"))).alias("_variants")))
    agree = (per_col.groupBy("experiment_id", "peptides")
             .agg(F.max(F.col("_variants")).alias("_max_variants")))
    return (counts.join(agree, ["experiment_id", "peptides"], "left")
            .select("experiment_id", F.col("peptides").alias("peptide"), "n_rows",
                    F.coalesce(F.col("_max_variants") <= 1, F.lit(True)).alias("identical")))


def sheet_peptide_mismatch(transitions: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Measured peptides missing from the sheet and sheet peptides never measured.

    ``near_match`` names a text on the other side that differs only in case or
    outer spaces (the smallest one if several), the usual cause of a peptide
    silently dropping out of calibration.
    """
    measured = (transitions.where(F.col("peptide").isNotNull())
                .select("experiment_id", "peptide").distinct())
    listed = (sheet_peptides(sheet_cells).where(F.col("peptides").isNotNull())
              .select("experiment_id", F.col("peptides").alias("peptide")).distinct())
    norm = F.lower(F.trim(F.col("peptide")))

    def nearest(other: DataFrame) -> DataFrame:
        return (other.groupBy("experiment_id", norm.alias("_norm"))
                .agg(F.min("peptide").alias("near_match")))

    measured_only = (measured.join(listed, ["experiment_id", "peptide"], "left_anti")
                     .withColumn("_norm", norm)
                     .join(nearest(listed), ["experiment_id", "_norm"], "left")
                     .select("experiment_id", "peptide", F.lit("measured_only").alias("side"),
                             "near_match"))
    sheet_only = (listed.join(measured, ["experiment_id", "peptide"], "left_anti")
                  .withColumn("_norm", norm)
                  .join(nearest(measured), ["experiment_id", "_norm"], "left")
                  .select("experiment_id", "peptide", F.lit("sheet_only").alias("side"),
                          "near_match"))
    return measured_only.unionByName(sheet_only)
