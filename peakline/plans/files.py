"""Calibration straight from CSV exports and concentration sheets, and what loading them would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.operators.profile import PAIRED
from peakline.operators.sheets import sheet_rows_of
from peakline.plans.auto import curves_of, run_auto, write_auto_results
from peakline.session import stage_table
from peakline.sources.files import read_export_files, read_sheet_files, sheet_columns_found

CURVE_KEY = ("experiment_id", "peptide", "curve")


def calibrate_files(experiments: DataFrame, export_lines: DataFrame, sheet_lines: DataFrame,
                    output_path: str | None = None) -> DataFrame:
    """Per registered experiment, the curves of its export and sheet files, in the mode that suits them.

    ``status`` tells why an experiment has no curves: ``no_data``, ``no_peptide_column`` or
    ``no_dilution_column`` (for its mode); else it is ``ok``. An experiment without curves gives one row.
    With ``output_path`` the full results are written there, replacing earlier ones.
    """
    return _calibrate(experiments, read_export_files(export_lines).rows, sheet_lines, output_path)


def _calibrate(experiments: DataFrame, rows: DataFrame, sheet_lines: DataFrame,
               output_path: str | None = None) -> DataFrame:
    run = run_auto(rows, read_sheet_files(sheet_lines).rows, experiments, deduplicated=True, stored=True)
    if output_path is not None:
        run = write_auto_results(run, output_path)
    with_rows = rows.select("experiment_id").distinct().withColumn("has_rows", F.lit(True))
    has_dilutions = F.when(F.col("mode") == PAIRED, F.col("has_dilutions")).otherwise(F.col("has_days"))
    status = (F.when(F.col("has_rows").isNull(), "no_data")
              .when(~F.coalesce("has_peptides", F.lit(False)), "no_peptide_column")
              .when(~has_dilutions, "no_dilution_column").otherwise("ok"))
    judged = (run.modes.join(with_rows, "experiment_id", "left")
              .join(sheet_columns_found(sheet_lines), "experiment_id", "left")
              .select("experiment_id", status.alias("status"), "mode"))
    return (judged.join(curves_of(run).drop("mode"), "experiment_id", "left")
            .select("experiment_id", "status", "mode", "peptide", "curve", "n_points", "slope",
                    "intercept", "r2"))


def reexport_curve_changes(experiments: DataFrame, transitions: DataFrame, sheet_cells: DataFrame,
                           export_lines: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Fitted curves of the loaded tables beside those of newly exported files, for the peptides in the files.

    ``change`` is ``both``, ``added`` (only the files give the curve) or ``removed``. Nothing is loaded.
    """
    rows = read_export_files(export_lines).rows
    exported = stage_table(rows.where(F.col("peptide").isNotNull()).select("experiment_id", "peptide").distinct(),
                           "exported-peptides")
    # Only these peptides are compared, but the mode depends on all rows of an experiment. So the loaded rows
    # are chosen by experiment, and the sheet, without which there are no points, by peptide.
    loaded = transitions.join(F.broadcast(exported.select("experiment_id").distinct()), "experiment_id", "left_semi")
    sheet = stage_table(sheet_rows_of(sheet_cells, exported), "exported-sheet-rows")
    old = curves_of(run_auto(loaded, sheet, experiments))
    new = _calibrate(experiments, rows, sheet_lines)

    def side(curves: DataFrame, name: str) -> DataFrame:
        return curves.where(F.col("slope").isNotNull()).select(
            *CURVE_KEY, F.col("slope").alias(f"{name}_slope"), F.col("r2").alias(f"{name}_r2"))

    change = (F.when(F.col("old_slope").isNull(), "added").when(F.col("new_slope").isNull(), "removed")
              .otherwise("both"))
    ratio = F.when(F.col("old_slope") != 0, F.col("new_slope") / F.col("old_slope") - 1)
    return side(old, "old").join(side(new, "new"), list(CURVE_KEY), "full").select(
        *CURVE_KEY, change.alias("change"), "old_slope", "new_slope", ratio.alias("slope_change"),
        "old_r2", "new_r2")
