"""Single-intensity calibration: precursor intensity on concentration, with QC.

Plan:

1. current rows, precursor ions only, annotated with day, condition, wash and
   the charged ion label;
2. intensity cells (partial aggregate) joined to the sheet's day columns;
3. one least-squares line per (experiment, peptide, regression_category);
4. the fit and its per-curve QC joined back to the cells.

``calibrate_basic`` is the same plan for experiments whose run names carry no
condition or wash: such experiments are pooled into one condition ``all``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakline.operators.curves import INTENSITY_CURVE_KEY, fit_intensity_curves, regression_category
from peakline.operators.intensities import cells_from_rows, pool_unlabelled_experiments, precursor_rows
from peakline.operators.joins import join_intensity_concentrations
from peakline.operators.qc import INTENSITY_QC_COLUMNS, intensity_qc_columns
from peakline.operators.sheets import unpivot_timepoints
from peakline.session import stage_table, staged_until_written, write_results

INTENSITY_COLUMNS = (
    "experiment_id", "peptide", "protein", "day", "condition", "wash_type",
    "fragment_ion_charged", "area_mean", "area_std", "area_count", "area_sum",
    "concentration_ng_mL", "regression_category", "r2", "intercept", "slope",
    *INTENSITY_QC_COLUMNS,
)


def intensity_points(transitions: DataFrame, sheet_cells: DataFrame, deduplicated: bool = False,
                     pool_unlabelled: bool = False, staged: bool = True,
                     pool_eligible: DataFrame | None = None) -> DataFrame:
    """Cells with their concentration and regression category (before fitting).

    Keeps ``day_text`` for ordering the written result. With ``staged`` the
    points (and, when pooling, the precursor rows the pooling flag is read
    from) are written once under the checkpoint folder, since each feeds an
    aggregate that is joined back to it. ``pool_eligible`` limits pooling to
    the experiments it lists (see :func:`pool_unlabelled_experiments`).
    """
    rows = precursor_rows(transitions, deduplicated)
    if pool_unlabelled:
        if staged:
            rows = stage_table(rows, "precursor-rows")
        rows = pool_unlabelled_experiments(rows, pool_eligible)
    cells = cells_from_rows(rows)
    points = join_intensity_concentrations(cells, unpivot_timepoints(sheet_cells))
    points = points.withColumn("regression_category", regression_category())
    return stage_table(points, "intensity-points") if staged else points


def intensity_result(transitions: DataFrame, sheet_cells: DataFrame, deduplicated: bool = False,
                     pool_unlabelled: bool = False, staged: bool = True,
                     pool_eligible: DataFrame | None = None) -> DataFrame:
    """Full single-mode result, keeping ``day_text`` for ordering."""
    points = intensity_points(transitions, sheet_cells, deduplicated, pool_unlabelled, staged,
                              pool_eligible)
    fits = fit_intensity_curves(points)
    curve = fits.select(*INTENSITY_CURVE_KEY, "n_points", "r2", "intercept", "slope", *intensity_qc_columns())
    return points.join(curve, list(INTENSITY_CURVE_KEY), "left")


def calibrate_intensity(transitions: DataFrame, sheet_cells: DataFrame,
                        deduplicated: bool = False, pool_unlabelled: bool = False,
                        output_path: str | None = None) -> DataFrame:
    """Per experiment: intensity cells with their curve fit and QC (25 columns).

    With ``output_path`` the result table is written there, replacing an earlier one, and
    returned as written; no intermediate table is left.
    """
    if output_path is None:
        result = intensity_result(transitions, sheet_cells, deduplicated, pool_unlabelled)
        return result.select(*INTENSITY_COLUMNS)
    with staged_until_written(transitions.sparkSession):
        return write_results(calibrate_intensity(transitions, sheet_cells, deduplicated, pool_unlabelled), output_path)


def calibrate_basic(transitions: DataFrame, sheet_cells: DataFrame,
                    deduplicated: bool = False, output_path: str | None = None) -> DataFrame:
    """Intensity calibration treating runs without condition tokens as one condition."""
    return calibrate_intensity(transitions, sheet_cells, deduplicated, True, output_path)
