"""Isotope-paired calibration: heavy/light ratio curves with QC.

Plan, all lazy and built from DataFrame operators:

1. current rows (one per export line) of experiments that hold isotope pairs;
2. complete pairs and their heavy/light ratios, one shuffle on the pair key;
3. join to the sheet's unit-bearing dilution columns, drop unusable points;
4. curve labels, one least-squares line per (experiment, peptide, plot_cat);
5. QC per (experiment, peptide, fit_param_grp) over the fitted curves, weighted by
   their points; fits and QC joined to the points at once.

Fits and curve weights are partial aggregates that shrink to one row per curve
before their shuffle; the join to the points broadcasts that small table when Spark's
size checks allow, so the point rows themselves are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.operators.annotate import dilution_run_columns
from peakline.operators.current import current_rows_in_place
from peakline.operators.curves import RATIO_CURVE_KEY, fit_ratio_curves, label_ratio_points
from peakline.operators.joins import join_ratio_concentrations
from peakline.operators.pairs import ratio_expr, ratios_by_level
from peakline.operators.profile import of_paired_experiments
from peakline.operators.qc import QC_KEY, RATIO_QC_COLUMNS, with_ratio_qc
from peakline.operators.sheets import unpivot_dilutions
from peakline.session import stage_table, staged_until_written, write_results

PAIRED_COLUMNS = (
    "experiment_id", "peptide", "replicate", "product_charge", "fragment_ion",
    "area_ratio", "area_min", "area_max", "peptide_dilution_name", "peptides", "dilution",
    "heavy_conc", "plot_cat", "plot_cat_grp", "order_comp", "rep_partial",
    "r2", "intercept", "gradient", "fit_param_grp", *RATIO_QC_COLUMNS,
)

# What is measured or known of a point; its ratio, names and labels follow from these.
MEASURED_COLUMNS = ("experiment_id", "peptide", "product_charge", "fragment_raw", "area_min", "area_max", "heavy_conc")
FIT_COLUMNS = ("n_points", "r2", "intercept", "gradient", *RATIO_QC_COLUMNS)


def with_labels(points: DataFrame, replicate: str = "replicate") -> DataFrame:
    """Adds the ratio, names and labels of points that have only :data:`MEASURED_COLUMNS` and their run.

    They are several times as long as what they follow from, so points move and are staged without them.
    """
    plot_cat = C.plot_cat_of("peptide", "fragment_raw", "product_charge")
    return points.select(
        "*", ratio_expr().alias("area_ratio"), F.col("peptide").alias("peptides"),
        *dilution_run_columns("peptide", replicate), plot_cat.alias("plot_cat"),
        C.plot_cat_grp_of(plot_cat).alias("plot_cat_grp"),
        C.charged_fragment("fragment_raw", "product_charge").alias("fragment_ion"))


def paired_points(transitions: DataFrame, sheet_cells: DataFrame,
                  deduplicated: bool = False) -> DataFrame:
    """Labelled calibration points of every experiment (before fitting)."""
    cur = transitions if deduplicated else current_rows_in_place(transitions)
    ratios = ratios_by_level(cur, deduplicated=True)
    points = join_ratio_concentrations(ratios, unpivot_dilutions(sheet_cells))
    return label_ratio_points(points)


def fitted_paired_curves(points: DataFrame) -> DataFrame:
    """One row per QC group and curve: its ``weight`` (points there), the curve's fit and its group's QC."""
    weights = points.groupBy(*QC_KEY, "plot_cat").agg(F.count(F.lit(1)).alias("weight"))
    curves = weights.join(fit_ratio_curves(points), list(RATIO_CURVE_KEY))
    return with_ratio_qc(curves)


PAIRED_INPUT_COLUMNS = ("experiment_id", "row_pos", "peptide", "replicate", "precursor_mz",
                        "product_charge", "fragment_ion", "area")


def gated_points(transitions: DataFrame, sheet_cells: DataFrame, deduplicated: bool = False,
                 only_paired: bool = True, staged: bool = True) -> DataFrame:
    """Labelled calibration points, with ``only_paired`` of the experiments that hold isotope pairs.

    With ``staged`` (the default) the current rows and the calibration points
    are each written once under the checkpoint folder, because both feed an
    aggregate that is joined back to them; without it Spark would recompute
    their shuffles for every use.
    """
    cur = transitions if deduplicated else current_rows_in_place(transitions)
    cur = cur.select(*PAIRED_INPUT_COLUMNS)
    if staged and only_paired:
        cur = stage_table(cur, "paired-current-rows")
    if only_paired:
        cur = of_paired_experiments(cur)
    points = paired_points(cur, sheet_cells, deduplicated=True)
    if not staged:
        return points
    return with_labels(stage_table(points.select(*MEASURED_COLUMNS, "replicate_norm"), "paired-points"), "replicate_norm")


def paired_curves(transitions: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """The fitted curves of the experiments that hold isotope pairs, one row per QC group and curve."""
    return fitted_paired_curves(gated_points(transitions, sheet_cells))


def result_points(transitions: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """The rows of :func:`paired_result` without fits and QC, for reports that need neither."""
    return gated_points(transitions, sheet_cells).withColumnRenamed("replicate_norm", "replicate")


def paired_result(transitions: DataFrame, sheet_cells: DataFrame,
                  deduplicated: bool = False, only_paired: bool = True,
                  staged: bool = True) -> DataFrame:
    """Full paired result, keeping the raw fragment name for ordering."""
    points = gated_points(transitions, sheet_cells, deduplicated, only_paired, staged)
    result = points.join(fitted_paired_curves(points).drop("weight"), [*QC_KEY, "plot_cat"], "left")
    return result.withColumnRenamed("replicate_norm", "replicate")


def complete_results(paired: DataFrame) -> DataFrame:
    """The columns of :func:`paired_result`, with labels only made once the points have met their curves."""
    return with_labels(moved_results(paired))


def moved_results(paired: DataFrame) -> DataFrame:
    """Results without what :func:`with_labels` can add again."""
    return paired.select(*MEASURED_COLUMNS, "replicate", *FIT_COLUMNS)


def calibrate_paired(transitions: DataFrame, sheet_cells: DataFrame,
                     deduplicated: bool = False, only_paired: bool = True,
                     output_path: str | None = None) -> DataFrame:
    """Heavy/light ratio calibration points with fit and QC (32 columns).

    With ``only_paired`` (the default) experiments without isotope pairs are
    skipped, as the processing-mode profile would route them elsewhere. With
    ``output_path`` the result table is written there, replacing an earlier one, and
    returned as written; no intermediate table is left.
    """
    if output_path is None:
        return complete_results(paired_result(transitions, sheet_cells, deduplicated, only_paired)).select(*PAIRED_COLUMNS)
    with staged_until_written(transitions.sparkSession):
        return write_paired_results(paired_result(transitions, sheet_cells, deduplicated, only_paired), output_path)


def write_paired_results(paired: DataFrame, path: str, *more: str) -> DataFrame:
    """Write the columns of the paired result, and ``more`` of :func:`paired_result`, as :func:`write_results` does."""
    return write_results(moved_results(paired), path, lambda rows: with_labels(rows).select(*PAIRED_COLUMNS, *more))


def order_results(paired: DataFrame) -> DataFrame:
    """File order of paired results: a 0-based ``idx`` per experiment, sorting
    by peptide, replicate, product charge, then fragment without its charge
    suffix, as the written result lists them.

    ``paired`` is the output of :func:`paired_result` or :func:`result_points` (they keep ``fragment_raw``).
    """
    return indexed_results(paired).select("experiment_id", "idx", "peptide", "replicate",
                                          "product_charge", "fragment_ion")


def indexed_results(paired: DataFrame) -> DataFrame:
    """Result rows with a 0-based ``idx`` in file order, per experiment.

    The index is computed in three distributed steps instead of one window over
    a whole experiment: rows are numbered within each (peptide, replicate)
    block; a block's offset within its peptide is the running total of the row
    counts of the peptide's earlier blocks (one row per run); a peptide's offset
    within the experiment is the running total over a one-row-per-peptide
    table. No window holds more than one experiment's peptides or one
    peptide's runs, so even the spike-in standard in the largest experiment
    splits into small pieces.
    """
    block = ("experiment_id", "peptide", "replicate")
    peptide_key = ("experiment_id", "peptide")
    in_block = Window.partitionBy(*block).orderBy(F.col("product_charge").asc(),
                                                  F.col("fragment_raw").asc())
    numbered = paired.withColumn("_pos", F.row_number().over(in_block) - 1)
    counts = paired.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    blocks_before = (Window.partitionBy(*peptide_key).orderBy("replicate")
                     .rowsBetween(Window.unboundedPreceding, -1))
    block_offsets = counts.withColumn("_boff", F.coalesce(F.sum("_n").over(blocks_before), F.lit(0)))
    peptides = counts.groupBy(*peptide_key).agg(F.sum("_n").alias("_pn"))
    peptides_before = (Window.partitionBy("experiment_id").orderBy("peptide")
                       .rowsBetween(Window.unboundedPreceding, -1))
    peptide_offsets = peptides.select(
        *peptide_key, F.coalesce(F.sum("_pn").over(peptides_before), F.lit(0)).alias("_poff"))
    offsets = (block_offsets.join(peptide_offsets, list(peptide_key))
               .select(*block, (F.col("_poff") + F.col("_boff")).alias("_offset")))
    return (numbered.join(offsets, list(block))
            .withColumn("idx", (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_pos", "_offset"))
