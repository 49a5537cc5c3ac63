"""Job entry points: each reads the input tables from a folder and returns the
job's result as a lazy DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds
``transitions.parquet``, ``sheet_cells.parquet`` and ``experiments.parquet``;
jobs on CSV files read their lines from ``export_lines.parquet`` and ``sheet_lines.parquet``.
The functions are thin: they read with declared schemas and call the
DataFrame operators of :mod:`peakline.operators` and :mod:`peakline.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.operators import annotate, audits, intensities, misspelt, pairs, profile, qc, sheets, sketches
from peakline.operators.current import staged_current_rows
from peakline.operators.curves import fit_intensity_curves, fit_ratio_curves, label_ratio_points
from peakline.operators.joins import join_intensity_concentrations, join_ratio_concentrations
from peakline.plans import (auto, files, intensity, paired, proteins, reports, robust, samples,
                            saturation, standards)
from peakline.session import stage_table, work_path
from peakline.sources import ingest
from peakline.sources.files import read_export_files, read_sheet_files, unusable_sheets
from peakline.sources.tables import read_table


def _t(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transitions")


def _s(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def _e(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "experiments")


# --- calibration ---------------------------------------------------------------

def calibrate_paired_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paired heavy/light calibration of the experiments that hold isotope pairs, as written."""
    return paired.calibrate_paired(_t(spark, folder), _s(spark, folder),
                                   output_path=work_path(spark, "paired-results"))


def calibrate_intensity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Single-intensity calibration of every experiment, as written."""
    return intensity.calibrate_intensity(_t(spark, folder), _s(spark, folder),
                                         output_path=work_path(spark, "intensity-results"))


def calibrate_basic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intensity calibration pooling runs of experiments without condition tokens, as written."""
    return intensity.calibrate_basic(_t(spark, folder), _s(spark, folder),
                                     output_path=work_path(spark, "basic-results"))


def order_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """File order and 0-based index of the paired results."""
    return paired.order_results(paired.result_points(_t(spark, folder), _s(spark, folder)))


# --- building blocks -------------------------------------------------------------

def normalize_replicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.normalize_replicates(_t(spark, folder))


def annotate_dilution_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.annotate_dilution_runs(_t(spark, folder))


def annotate_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.annotate_conditions(_t(spark, folder))


def label_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.label_curves(_t(spark, folder))


def filter_precursor_ions_job(spark: SparkSession, folder: str) -> DataFrame:
    return (intensities.filter_precursor_ions(_t(spark, folder))
            .select("experiment_id", "row_pos", "peptide", "protein", "replicate",
                    "product_charge", "area"))


def filter_complete_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.filter_complete_pairs(_t(spark, folder))


def isotope_area_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.isotope_area_ratios(_t(spark, folder))


def pair_size_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pair_size_histogram(_t(spark, folder))


def incomplete_isotope_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    cur = staged_current_rows(_t(spark, folder))
    paired_exps = profile.detect_isotope_pairs(cur, deduplicated=True).where(F.col("has_pairs"))
    return pairs.incomplete_isotope_pairs(cur, paired_exps, deduplicated=True)


def unpivot_dilutions_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.unpivot_dilutions(_s(spark, folder))


def unpivot_timepoints_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.unpivot_timepoints(_s(spark, folder))


def join_ratio_concentrations_job(spark: SparkSession, folder: str) -> DataFrame:
    ratios = pairs.isotope_area_ratios(_t(spark, folder))
    joined = join_ratio_concentrations(ratios, sheets.unpivot_dilutions(_s(spark, folder)))
    return joined.select("experiment_id", "peptide", "replicate_norm", "product_charge",
                         "fragment_ion", "area_ratio", "area_min", "area_max", "dilution",
                         "heavy_conc", "peptides")


def aggregate_intensities_job(spark: SparkSession, folder: str) -> DataFrame:
    return intensities.aggregate_intensities(_t(spark, folder))


def join_intensity_concentrations_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = intensities.aggregate_intensities(_t(spark, folder))
    return join_intensity_concentrations(cells, sheets.unpivot_timepoints(_s(spark, folder)))


def fit_ratio_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ratio_fits(spark, folder).select("experiment_id", "peptide", "plot_cat", "n_points",
                                           "gradient", "intercept", "r2")


def fit_intensity_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    points = intensity.intensity_points(_t(spark, folder), _s(spark, folder), staged=False)
    return fit_intensity_curves(points).select("experiment_id", "peptide", "regression_category",
                                               "n_points", "slope", "intercept", "r2")


def dixon_q_job(spark: SparkSession, folder: str) -> DataFrame:
    return qc.dixon_q(paired.paired_curves(_t(spark, folder), _s(spark, folder)), "gradient")


def ratio_fit_qc_job(spark: SparkSession, folder: str) -> DataFrame:
    curves = paired.paired_curves(_t(spark, folder), _s(spark, folder))
    return curves.select(*qc.QC_KEY, *qc.RATIO_QC_COLUMNS).distinct()


def intensity_fit_qc_job(spark: SparkSession, folder: str) -> DataFrame:
    result = intensity.intensity_result(_t(spark, folder), _s(spark, folder))
    return qc.intensity_fit_qc(result)


# --- profiling -------------------------------------------------------------------

def detect_isotope_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.detect_isotope_pairs(_t(spark, folder))


def detect_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.detect_conditions(_t(spark, folder))


def profile_dataset_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_dataset(_t(spark, folder), _s(spark, folder))


# --- routing, summaries and outputs ------------------------------------------------

def _auto_run(spark: SparkSession, folder: str) -> auto.AutoRun:
    return auto.written_run(_t(spark, folder), _s(spark, folder), _e(spark, folder),
                            work_path(spark, "calibration-results"))


def calibrate_auto_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route every experiment, write paired and single results as two tables,
    and report each experiment's mode and result row count."""
    return auto.auto_summary(_auto_run(spark, folder))


def summarize_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return auto.summarize_results(_auto_run(spark, folder))


def worst_curves_top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return auto.worst_curves_top_k(_auto_run(spark, folder), k=10)


def write_calibration_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return auto.write_calibration_csv(_auto_run(spark, folder), work_path(spark, "calibration-csv"))


def drop_invalid_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return auto.drop_invalid_points(_t(spark, folder), _s(spark, folder), _e(spark, folder))


# --- ingest ------------------------------------------------------------------------

def ingest_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current typed rows written partitioned by experiment (quarantine beside them)."""
    out = ingest.ingest_transitions(_t(spark, folder), _e(spark, folder),
                                    work_path(spark, "transitions-ingest"))
    return out.current


def ingest_concentration_sheets_job(spark: SparkSession, folder: str) -> DataFrame:
    sheets_in = sheets.ingest_concentration_sheets(_s(spark, folder))
    written = ingest.write_concentration_sheets(sheets_in, work_path(spark, "sheet-ingest"))
    return written.long


def read_export_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of all CSV exports, with a quarantine of unreadable lines written beside."""
    read = read_export_files(read_table(spark, folder, "export_lines"))
    read.quarantine.write.parquet(work_path(spark, "export-quarantine"))
    return read.rows


def read_sheet_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of all CSV sheets; unreadable lines and unusable sheets are written beside."""
    lines = read_table(spark, folder, "sheet_lines")
    read = read_sheet_files(lines)
    read.quarantine.write.parquet(work_path(spark, "sheet-quarantine"))
    unusable_sheets(lines).write.parquet(work_path(spark, "unusable-sheets"))
    return read.rows


# --- calibration from files --------------------------------------------------------

def calibrate_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curves of every registered experiment from its CSV files; full results are written beside."""
    return files.calibrate_files(_e(spark, folder), read_table(spark, folder, "export_lines"),
                                 read_table(spark, folder, "sheet_lines"),
                                 work_path(spark, "file-calibration"))


def reexport_curve_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curves that newly exported files would change against the loaded data."""
    return files.reexport_curve_changes(_e(spark, folder), _t(spark, folder), _s(spark, folder),
                                        read_table(spark, folder, "export_lines"),
                                        read_table(spark, folder, "sheet_lines"))


# --- audits and sketches -----------------------------------------------------------

def dedupe_transition_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dedupe_transition_loads(_t(spark, folder))


def late_load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_load_report(_t(spark, folder), limit_hours=24.0)


def missing_area_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_area_summary(_t(spark, folder))


def multi_protein_peptides_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.multi_protein_peptides(_t(spark, folder))


def experiment_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.experiment_inventory(_e(spark, folder), _t(spark, folder), _s(spark, folder))


def lab_monthly_throughput_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.lab_monthly_throughput(_e(spark, folder), _t(spark, folder))


def spike_in_standard_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return audits.spike_in_standard_trend(_t(spark, folder))


def replicate_name_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return annotate.replicate_name_audit(_t(spark, folder))


def sheet_header_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_header_audit(_s(spark, folder))


def sheet_peptide_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_peptide_mismatch(_t(spark, folder), _s(spark, folder))


def misspelt_sheet_peptides_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet peptides with up to two typing errors and the measured peptides that they stand for."""
    return misspelt.misspelt_sheet_peptides(_t(spark, folder), _s(spark, folder))


def duplicate_sheet_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.duplicate_sheet_rows(_s(spark, folder))


def approx_distinct_peptides_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_peptides(_t(spark, folder))


def approx_area_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_area_quantiles(_t(spark, folder))


def approx_top_fragments_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_fragments(_t(spark, folder), k=20)


# --- reports on results --------------------------------------------------------------

def _paired(spark: SparkSession, folder: str) -> DataFrame:
    return paired.paired_result(_t(spark, folder), _s(spark, folder))


def _ratio_fits(spark: SparkSession, folder: str) -> DataFrame:
    points = stage_table(paired.paired_points(_t(spark, folder), _s(spark, folder)),
                         "ratio-points")
    return fit_ratio_curves(points)


def back_calculated_concentrations_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.back_calculated_concentrations(_paired(spark, folder))


def peptide_lloq_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest known concentration each paired curve reads back within 20%."""
    return reports.peptide_lloq(_paired(spark, folder))


def curve_linearity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Residual runs test per fitted paired curve, flagging suspected curvature."""
    return reports.curve_linearity_check(_paired(spark, folder))


def calibration_residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calibration_residuals(intensity.calibrate_intensity(_t(spark, folder),
                                                                       _s(spark, folder)))


def replicate_cv_by_level_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.replicate_cv_by_level(paired.result_points(_t(spark, folder), _s(spark, folder)))


def peptide_best_fragment_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peptide_best_fragment(_ratio_fits(spark, folder))


def cross_experiment_slope_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cross_experiment_slope_drift(_ratio_fits(spark, folder), _e(spark, folder))


def protein_curve_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.protein_curve_summary(intensity.calibrate_intensity(_t(spark, folder),
                                                                       _s(spark, folder)))


def quantify_unknown_replicates_job(spark: SparkSession, folder: str) -> DataFrame:
    cur = staged_current_rows(_t(spark, folder))
    ratios = stage_table(pairs.isotope_area_ratios(cur, deduplicated=True), "ratios")
    dil = sheets.unpivot_dilutions(_s(spark, folder))
    points = label_ratio_points(join_ratio_concentrations(ratios, dil))
    return reports.quantify_unknown_replicates(ratios, dil, fit_ratio_curves(points))


def q_test_rejection_refit_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.q_test_rejection_refit(paired.result_points(_t(spark, folder), _s(spark, folder)))


def protein_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Protein amounts per run from the best curve of each peptide."""
    return samples.protein_quantities(_t(spark, folder), _s(spark, folder))


def compare_preparations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Response and linearity of each experiment's sample preparations."""
    return samples.compare_preparations(intensity.intensity_points(_t(spark, folder), _s(spark, folder)))


def fragment_interference_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fragment ions that another substance disturbs in a run."""
    return samples.fragment_interference(_t(spark, folder))


# --- order of runs, standards and proteins ------------------------------------------

def acquisition_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument sessions of each experiment, parted by pauses of more than four hours."""
    return standards.acquisition_sessions(_t(spark, folder))


def standard_normalised_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Peak areas relative to the spike-in standard last measured."""
    return standards.standard_normalised_areas(_t(spark, folder))


def standard_change_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting steps in the spike-in standard's signal."""
    return standards.standard_change_points(_t(spark, folder))


def protein_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relative amount of each protein in each run, by median polish."""
    return standards.protein_profiles(_t(spark, folder))


def protein_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Protein groups over all experiments, and the fewest that explain all peptides."""
    return proteins.protein_groups(_t(spark, folder))


def saturating_curve_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Levelling-off curves of all intensity curves, unlabelled runs pooled."""
    points = intensity.intensity_points(_t(spark, folder), _s(spark, folder), pool_unlabelled=True)
    return saturation.saturating_curve_fit(points)


def robust_curve_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines through the paired curves that a few bad levels can't bend."""
    return robust.robust_curve_fit(_paired(spark, folder))
