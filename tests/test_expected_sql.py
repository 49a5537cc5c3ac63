"""Compare jobs with independent SQL statements of their results (DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from frames import diff_tables
from peakline.plans import expected_sql, jobs

CASES = [
    ("calibrate_paired", jobs.calibrate_paired_job, expected_sql.PAIRED_CALIBRATION_SQL),
    ("calibrate_intensity", jobs.calibrate_intensity_job, expected_sql.INTENSITY_CALIBRATION_SQL),
    ("calibrate_basic", jobs.calibrate_basic_job, expected_sql.BASIC_CALIBRATION_SQL),
]
CASES += [(name, getattr(jobs, f"{name}_job"), getattr(expected_sql, f"{name.upper()}_SQL")) for name in (
    "dedupe_transition_loads", "missing_area_summary", "detect_conditions", "detect_isotope_pairs",
    "pair_size_histogram", "isotope_area_ratios", "unpivot_dilutions", "unpivot_timepoints", "late_load_report",
    "sheet_header_audit", "normalize_replicates", "annotate_conditions", "annotate_dilution_runs", "label_curves",
    "filter_precursor_ions", "filter_complete_pairs", "incomplete_isotope_pairs", "aggregate_intensities",
    "join_intensity_concentrations", "fit_intensity_curves", "intensity_fit_qc", "join_ratio_concentrations",
    "fit_ratio_curves", "ratio_fit_qc", "dixon_q", "back_calculated_concentrations", "peptide_lloq",
    "curve_linearity_check", "replicate_cv_by_level", "peptide_best_fragment", "profile_dataset",
    "lab_monthly_throughput", "spike_in_standard_trend", "duplicate_sheet_rows", "calibration_residuals",
    "protein_curve_summary", "experiment_inventory", "replicate_name_audit", "sheet_peptide_mismatch",
    "quantify_unknown_replicates", "order_results", "calibrate_auto", "summarize_results", "worst_curves_top_k",
    "drop_invalid_points", "write_calibration_csv", "ingest_transitions", "ingest_concentration_sheets",
    "multi_protein_peptides", "cross_experiment_slope_drift",
)]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("transitions", "sheet_cells", "experiments"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}" if scale != "odd" else f"{data_dir}/odd"
    expected = duck(folder).sql(sql).df()
    actual = job(spark, folder).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert diff_tables(actual, expected) == []
