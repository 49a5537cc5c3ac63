"""Closed-form calibration examples, read through the CSV sources."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from peakline.plans.intensity import calibrate_basic, calibrate_intensity
from peakline.plans.paired import calibrate_paired
from peakline.sources.csv import (read_concentration_sheet_csv,
                                  read_transitions_csv)

SHEET = """Peptides,D0 (ng/mL),D1 (ng/mL),D2 (ng/mL)
PEPA,0,10,20
PEPB,0,10,20
"""

PAIRED = """Peptide,Protein,Replicate,Precursor Mz,Precursor Charge,Product Mz,Product Charge,Fragment Ion,Area
PEPA,PR1,col1_S_A_01,500,2,400,1,b4,100
PEPA,PR1,col1_S_A_01,504,2,400,1,b4,100
PEPA,PR1,1_S_A_02,504,2,400,1,b4,200
PEPA,PR1,1_S_A_02,500,2,400,1,b4,100
PEPA,PR1,D2_S_A_03,500,2,400,1,b4,100
PEPA,PR1,D2_S_A_03,504,2,400,1,b4,400
PEPA,PR1,col1_S_A_01,500,2,800,1,y7,0
PEPA,PR1,col1_S_A_01,504,2,808,1,y7,5
PEPA,PR1,1_S_A_02,500,2,800,1,y7,100
PEPA,PR1,1_S_A_02,504,2,808,1,y7,100
PEPA,PR1,D2_S_A_03,500,2,800,1,y7,100
PEPA,PR1,D2_S_A_03,504,2,808,1,y7,200
PEPA,PR1,D2_S_A_03,500,2,600,1,y5,100
PEPA,PR1,D2_S_A_03,504,2,608,1,y5,#N/A
PEPA,PR1,D9_S_A_04,500,2,800,1,y7,100
PEPA,PR1,D9_S_A_04,504,2,808,1,y7,900
"""

SINGLE = """Peptide,Protein,Replicate,Precursor Mz,Precursor Charge,Product Mz,Product Charge,Fragment Ion,Area
PEPB,PR2,D1_x_cyto_W_1,600,2,600,2,precursor,90
PEPB,PR2,D1_x_cyto_W_2,600,2,600,2,precursor,110
PEPB,PR2,D2_x_cyto_W_3,600,2,600,2,precursor,200
PEPB,PR2,D2_x_cyto_WW_4,600,2,600,2,precursor,260
PEPB,PR2,D1_x_SDC_Sup_W_5,600,2,600,2,precursor,50
PEPB,PR2,D2_x_SDC_Sup_W_6,600,2,600,2,precursor,#N/A
PEPB,PR2,D1_x_cyto_W_1,600,2,600.5,2,precursor [M+1],999
PEPB,PR2,D1_x_cyto_7,600,2,600,2,precursor,999
"""

BASIC = """Peptide,Protein,Replicate,Precursor Mz,Precursor Charge,Product Mz,Product Charge,Fragment Ion,Area
PEPB,PR2,D1_run_1,600,2,600,2,precursor,90
PEPB,PR2,D1_run_2,600,2,600,2,precursor,110
PEPB,PR2,D2_run_3,600,2,600,2,precursor,200
PEPB,PR2,D2_run_4,600,2,600,2,precursor,260
"""


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="peakline-csv-")
    path = os.path.join(folder, "input.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def _inputs(spark, export_text):
    t = read_transitions_csv(spark, _csv(export_text)).coalesce(1)
    s = read_concentration_sheet_csv(spark, _csv(SHEET))
    return t, s


def approx(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_paired_example(spark):
    t, s = _inputs(spark, PAIRED)
    rows = calibrate_paired(t, s).collect()
    assert len(rows) == 5
    assert len(rows[0]) == 32
    got = sorted((r["replicate"], r["plot_cat"], r["dilution"], r["area_ratio"], r["heavy_conc"])
                 for r in rows)
    assert got == sorted([
        ("D1_S_A_02", "PEPA_b4_1+_1+", "D1", 2.0, 10.0),
        ("D1_S_A_02", "PEPA_y7_1+_1+", "D1", 1.0, 10.0),
        ("D2_S_A_03", "PEPA_b4_1+_1+", "D2", 4.0, 20.0),
        ("D2_S_A_03", "PEPA_y7_1+_1+", "D2", 2.0, 20.0),
        ("col1_S_A_01", "PEPA_b4_1+_1+", "D0", 1.0, 0.0),
    ])
    for r in rows:
        if r["plot_cat"].startswith("PEPA_b4"):
            assert approx(r["gradient"], 45 / 7) and approx(r["intercept"], -5)
            assert approx(r["r2"], 27 / 28)
            assert r["fragment_ion"] == "b4_1+" and r["plot_cat_grp"] == "PEPA_b4_1+"
        else:
            assert approx(r["gradient"], 10) and approx(r["intercept"], 0, 1e-9)
            assert approx(r["r2"], 1)
        assert r["fit_param_grp"] == "PEPA_S_A"
        s6 = math.sqrt(6)
        assert approx(r["mean_grad"], 55 / 7) and approx(r["stdv_grad"], 5 * s6 / 7)
        assert approx(r["cov_grad"], s6 / 11) and r["qtest_grad"] == 0
        assert approx(r["mean_intercept"], -3) and approx(r["stdv_intercept"], s6)
        assert approx(r["cov_intercept"], -s6 / 3) and r["qtest_intercept"] == 0
        assert approx(r["mean_r2"], 137 / 140) and approx(r["stdv_r2"], s6 / 140)
        assert approx(r["cov_r2"], s6 / 137) and r["qtest_r2"] == 0


def test_single_example(spark):
    t, s = _inputs(spark, SINGLE)
    rows = calibrate_intensity(t, s).collect()
    assert len(rows) == 5 and len(rows[0]) == 25
    by_key = {(r["day"], r["condition"], r["wash_type"]): r for r in rows}
    r = by_key[(1, "SDC_Sup", "W")]
    assert r["area_mean"] == 50 and r["area_std"] is None and r["area_count"] == 1
    assert r["slope"] is None and r["mean_r2"] is None
    r = by_key[(2, "SDC_Sup", "W")]
    assert r["area_mean"] is None and r["area_count"] == 0 and r["area_sum"] == 0
    r = by_key[(1, "cyto", "W")]
    assert approx(r["area_std"], math.sqrt(200)) and r["area_sum"] == 200
    for key in [(1, "cyto", "W"), (2, "cyto", "W"), (2, "cyto", "WW")]:
        r = by_key[key]
        assert approx(r["slope"], 13) and approx(r["intercept"], -30)
        assert approx(r["r2"], 169 / 196)
        assert r["regression_category"] == "PEPB_cyto_precursor_2+"
        assert approx(r["mean_slope"], 13) and r["std_slope"] == 0 and r["cv_slope"] == 0


def test_basic_example(spark):
    t, s = _inputs(spark, BASIC)
    rows = calibrate_basic(t, s).collect()
    assert len(rows) == 2
    assert sorted(r["area_mean"] for r in rows) == [100.0, 230.0]
    for r in rows:
        assert r["regression_category"] == "PEPB_all_precursor_2+"
        assert r["condition"] == "all" and r["wash_type"] == "all"
        assert approx(r["slope"], 13) and approx(r["intercept"], -30) and approx(r["r2"], 1)
    # Without pooling the runs carry no condition and drop out.
    assert calibrate_intensity(t, s).count() == 0
