"""Reports on samples, on small built rows with hand-worked results."""

from __future__ import annotations

import pytest

from peakline.plans.samples import compare_preparations, fragment_interference, protein_quantities
from peakline.sources.tables import SHEET_CELLS_SCHEMA

ROW = ("experiment_id bigint, row_pos bigint, peptide string, protein string, replicate string, "
       "precursor_mz double, product_charge int, fragment_ion string, area double, loaded_at timestamp")


def transitions(spark, pairs):
    """Light and heavy rows of (peptide, protein, replicate, fragment, light, heavy)."""
    rows = []
    for peptide, protein, replicate, fragment, *areas in pairs:
        for mz, area in zip((500.0, 504.0), areas):
            rows.append((1, len(rows) + 1, peptide, protein, replicate, mz, 1, fragment, area, None))
    return spark.createDataFrame(rows, ROW)


def test_protein_quantities(spark):
    """Ratios equal concentrations; D9 is not on the sheet. R belongs to two proteins, N to none."""
    def runs(peptide, protein, factor=1.0):
        return [(peptide, protein, f"D{d}_a_1", "y4", 10.0, 10.0 * d * factor) for d in (1, 2, 9)]

    rows = transitions(spark, runs("P", "X;Y") + runs("Q", "X;Y", 2.0) + runs("N", None)
                       + runs("R", "X;Y")[:2] + runs("R", "Z")[2:] + [("P", "X;Y", "D8_a_1", "y4", 0.0, 5.0)])
    names = ["Peptides", "D1 (ng/mL)", "D2 (ng/mL)"]
    values = {"P": (1, 2), "Q": (2, 4), "R": (1, 2), "N": (1, 2)}
    cells = [(1, i, j, h, str(v)) for i, (p, c) in enumerate(values.items(), 1) for j, (h, v) in enumerate(zip(names, (p, *c)), 1)]
    found = protein_quantities(rows.union(rows), spark.createDataFrame(cells, SHEET_CELLS_SCHEMA)).collect()
    got = {r.replicate_norm: (r.protein, r.n_peptides, r.median_conc, r.min_conc, r.max_conc) for r in found}
    assert got == {f"D{d}_a_1": ("X;Y", 2, pytest.approx(1.5 * d), pytest.approx(d), pytest.approx(2 * d)) for d in (1, 2, 9)}


def test_compare_preparations(spark):
    """Ion P responds 1 to 3, ion Q 2 to 2; ion R lacks a preparation and S has slopes that cancel out."""
    slopes = {"P": (1, 3), "Q": (2, 2), "R": (5,), "S": (1, -1)}
    points = [(1, p, "precursor_2+", "cyto", wash, float(x), float(100 + s * x))
              for p, both in slopes.items() for wash, s in zip(("W", "WW"), both) for x in (1, 2, 4)]
    table = spark.createDataFrame(points, "experiment_id bigint, peptide string, fragment_ion_charged string, "
                                  "condition string, wash_type string, concentration_ng_mL double, area_mean double")
    for factor in (1, 1000):
        found = compare_preparations(table.selectExpr("* except (area_mean)", f"area_mean * {factor} as area_mean")).collect()
        assert {(r.wash_type, r.n_ions, round(r.median_relative_slope, 9), round(r.median_r2, 9)) for r in found} == {
            ("W", 2, 0.75, 1.0), ("WW", 2, 1.25, 1.0)}


def test_fragment_interference(spark):
    rows = transitions(spark, [
        ("P", "X", "D1_a_1", "y4", 10.0, 100.0), ("P", "X", "D1_a_1", "y5", 30.0, 100.0),
        ("P", "X", "D1_a_1", "y6", 0.0, 100.0), ("P", "X", "D1_a_1", "y7", None, 100.0),
        ("P", "X", "D2_a_1", "y4", 10.0, 100.0),
        ("P", "X", "1_b_1", "y4", 10.0, 20.0), ("P", "X", "1_b_1", "y5", 10.0, 22.0)])
    found = {(r.replicate_norm, r.fragment_ion): r for r in fragment_interference(rows).collect()}
    assert {k: r.interfered for k, r in found.items()} == {
        ("D1_a_1", "y4"): True, ("D1_a_1", "y5"): True, ("D1_b_1", "y4"): False, ("D1_b_1", "y5"): False}
    first = found["D1_a_1", "y4"]
    assert (first.light_share, first.heavy_share, first.deviation) == pytest.approx((0.25, 0.5, 1.0))
