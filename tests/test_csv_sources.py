"""CSV sources split over many tasks keep gap-free, 1-based file order."""

from __future__ import annotations

import os
import tempfile

import pytest

from peakline.sources.csv import read_concentration_sheet_csv, read_transitions_csv

HEADER = " peptide ,Protein,Replicate,Precursor Mz,Precursor Charge,Product Mz,Product Charge,Fragment Ion,Area"


def _small_splits(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                          "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    return old


def test_export_row_pos_is_line_number_across_splits(spark):
    n = 3000
    folder = tempfile.mkdtemp(prefix="peakline-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        for i in range(1, n + 1):
            area = "#N/A" if i % 7 == 0 else str(float(i))
            f.write(f"PEP{i % 5},PR,D1_a_b_{i % 3},500.1,2,300.2,1,y7,{area}\n")
    old = _small_splits(spark)
    try:
        df = read_transitions_csv(spark, path, experiment_id=3)
        assert df.rdd.getNumPartitions() > 1
        rows = df.select("experiment_id", "row_pos", "area", "peptide").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted(r["row_pos"] for r in rows) == list(range(1, n + 1))
    for r in rows:
        assert r["experiment_id"] == 3
        expected = None if r["row_pos"] % 7 == 0 else float(r["row_pos"])
        assert r["area"] == expected
        assert r["peptide"] == f"PEP{r['row_pos'] % 5}"


def test_sheet_rows_are_numbered_across_splits(spark):
    n = 1500
    folder = tempfile.mkdtemp(prefix="peakline-sheet-")
    path = os.path.join(folder, "sheet.csv")
    with open(path, "w") as f:
        f.write("Peptides,D1 (ng/mL),Description\n")
        for i in range(1, n + 1):
            f.write(f"PEP{i},{i}.5,row {i}\n")
    old = _small_splits(spark)
    try:
        cells = read_concentration_sheet_csv(spark, path, experiment_id=9).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(cells) == 3 * n
    peptides = {c["sheet_row"]: c["value"] for c in cells if c["sheet_col"] == 1}
    assert peptides == {i: f"PEP{i}" for i in range(1, n + 1)}
    assert {c["header"] for c in cells} == {"Peptides", "D1 (ng/mL)", "Description"}


def test_missing_tokens_repeated_headers_and_unusable_sheets(spark, tmp_path):
    # Made-up files with what such exports get wrong.
    export = tmp_path / "export.csv"
    export.write_text("Peptide,Protein,Replicate,Precursor Mz,Product Mz,Product Charge,Fragment Ion,Area\n"
                      "AAK,#N/A,D1_a_b_1,400.1,300.2,1,y3,12.5\n")
    row = read_transitions_csv(spark, str(export)).first()
    assert row["protein"] is None and row["precursor_charge"] is None and row["area"] == 12.5
    sheet = tmp_path / "sheet.csv"
    sheet.write_text("Peptides,D2 (ng/mL),D2 (ng/mL),D3 (ng/mL)\nAAK,1,2,3\n")
    cells = read_concentration_sheet_csv(spark, str(sheet)).collect()
    assert [(c["header"], c["value"]) for c in sorted(cells, key=lambda c: c["sheet_col"])] == [
        ("Peptides", "AAK"), ("D2 (ng/mL)", "1"), ("D2 (ng/mL)", "2"), ("D3 (ng/mL)", "3")]
    for headers in ("Sequence,D2 (ng/mL)", "Peptides,Description"):
        sheet.write_text(f"{headers}\nAAK,1\n")
        with pytest.raises(ValueError):
            read_concentration_sheet_csv(spark, str(sheet))
