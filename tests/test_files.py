"""CSV files as tables of lines: reading against Python's csv module, and calibration from them."""

from __future__ import annotations

import csv

import duckdb
import pytest

from peakline.operators.sheets import sheet_rows_of, unpivot_dilutions, unpivot_timepoints
from peakline.plans.files import calibrate_files, reexport_curve_changes
from peakline.sources.csv import TRANSITION_HEADERS
from peakline.sources.files import csv_fields, file_headers, read_export_files, read_sheet_files, unusable_sheets
from peakline.sources.tables import LINES_SCHEMA, SHEET_CELLS_SCHEMA, read_table
from test_plans import plan_text

MISSING = {"", "#N/A", "N/A", "NA", "NAN", "NULL"}


def lines_of(spark, files: dict[int, list[str]]):
    rows = [(e, i, text) for e, lines in files.items() for i, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("line,fields", [
    ("a,b", ["a", "b"]), (",a,", ["", "a", ""]), ('"a,b",c', ["a,b", "c"]), ('"say ""x""",', ['say "x"', ""]),
    ('""', [""]), ('a"b,c', ['a"b', "c"]), ('a,"b,c', None), ('"a"b,c', None), (" a ,\\", [" a ", "\\"]),
])
def test_csv_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0]
    assert got == fields


def test_long_quoted_field(spark):
    text = 'x""' * 200_000
    got = spark.createDataFrame([(f'"{text}",b',)], "line string").select(csv_fields("line")).first()[0]
    assert got == ['x"' * 200_000, "b"]


def typed(name: str, text: str | None):
    if text is None or text.strip(" ").upper() in MISSING:
        return None
    if name in ("precursor_mz", "product_mz", "area"):
        return float(text)
    return int(float(text)) if name.endswith("charge") else text


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_exports_match_csv_module(spark, data_dir, scale):
    files: dict[int, list] = {}
    path = f"{data_dir}/{scale}/export_lines.parquet"
    for e, n, line in duckdb.sql(f"SELECT * FROM '{path}' ORDER BY 1, 2").fetchall():
        files.setdefault(e, []).append((n, line))
    expected, unreadable = set(), set()
    for e, lines in files.items():
        lines = [(n, line) for n, line in lines if line.strip()]
        header = [h.strip().lower() for h in next(csv.reader([lines[0][1]]))]
        for n, line in lines[1:]:
            try:
                fields = next(csv.reader([line], strict=True))
                assert len(fields) <= len(header)
                by_name = dict(reversed(list(zip(header, fields))))
                expected.add((e, n, *(typed(c, by_name.get(h)) for h, c in TRANSITION_HEADERS.items())))
            except (csv.Error, AssertionError, ValueError):
                unreadable.add((e, n))
    read = read_export_files(read_table(spark, f"{data_dir}/{scale}", "export_lines"))
    assert {tuple(r) for r in read.rows.collect()} == expected
    assert {(r.experiment_id, r.line_no) for r in read.quarantine.collect()} == unreadable


def test_unreadable_export_lines(spark):
    read = read_export_files(lines_of(spark, {
        1: ["", "AREA,peptide ,Area,Product Charge", "1.5,P,9,2.0", "#n/a, n/a ,,", "  ", "7", "x,P,,", "1,2,3,4,5", '1,"P'],
        2: ['"Area', "1"],
        3: ["", ""],
    }))
    rows = {(r.experiment_id, r.row_pos): (r.area, r.peptide, r.product_charge, r.protein) for r in read.rows.collect()}
    assert rows == {(1, 3): (1.5, "P", 2, None), (1, 4): (None,) * 4, (1, 6): (7.0, None, None, None)}
    assert {(r.experiment_id, r.line_no, r.line, r.reason) for r in read.quarantine.collect()} == {
        (1, 7, "x,P,,", "text in a number column"), (1, 8, "1,2,3,4,5", "more fields than the header"),
        (1, 9, '1,"P', "unclosed quote"), (2, 1, '"Area', "unclosed quote"), (2, 2, "1", "more fields than the header")}


def test_sheet_cells_and_unusable_sheets(spark):
    lines = lines_of(spark, {
        1: [" Peptides ,D1 (ng/mL),D1 (ng/mL)", "P,1.250e+01", "a,b,c,d", "", 'Q,"",NA'],
        2: ["Name,D1", "P,1"], 3: ["peptides,Dose", "P,1"], 4: [" "], 5: ["peptides,d2 (NG/ML)"],
    })
    read = read_sheet_files(lines)
    cells = {tuple(r)[1:] for r in read.rows.where("experiment_id = 1").collect()}
    assert cells == {(1, 1, " Peptides ", "P"), (1, 2, "D1 (ng/mL)", "1.250e+01"), (1, 3, "D1 (ng/mL)", None),
                     (3, 1, " Peptides ", "Q"), (3, 2, "D1 (ng/mL)", None), (3, 3, "D1 (ng/mL)", "NA")}
    assert [(r.line_no, r.reason) for r in read.quarantine.collect()] == [(3, "more fields than the header")]
    assert {tuple(r) for r in unusable_sheets(lines).collect()} == {
        (2, "no peptide column"), (3, "no dilution column"), (4, "no peptide column"), (4, "no dilution column")}


def paired_export(slope: float = 1.0) -> list[str]:
    """Heavy over light is the dilution number over ``slope``."""
    rows = [f"PEP,PX1,D{d}_S_A_{d},{mz},2,y4,1,{area}" for d in (1, 2, 3) for mz, area in ((500, 10), (504, 10 * d / slope))]
    return ["Peptide,Protein,Replicate,Precursor Mz,Precursor Charge,Fragment Ion,Product Charge,Area", *rows]


SHEET = ["Peptides,D1 (ng/mL),D2 (ng/mL),D3 (ng/mL)", "PEP,1,2,3"]


def register(spark, *ids: int):
    return spark.createDataFrame([(i,) for i in ids], "experiment_id bigint")


def test_unusable_files_stop_no_other_experiment(spark, tmp_path):
    exports = lines_of(spark, {i: paired_export(2.0) for i in (1, 3, 4, 5, 9)} | {2: ["Peptide", ""]})
    sheets = lines_of(spark, {1: SHEET, 2: SHEET, 3: ["Name,D1 (ng/mL)", "PEP,1"], 4: ["Peptides,D1", "PEP,1"], 9: SHEET})
    for _ in range(2):  # a second run replaces the first one's results
        found = calibrate_files(register(spark, 1, 2, 3, 4, 5), exports, sheets, str(tmp_path)).collect()
    assert {(r.experiment_id, r.status, r.mode) for r in found} == {
        (1, "ok", "paired_ratio"), (2, "no_data", "single_basic"), (3, "no_peptide_column", "paired_ratio"),
        (4, "no_dilution_column", "paired_ratio"), (5, "no_peptide_column", "paired_ratio")}
    fitted = [r for r in found if r.slope is not None]
    assert [(r.experiment_id, r.peptide, r.curve, r.n_points) for r in fitted] == [(1, "PEP", "PEP_y4_1+_1+", 3)]
    assert fitted[0].slope == pytest.approx(2.0) and fitted[0].r2 == pytest.approx(1.0)
    assert spark.read.parquet(f"{tmp_path}/paired").count() == 3


def test_curve_changes_against_loaded_data(spark):
    loaded = read_export_files(lines_of(spark, {i: paired_export() for i in (1, 2, 3)})).rows.selectExpr(
        "*", "timestamp'2024-01-01' as loaded_at")
    cells = read_sheet_files(lines_of(spark, {1: SHEET, 2: SHEET})).rows
    exports = lines_of(spark, {1: paired_export(2.0), 2: paired_export(), 3: paired_export()})
    sheets = lines_of(spark, {1: SHEET, 2: ["Name"], 3: SHEET})
    changes = reexport_curve_changes(register(spark, 1, 2, 3), loaded, cells, exports, sheets).collect()
    assert {(r.experiment_id, r.change, r.slope_change and round(r.slope_change, 9)) for r in changes} == {
        (1, "both", 1.0), (2, "removed", None), (3, "added", None)}


def test_only_exported_peptides_are_compared(spark):
    """The loaded table also has a peptide and an experiment that no file names."""
    def with_other(lines):
        return lines + [line.replace("PEP,", "OTHER,") for line in lines[1:]]
    loaded = read_export_files(lines_of(spark, {i: with_other(paired_export()) for i in (1, 2)})).rows.selectExpr(
        "*", "timestamp'2024-01-01' as loaded_at")
    sheet = lines_of(spark, {i: [*SHEET, SHEET[1], "OTHER,1,2,3", ",4,5,6"] for i in (1, 2)})
    exports = lines_of(spark, {1: [*paired_export(2.0), ",PX1,D1_S_A_1,500,2,y4,1,1"]})
    changes = reexport_curve_changes(register(spark, 1, 2), loaded, read_sheet_files(sheet).rows, exports, sheet).collect()
    assert [(r.experiment_id, r.peptide, r.change) for r in changes] == [(1, "PEP", "both")]
    assert changes[0].slope_change == pytest.approx(1.0)


def test_rows_of_odd_sheets_keep_their_concentrations(spark):
    """Two peptide columns, cells without a header or row number, missing peptides, and a peptide listed twice."""
    named = [(1, 1, "Peptides", "A"), (1, 3, "peptides", "B"), (2, 1, None, "B"), (3, 1, "Peptides", None),
             (4, 1, "Peptides", "B"), (5, 1, "Peptides", "C"), (None, 1, "Peptides", "B")]
    values = [(row, 2, "D1 (ng/mL)", str(i)) for i, row in enumerate((1, 2, 3, 4, 5, None, 6))]
    cells = spark.createDataFrame([(1, *cell) for cell in named + values], SHEET_CELLS_SCHEMA)
    peptides = spark.createDataFrame([(1, "B"), (2, "C")], "experiment_id bigint, peptide string")
    kept = sheet_rows_of(cells, peptides)
    for unpivot in (unpivot_dilutions, unpivot_timepoints):
        expected = sorted(map(tuple, unpivot(cells).where("peptides = 'B'").collect()))
        assert sorted(map(tuple, unpivot(kept).where("peptides is not null").collect())) == expected and len(expected) == 2


def test_finding_headers_moves_no_lines(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for files too large to broadcast
    try:
        assert "SortMergeJoin" not in plan_text(file_headers(lines_of(spark, {1: SHEET})))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
