"""Edge cases of the building blocks, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.functions.stats import dixon_q_table, fit_lines
from peakline.operators.current import current_rows
from peakline.operators.pairs import filter_complete_pairs, isotope_area_ratios
from peakline.operators.sheets import unpivot_dilutions, unpivot_timepoints
from peakline.sources.tables import SHEET_CELLS_SCHEMA, TRANSITIONS_SCHEMA

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_replicate_name_rules(spark):
    df = spark.createDataFrame([("1_x",), ("A_x",), ("10_x",), ("D1_x",), ("D1",), ("D3_cyto_W",),
                                ("d2_x_cyto_W_4",), ("D03_x_SDC_Sup_WW_5",)], "r string")
    rows = df.select(
        "r", C.normalized_replicate("r").alias("n"), C.order_comp_of("r").alias("o"),
        C.rep_partial_of("r").alias("p"), C.fit_param_grp_of(F.lit("P"), "r").alias("g"),
        C.day_text_of("r").alias("d"), C.condition_of("r").alias("c"), C.wash_of("r").alias("w"),
    ).collect()
    got = {r["r"]: r for r in rows}
    assert [got[k]["n"] for k in ("1_x", "A_x", "10_x", "D1_x")] == ["D1_x", "DA_x", "10_x", "D1_x"]
    assert (got["D1"]["o"], got["D1"]["p"], got["D1"]["g"]) == ("D1", "", "P")
    assert (got["D3_cyto_W"]["d"], got["D3_cyto_W"]["c"], got["D3_cyto_W"]["w"]) == ("3", "cyto", None)
    assert got["d2_x_cyto_W_4"]["d"] is None
    assert (got["D03_x_SDC_Sup_WW_5"]["d"], got["D03_x_SDC_Sup_WW_5"]["c"],
            got["D03_x_SDC_Sup_WW_5"]["w"]) == ("03", "SDC_Sup", "WW")


def test_curve_labels(spark):
    df = spark.createDataFrame([("PEP", "y7", 1), ("PEP", "precursor", None)],
                               "p string, f string, z int")
    rows = df.select(C.charged_fragment("f", "z").alias("c"),
                     C.plot_cat_of("p", "f", "z").alias("pc")).collect()
    assert (rows[0]["c"], rows[0]["pc"]) == ("y7_1+", "PEP_y7_1+_1+")
    assert (rows[1]["c"], rows[1]["pc"]) == ("precursor", "PEP_precursor")


def _transitions(spark, rows):
    full = []
    for i, (rep, mz, area) in enumerate(rows):
        full.append((1, i + 1, "PEP", "PR", rep, mz, 2, 300.0, 1, "y7", area, T0, T0))
    return spark.createDataFrame(full, TRANSITIONS_SCHEMA)


def test_pairs_with_null_area_and_order(spark):
    # Areas in m/z order 100, 50, NULL: kept, light is 100 and heavy 50.
    t = _transitions(spark, [("D1_a_b_1", 500.0, 100.0), ("D1_a_b_1", 504.0, 50.0),
                             ("D1_a_b_1", 508.0, None)])
    r = isotope_area_ratios(t).collect()
    assert len(r) == 1 and (r[0]["area_min"], r[0]["area_max"], r[0]["area_ratio"]) == (100, 50, 0.5)
    assert filter_complete_pairs(t).count() == 3
    # NULL, 100, 50: kept, ratio null.
    t = _transitions(spark, [("D1_a_b_1", 500.0, None), ("D1_a_b_1", 504.0, 100.0),
                             ("D1_a_b_1", 508.0, 50.0)])
    r = isotope_area_ratios(t).collect()
    assert r[0]["area_ratio"] is None
    # Three areas: dropped.
    t = _transitions(spark, [("D1_a_b_1", 500.0, 1.0), ("D1_a_b_1", 504.0, 2.0),
                             ("D1_a_b_1", 508.0, 3.0)])
    assert isotope_area_ratios(t).count() == 0
    # Zero light area gives +inf, also 0/0; NaN area counts as missing.
    t = _transitions(spark, [("D1_a_b_1", 500.0, 0.0), ("D1_a_b_1", 504.0, 0.0),
                             ("D2_a_b_1", 500.0, float("nan")), ("D2_a_b_1", 504.0, 3.0)])
    r = {x["replicate_norm"]: x for x in isotope_area_ratios(t).collect()}
    assert r["D1_a_b_1"]["area_ratio"] == math.inf and "D2_a_b_1" not in r


def test_ratio_unchanged_by_scaling(spark):
    base = [("D1_a_b_1", 500.0, 120.0), ("D1_a_b_1", 504.0, 36.0)]
    scaled = [(r, mz, a * 7.5) for r, mz, a in base]
    a = isotope_area_ratios(_transitions(spark, base)).first()["area_ratio"]
    b = isotope_area_ratios(_transitions(spark, scaled)).first()["area_ratio"]
    assert math.isclose(a, b, rel_tol=1e-12)


def test_current_rows_keep_latest_copy(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [(1, 1, "PEP", "PR", "r", 500.0, 2, 300.0, 1, "y7", 1.0, T0, T0),
            (1, 1, "PEP", "PR", "r", 500.0, 2, 300.0, 1, "y7", 1.0, T0, T0),
            (1, 1, "PEP", "PR", "r", 500.0, 2, 300.0, 1, "y7", 2.0, T0, later),
            (1, 2, "PEP", "PR", "r", 500.0, 2, 300.0, 1, "y7", float("nan"), T0, T0)]
    cur = current_rows(spark.createDataFrame(rows, TRANSITIONS_SCHEMA)).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["area"]) for r in cur] == [(1, 2.0), (2, None)]


def _sheet(spark, headers, rows):
    cells = []
    for i, row in enumerate(rows, start=1):
        for j, (h, v) in enumerate(zip(headers, row), start=1):
            cells.append((7, i, j, h, v))
    return spark.createDataFrame(cells, SHEET_CELLS_SCHEMA)


def test_sheet_header_readings(spark):
    headers = [" peptides ", "d1  (NG/ML)", "D2(ng/mL)", "D3", "Description", "D01 (ng/mL)"]
    s = _sheet(spark, headers, [["PEPA ", "1", "#N/A", "1.250e+01", "text", "n/a"]])
    dil = {r["dilution"]: r for r in unpivot_dilutions(s).collect()}
    assert sorted(dil) == ["D01", "D1", "D2"]
    assert dil["D1"]["heavy_conc"] == 1.0 and dil["D2"]["heavy_conc"] is None
    assert dil["D1"]["peptide_dilution_name"] == "PEPA _D1"
    days = sorted((r["day"], r["concentration_ng_mL"]) for r in unpivot_timepoints(s).collect())
    assert days == [(1, None), (2, None), (3, 12.5)]


def test_sheet_without_peptide_column_gives_nothing(spark):
    s = _sheet(spark, ["Name", "D1 (ng/mL)"], [["PEPA", "1"]])
    assert unpivot_dilutions(s).count() == 0 and unpivot_timepoints(s).count() == 0


@pytest.mark.parametrize("points,expected", [
    ([(1.0, 2.0)], (None, None, None)),
    ([(2.0, 1.0), (2.0, 3.0)], (0.0, 2.0, 0.0)),
    ([(1.0, 5.0), (2.0, 5.0)], (0.0, 5.0, 1.0)),
    ([(2.0, 5.0), (2.0, 5.0)], (0.0, 5.0, 1.0)),
    ([(1.0, 1.0), (2.0, float("inf")), (float("nan"), 3.0), (None, 2.0)], (None, None, None)),
])
def test_fit_guards(spark, points, expected):
    df = spark.createDataFrame([("c", x, y) for x, y in points], "k string, x double, y double")
    r = fit_lines(df, ["k"], "x", "y", "slope").first()
    assert (r["slope"], r["intercept"], r["r2"]) == expected


def test_fit_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 50, 40)
    y = 3.2 * x - 4.0 + rng.normal(0, 2.0, 40)
    df = spark.createDataFrame([("c", float(a), float(b)) for a, b in zip(x, y)],
                               "k string, x double, y double").repartition(5)
    r = fit_lines(df, ["k"], "x", "y", "slope").first()
    slope, intercept = np.linalg.lstsq(np.vstack([x, np.ones_like(x)]).T, y, rcond=None)[0]
    pred = slope * x + intercept
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert math.isclose(r["slope"], slope, rel_tol=1e-9)
    assert math.isclose(r["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(r["r2"], r2, rel_tol=1e-9) and 0 <= r["r2"] <= 1


@pytest.mark.parametrize("values,right,left", [
    ([1.0, 2.0, 10.0], 8 / 9, 1 / 9),
    ([1.0, 10.0, 10.0], 0.0, 1.0),
    ([4.0], 0.0, 0.0),
    ([4.0, 4.0], 0.0, 0.0),
    ([-1.0, 1.0], 1.0, 1.0),
])
def test_dixon_q(spark, values, right, left):
    df = spark.createDataFrame([("g", v) for v in values] + [("g", float("inf")), ("g", None)],
                               "g string, v double")
    r = dixon_q_table(df, ["g"], "v").first()
    assert math.isclose(r["q_right"], right) and math.isclose(r["q_left"], left)
    assert 0 <= r["q_right"] <= 1 and r["n_values"] == len(values)


def test_dixon_q_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    groups = {g: list(rng.integers(0, 6, rng.integers(1, 9)).astype(float)) for g in range(30)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs],
                               "g int, v double").repartition(4)
    got = {r["g"]: (r["q_right"], r["q_left"]) for r in dixon_q_table(df, ["g"], "v").collect()}
    for g, vs in groups.items():
        s = sorted(vs)
        if len(s) < 2 or s[-1] == s[0]:
            want = (0.0, 0.0)
        else:
            rng_ = s[-1] - s[0]
            want = ((s[-1] - s[-2]) / rng_, (s[1] - s[0]) / rng_)
        assert got[g] == pytest.approx(want)


def test_utc_date_and_hour_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from peakline.functions.columns import utc_date, utc_hour

    times = spark.createDataFrame([(1704067199,), (1704067200,), (-1,)], "s long").select(
        F.timestamp_seconds("s").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    got = []
    for name in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", name)
        got.append([(str(r[0]), r[1]) for r in times.select(
            utc_date(F.col("t")), F.unix_seconds(utc_hour(F.col("t")))).collect()])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [[("2023-12-31", 1704063600), ("2024-01-01", 1704067200), ("1969-12-31", -3600)]] * 3
