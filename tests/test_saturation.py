"""Levelling-off curves: known parameters come back, and no finer search finds a better curve."""

from __future__ import annotations

import numpy as np

from peakline.plans.saturation import fit_saturation, saturating_curve_fit

SCHEMA = "experiment_id long, peptide string, regression_category string, concentration_ng_mL double, area_mean double"


def test_known_curves_come_back(spark):
    levels = [0.0, 1.0, 2.0, 5.0, 10.0, 50.0]
    curve = lambda x, base, top, half: base + top * x / (half + x)
    rows = [(1, "A", "a", x, curve(x, 3.0, 100.0, 4.0)) for x in levels * 2]
    rows += [(1, "B", "b", x, 0.1) for x in levels * 3]
    rows += [(1, "C", "c", x, x) for x in levels[:3] * 2] + [(1, "C", "c", float("inf"), 1.0), (1, "C", "c", -1.0, 1.0)]
    found = {r.peptide: r for r in saturating_curve_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {"A", "B"}
    a = found["A"]
    assert a.n_points == 12 and a.r2 > 0.999999 and a.line_r2 < 0.8
    assert np.allclose([a.base, a.top, a.half_conc], [3, 100, 4], rtol=0.01)
    assert tuple(found["B"])[3:] == (18, 0.1, 0.0, None, 1.0, 1.0)


def test_no_finer_search_finds_a_better_curve():
    rng = np.random.default_rng(8)
    for _ in range(150):
        x = np.sort(rng.choice(np.r_[0, np.geomspace(0.01, 3000, 30)], rng.integers(4, 12), replace=False))
        n = rng.integers(1, 5, len(x)).astype(float)
        mean, within = rng.normal(size=len(x)) * 1e6, rng.random(len(x)) * 1e10 * (n > 1)
        base, top, half, r2 = fit_saturation(x, n, mean, within)
        centre = (n * mean).sum() / n.sum()
        total = (n * (mean - centre) ** 2).sum() + within.sum()
        rest = (n * (mean - base - top * x / (half + x)) ** 2).sum() + within.sum()
        assert abs(1 - rest / total - r2) < 1e-8
        z = x / (np.geomspace(x[x > 0][0] / 100, x[-1] * 100, 40_000)[:, None] + x)
        z -= (z * n).sum(1, keepdims=True) / n.sum()
        best = ((z * n * (mean - centre)).sum(1) ** 2 / (z * z * n).sum(1)).max() / total
        assert r2 >= 0.9999 * best
