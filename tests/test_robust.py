"""Robust calibration lines against a plain search over all pairs of levels."""

from __future__ import annotations

from itertools import combinations
from statistics import median, median_low

import numpy as np
import pytest

from peakline.plans.robust import robust_curve_fit

SCHEMA = ("experiment_id long, peptide string, plot_cat string, dilution string, area_ratio double, "
          "heavy_conc double, gradient double")


def _curve(peptide: str, levels: list[tuple[float, list[float]]]) -> list[tuple]:
    return [(1, peptide, f"{peptide}_y7", f"D{i}", r, conc, 9.0)
            for i, (conc, ratios) in enumerate(levels) for r in ratios]


def test_lines_equal_a_search_over_all_pairs(spark):
    rng = np.random.default_rng(3)
    curves = {f"PEP{k}": [(2.0 ** i, [float(v) for v in rng.normal(2.0 ** i / 3, 0.05, rng.integers(1, 6))])
                          for i in range(k)] for k in range(1, 9)}
    rows = [row for name, levels in curves.items() for row in _curve(name, levels)]
    got = {r.peptide: r for r in robust_curve_fit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == curves.keys()
    for name, levels in curves.items():
        at = [(median_low(ratios), conc) for conc, ratios in levels]
        slopes = [(b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(at, 2)]
        found = got[name]
        assert found.n_levels == len(levels)
        if not slopes:
            assert (found.robust_gradient, found.robust_intercept, found.gradient_shift) == (None, None, None)
            continue
        assert found.robust_gradient == pytest.approx(median(slopes))
        assert found.robust_intercept == pytest.approx(median(y - median(slopes) * x for x, y in at))
        assert found.gradient_shift == pytest.approx(9.0 / median(slopes) - 1)


def test_one_bad_level_and_odd_rows(spark):
    levels = [(float(c), [c / 2, c / 2 + 0.001, c / 2 - 0.001]) for c in (1, 2, 4, 8, 16, 32)]
    levels[3] = (8.0, [40.0, 41.0])  # wrongly diluted
    rows = _curve("BENT", levels) + _curve("FLAT", [(1.0, [0.5]), (2.0, [0.5])])
    rows += [(1, "BENT", "BENT_y7", "D9", None, 64.0, 9.0), (1, "BENT", "BENT_y7", "D9", 1.0, None, 9.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.peptide: r for r in robust_curve_fit(table.union(table)).collect()}
    assert got["BENT"].robust_gradient == pytest.approx(2.0, rel=0.01) and got["BENT"].n_levels == 6
    assert got["FLAT"].robust_gradient is None
    assert robust_curve_fit(table.limit(0)).count() == 0
