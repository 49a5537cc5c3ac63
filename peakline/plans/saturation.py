"""Intensity curves that level off: y = base + top * x / (half_conc + x).

For a given ``half_conc`` the best ``base`` and ``top`` are a straight-line fit, so one number is searched for. Spark
reduces each curve to its concentration levels, as many as the sheet has dilution columns; the search runs on these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.functions import columns as C
from peakline.functions.stats import fit_lines
from peakline.operators.curves import INTENSITY_CURVE_KEY

LEVEL = ("x", "n", "mean", "within")
FIT = ["base", "top", "half_conc", "r2"]
MIN_LEVELS = 4


def fit_saturation(x: np.ndarray, n: np.ndarray, mean: np.ndarray, within: np.ndarray) -> tuple[float, ...]:
    """(base, top, half_conc, r2) of the best curve through levels of ``n`` points at ``x``.

    ``mean`` is a level's mean and ``within`` the sum of its squared deviations from it. R² can have several
    peaks over ``half_conc``: all that a fine logarithmic grid shows are searched more closely.
    """
    centre = (n * mean).sum() / n.sum()
    off = mean - centre
    total = (n * off * off).sum() + within.sum()

    def lines(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        z = x / (half[:, None] + x)
        middle = (z * n).sum(1) / n.sum()
        z = z - middle[:, None]
        spread, shared = (z * z * n).sum(1), (z * n * off).sum(1)
        return shared * shared / spread / total, shared / spread, middle

    grid = np.geomspace(x[x > 0].min() / 100, x.max() * 100, 400)
    r2 = lines(grid)[0]
    padded = np.r_[-1.0, r2, -1.0]
    best = (-1.0, grid[0])
    for i in np.flatnonzero((r2 >= padded[:-2]) & (r2 >= padded[2:])):
        low, high = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
        for _ in range(3):
            near = np.geomspace(low, high, 21)
            found = lines(near)[0]
            k = int(found.argmax())
            low, high = near[max(k - 1, 0)], near[min(k + 1, 20)]
        best = max(best, (float(found[k]), float(near[k])))
    r2, slope, middle = lines(np.array([best[1]]))
    return float(centre - slope[0] * middle[0]), float(slope[0]), best[1], float(r2[0])


@F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in FIT]))
def _fit(x: pd.Series, n: pd.Series, mean: pd.Series, within: pd.Series) -> pd.DataFrame:
    fits = [fit_saturation(*levels) for levels in zip(x, n, mean, within, strict=True)]
    return pd.DataFrame(fits, columns=FIT)


def saturating_curve_fit(points: DataFrame) -> DataFrame:
    """The levelling-off curve of each intensity curve, beside the R² of a straight line.

    ``points`` are intensity cells with their concentration. Curves need four different concentrations. Where all
    intensities are equal, the curve is flat and has no ``half_conc``.
    """
    y, x = F.col("area_mean"), F.col("concentration_ng_mL")
    usable = points.where(C.finite(y) & C.finite(x) & (x >= 0))
    key = list(INTENSITY_CURVE_KEY)
    levels = usable.groupBy(*key, x.alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.min(y).alias("low"), F.max(y).alias("high"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("within"))
    curves = levels.groupBy(*key).agg(
        F.sum("n").alias("n_points"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sort_array(F.collect_list(F.struct(*LEVEL))).alias("levels")).where(F.size("levels") >= MIN_LEVELS)
    flat = F.col("low") == F.col("high")
    fitted = curves.where(~flat).withColumn("fit", _fit(*[F.col(f"levels.{c}").cast("array<double>") for c in LEVEL]))
    none = F.lit(None).cast("double")
    level = curves.where(flat).withColumn("fit", F.struct(
        F.col("low").alias("base"), F.lit(0.0).alias("top"), none.alias("half_conc"), F.lit(1.0).alias("r2")))
    lines = fit_lines(usable, key, x="concentration_ng_mL", y="area_mean", slope_name="slope")
    return (fitted.unionByName(level).join(lines.select(*key, F.col("r2").alias("line_r2")), key)
            .select(*key, "n_points", "fit.*", "line_r2"))
