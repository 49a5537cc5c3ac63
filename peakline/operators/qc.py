"""Quality control of fitted curves.

Paired QC compares the fragment curves of a peptide's QC group
(``fit_param_grp``: peptide plus the second and third replicate tokens). A curve
counts once per point it has in the group. All points of a curve share its fit, so
the QC runs over a table of one row per group and curve, and no window holds more
than the fragments of one peptide.

Single-mode QC groups by the curve itself, so its means equal the fit and its
spread is zero; it is computed from the one-row-per-curve fit table rather than
by re-reading the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions import columns as C
from peakline.functions.stats import dixon_q_table, spread_aggs

QC_KEY = ("experiment_id", "peptide", "fit_param_grp")
RATIO_QC_PARAMS = (("grad", "gradient"), ("intercept", "intercept"), ("r2", "r2"))
INTENSITY_QC_PARAMS = (("r2", "r2"), ("slope", "slope"), ("intercept", "intercept"))

RATIO_QC_COLUMNS = tuple(f"{stat}_{name}" for name, _ in RATIO_QC_PARAMS
                         for stat in ("mean", "stdv", "cov", "qtest"))
INTENSITY_QC_COLUMNS = tuple(f"{stat}_{name}" for name, _ in INTENSITY_QC_PARAMS
                             for stat in ("mean", "std", "cv"))


def dixon_q(curves: DataFrame, value: str = "gradient") -> DataFrame:
    """Dixon's Q on both sides of a fit parameter within each QC group.

    ``curves`` has one row per group and curve, which counts as often as its ``weight`` (points
    there) says; null and infinite values are left out. Groups with no finite value report n_values 0 and Q 0.
    """
    groups = curves.select(*QC_KEY).distinct()
    q = dixon_q_table(curves, QC_KEY, value, "weight")
    return (groups.join(q, list(QC_KEY), "left")
            .select(*QC_KEY,
                    F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                    F.coalesce(F.col("q_right"), F.lit(0.0)).alias("q_right"),
                    F.coalesce(F.col("q_left"), F.lit(0.0)).alias("q_left")))


def with_ratio_qc(curves: DataFrame) -> DataFrame:
    """Curves (one row per QC group and curve, with its ``weight`` in points there)
    and the QC of their group.

    For gradient, intercept and r2 on finite values: mean, population std (null
    below two points), signed CV (null at mean 0) and the right-side Dixon Q (0
    below two points or at zero range).
    """
    group = Window.partitionBy(*QC_KEY)
    first, second = {}, {}
    for name, column in RATIO_QC_PARAMS:
        v, weight = C.finite_or_null(column), F.col("weight")
        n = F.sum(F.when(v.isNotNull(), weight)).over(group)
        first |= {f"_n_{name}": n, f"_low_{name}": F.min(v).over(group), f"_high_{name}": F.max(v).over(group),
                  f"_mean_{name}": F.sum(v * weight).over(group) / n}
        low, high, mean = (F.col(f"_{stat}_{name}") for stat in ("low", "high", "mean"))
        second |= {f"_squares_{name}": F.sum((v - mean) * (v - mean) * weight).over(group),
                   f"_next_{name}": F.max(F.when(v < high, v)).over(group),
                   f"_at_high_{name}": F.sum(F.when(v == high, weight)).over(group)}
    stats = []
    for name, _ in RATIO_QC_PARAMS:
        n, low, high, squares, following, at_high = (
            F.col(f"_{stat}_{name}") for stat in ("n", "low", "high", "squares", "next", "at_high"))
        same = low == high
        mean = F.when(same, high).otherwise(F.col(f"_mean_{name}"))
        std = F.when(n > 1, F.when(same, F.lit(0.0)).otherwise(F.sqrt(squares / n)))
        q = F.when((n > 1) & ~same & (at_high == 1), (high - following) / (high - low))
        stats += [mean.alias(f"mean_{name}"), std.alias(f"stdv_{name}"),
                  F.when(mean != 0, std / mean).alias(f"cov_{name}"),
                  F.coalesce(q, F.lit(0.0)).alias(f"qtest_{name}")]
    return curves.withColumns(first).withColumns(second).select(*curves.columns, *stats)


def intensity_qc_columns() -> list:
    """Single-mode QC per curve from the fit columns: mean = the fit, std = 0 and
    cv = 0 (null at mean 0), all null for a curve without a fit."""
    cols = []
    for name, column in INTENSITY_QC_PARAMS:
        v = C.finite_or_null(column)
        cols += [v.alias(f"mean_{name}"),
                 F.when(v.isNotNull(), F.lit(0.0)).alias(f"std_{name}"),
                 F.when(v != 0, F.lit(0.0)).alias(f"cv_{name}")]
    return cols


def intensity_fit_qc(fitted_points: DataFrame) -> DataFrame:
    """Per regression category, over point rows carrying the curve's fit: mean,
    population std (0 for one value) and CV of r2, slope and intercept."""
    aggs = []
    for name, column in INTENSITY_QC_PARAMS:
        aggs += spread_aggs(column, name)
    return (fitted_points.groupBy("experiment_id", "peptide", "regression_category").agg(*aggs)
            .select("experiment_id", "peptide", "regression_category", *INTENSITY_QC_COLUMNS))
