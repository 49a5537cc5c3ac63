"""Aggregate expressions for calibration fits and their quality control.

The straight-line fit is expressed with Spark's ``regr_*`` aggregates, which
keep a fixed-size numerically stable state (running means and co-moments).
They aggregate partially on the map side, so a curve of any size is fitted
without gathering its points in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions.columns import finite, finite_or_null


def line_fit_aggs(x: str | Column, y: str | Column, prefix: str = "_f") -> list[Column]:
    """Sufficient statistics of an ordinary least-squares fit of y on x.

    Only points where both x and y are finite take part.
    """
    xf, yf = finite_or_null(x), finite_or_null(y)
    xf = F.when(finite(y), xf)
    yf = F.when(finite(x), yf)
    return [
        F.regr_count(yf, xf).alias(f"{prefix}_n"),
        F.regr_sxx(yf, xf).alias(f"{prefix}_sxx"),
        F.regr_syy(yf, xf).alias(f"{prefix}_syy"),
        F.regr_sxy(yf, xf).alias(f"{prefix}_sxy"),
        F.regr_avgx(yf, xf).alias(f"{prefix}_avgx"),
        F.regr_avgy(yf, xf).alias(f"{prefix}_avgy"),
    ]


def line_fit_columns(slope_name: str, prefix: str = "_f") -> list[Column]:
    """Turn the statistics of :func:`line_fit_aggs` into n, slope, intercept, r2.

    Fewer than two points: all null. All y equal (whatever x): slope 0,
    intercept y, r2 1. All x equal: slope 0, intercept mean(y), r2 0.
    Otherwise the least-squares line, with r2 = 1 - residual / total sum of
    squares.
    """
    n = F.col(f"{prefix}_n")
    sxx, syy, sxy = F.col(f"{prefix}_sxx"), F.col(f"{prefix}_syy"), F.col(f"{prefix}_sxy")
    avgx, avgy = F.col(f"{prefix}_avgx"), F.col(f"{prefix}_avgy")
    enough = n >= 2
    flat_y = syy == 0
    flat_x = sxx == 0
    slope = (F.when(~enough, F.lit(None).cast("double"))
             .when(flat_y | flat_x, F.lit(0.0))
             .otherwise(sxy / sxx))
    intercept = (F.when(~enough, F.lit(None).cast("double"))
                 .when(flat_y | flat_x, avgy)
                 .otherwise(avgy - (sxy / sxx) * avgx))
    # Two points with distinct x lie on their own line: R² is exactly 1.
    r2 = (F.when(~enough, F.lit(None).cast("double"))
          .when(flat_y, F.lit(1.0))
          .when(flat_x, F.lit(0.0))
          .when(n == 2, F.lit(1.0))
          .otherwise(F.lit(1.0) - (syy - sxy * sxy / sxx) / syy))
    return [n.alias("n_points"), slope.alias(slope_name), intercept.alias("intercept"), r2.alias("r2")]


def fit_lines(points: DataFrame, keys: Sequence[str], x: str, y: str, slope_name: str) -> DataFrame:
    """One least-squares line per group of ``keys``: n_points, slope, intercept, r2."""
    stats = points.groupBy(*keys).agg(*line_fit_aggs(x, y))
    return stats.select(*keys, *line_fit_columns(slope_name))


def spread_aggs(value: str, name: str) -> list[Column]:
    """Mean, population standard deviation (0 for a single value) and signed
    coefficient of variation of the finite values of a column."""
    v = finite_or_null(value)
    mean, std = F.avg(v), F.stddev_pop(v)
    return [mean.alias(f"mean_{name}"), std.alias(f"std_{name}"),
            F.when(mean != 0, std / mean).alias(f"cv_{name}")]


def dixon_q_table(values: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Dixon's Q on both sides of the finite values of ``value`` per group.

    A row counts once, or as often as its ``weight`` says.

    Repeated values count: with the values sorted, q_right = (largest - second
    largest) / range and q_left = (second smallest - smallest) / range; both
    are 0 below two values or at zero range.

    The values are first counted per distinct (group, value), which Spark
    aggregates map-side; only the distinct values of a group meet in a window,
    so a hot group never gathers its rows in one task.
    """
    keys = list(keys)
    v = F.col(value)
    distinct_vals = (values.where(finite(v)).groupBy(*keys, value)
                     .agg(F.sum(weight or F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys)
    marked = (distinct_vals
              .withColumn("_hi", F.max(v).over(w))
              .withColumn("_lo", F.min(v).over(w)))
    per_group = marked.groupBy(*keys).agg(
        F.sum("_c").alias("n_values"),
        F.max(v).alias("_max"),
        F.min(v).alias("_min"),
        F.max(F.when(v < F.col("_hi"), v)).alias("_second_hi"),
        F.min(F.when(v > F.col("_lo"), v)).alias("_second_lo"),
        F.max(F.when(v == F.col("_hi"), F.col("_c"))).alias("_c_hi"),
        F.max(F.when(v == F.col("_lo"), F.col("_c"))).alias("_c_lo"),
    )
    rng = F.col("_max") - F.col("_min")
    degenerate = (F.col("n_values") < 2) | (rng == 0)
    q_right = (F.when(degenerate, F.lit(0.0))
               .when(F.col("_c_hi") >= 2, F.lit(0.0))
               .otherwise((F.col("_max") - F.col("_second_hi")) / rng))
    q_left = (F.when(degenerate, F.lit(0.0))
              .when(F.col("_c_lo") >= 2, F.lit(0.0))
              .otherwise((F.col("_second_lo") - F.col("_min")) / rng))
    return per_group.select(*keys, "n_values", q_right.alias("q_right"), q_left.alias("q_left"))
