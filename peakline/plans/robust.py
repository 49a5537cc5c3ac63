"""Calibration lines that a few bad levels can't bend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.operators.curves import RATIO_CURVE_KEY


def _array_median(values: Column) -> Column:
    """The median of an array of numbers; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda more: F.get(ordered, F.floor((n - 1 + more) / 2).cast("int"))
    return (middle(0) + middle(1)) / 2


def robust_curve_fit(paired: DataFrame) -> DataFrame:
    """The median slope between dilution levels of every paired curve (Theil-Sen), beside the fitted one.

    Each level counts once, with the median ratio and known concentration of its points (the
    lower of the middle two), so neither one bad run nor one wrongly diluted level moves the line
    much. The slope is the median over all pairs of levels with different ratios, and the intercept
    the median of what is left over. Curves of fewer than two such levels have a null line.
    ``gradient_shift`` is how far the least-squares gradient lies from the robust one, as a
    share of the latter; a large one asks for a look at the levels.
    """
    curve = list(RATIO_CURVE_KEY)
    usable = paired.where(F.col("area_ratio").isNotNull() & F.col("heavy_conc").isNotNull())
    levels = usable.groupBy(*curve, "dilution").agg(
        F.percentile_approx("area_ratio", 0.5).alias("x"),
        F.percentile_approx("heavy_conc", 0.5).alias("y"),
        F.max("gradient").alias("gradient"))
    # A curve has no more levels than its sheet has dilution columns, so they fit in an array.
    curves = levels.groupBy(*curve).agg(F.sort_array(F.collect_list(F.struct("x", "y"))).alias("levels"),
                                        F.max("gradient").alias("gradient"))
    slopes = F.flatten(F.transform("levels", lambda a: F.transform(
        F.filter("levels", lambda b: b["x"] > a["x"]), lambda b: (b["y"] - a["y"]) / (b["x"] - a["x"]))))
    fitted = curves.withColumn("robust_gradient", _array_median(slopes))
    rest = F.transform("levels", lambda a: a["y"] - F.col("robust_gradient") * a["x"])
    shift = F.when(F.col("robust_gradient") != 0, F.col("gradient") / F.col("robust_gradient") - 1)
    return fitted.select(*curve, F.size("levels").alias("n_levels"), "gradient", "robust_gradient",
                         F.when(F.col("robust_gradient").isNotNull(), _array_median(rest)).alias("robust_intercept"),
                         shift.alias("gradient_shift"))
